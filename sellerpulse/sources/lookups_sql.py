"""Reference SQL (DuckDB dialect) for the lookup tables, with the default run
configuration written in as literals."""

from sellerpulse import config as C
from sellerpulse.functions.calendar import assignment_month
from sellerpulse.sources.orders_sql import timestamp_sql


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


ASSIGNMENT_MONTH = assignment_month(C.DEFAULT_AS_OF)

ACCOUNT_OWNERS_SQL = f"""SELECT platform, account, performance AS salesperson
FROM account_assign
WHERE createtime = '{ASSIGNMENT_MONTH}' AND performance IS NOT NULL
  AND performance NOT IN ({_quoted(C.ACCOUNT_PLACEHOLDERS)})"""

PRODUCT_OWNERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{site}' AS site, productSku AS sku, {column} AS salesperson FROM product
WHERE {column} IS NOT NULL AND {column} NOT IN ({_quoted(C.PRODUCT_PLACEHOLDERS)})"""
    for site, column in C.DEFAULT_CONFIG.ebay_sites)

PRODUCT_TITLES_SQL = "SELECT productSku AS sku, productTitle AS product_title FROM product"

LAUNCH_LIST_SQL = """SELECT DISTINCT item_key AS sku FROM sku_lists
WHERE list_name = 'launch' AND scope = 'wish'"""

NEW_DEV_LIST_SQL = """SELECT DISTINCT scope AS period, item_key AS sku FROM sku_lists
WHERE list_name = 'new_dev'"""

AGED_LIST_SQL = "SELECT DISTINCT scope, item_key FROM sku_lists WHERE list_name = 'aged'"

CLEARANCE_SCHEDULE_SQL = f"""SELECT DISTINCT i.batch, i.sku, {timestamp_sql('b.starts_at')} AS starts_at
FROM clearance_items i JOIN clearance_batches b ON i.batch = b.batch
WHERE b.starts_at <> '{C.CLEARANCE_OFF}' AND ({timestamp_sql('b.starts_at')}) IS NOT NULL"""
