"""Reference SQL (DuckDB dialect) for the membership tags and the stock class,
over every stored current line (and prior line for the developer flag)."""

from sellerpulse import config as C
from sellerpulse.sources.lookups_sql import _quoted
from sellerpulse.sources.orders_sql import raw_orders_sql, timestamp_sql, typed_orders_sql

_IN_OTHER = """EXISTS (SELECT 1 FROM sku_lists s WHERE s.list_name = 'aged' AND s.scope = 'other'
    AND s.item_key = o.sku)"""
_IN_AMAZON = """EXISTS (SELECT 1 FROM sku_lists s WHERE s.list_name = 'aged' AND s.scope = 'amazon'
    AND s.item_key = o.warehouse || o.sku)"""
_IN_LAUNCH = """EXISTS (SELECT 1 FROM sku_lists s WHERE s.list_name = 'launch' AND s.scope = 'wish'
    AND s.item_key = o.sku)"""
_IN_CLEARANCE = f"""EXISTS (SELECT 1 FROM clearance_items i JOIN clearance_batches b ON i.batch = b.batch
    WHERE i.sku = o.sku AND b.starts_at <> '{C.CLEARANCE_OFF}'
      AND ({timestamp_sql('b.starts_at')}) <= o.paid_at)"""

_NOT_AMAZON = "o.platform IS DISTINCT FROM 'amazon'"

TAG_AGED_BY_SKU_SQL = f"""SELECT order_code, platform, sku,
  COALESCE({_NOT_AMAZON} AND {_IN_OTHER}, false) AS is_aged
FROM ({raw_orders_sql('instant_order')}) o"""

TAG_AGED_BY_WAREHOUSE_SKU_SQL = f"""SELECT order_code, platform, warehouse, sku,
  COALESCE(o.platform = 'amazon' AND {_IN_AMAZON}, false) AS is_aged
FROM ({raw_orders_sql('instant_order')}) o"""

TAG_LAUNCH_SQL = f"""SELECT order_code, platform, sku,
  COALESCE(o.platform = 'wish' AND {_IN_LAUNCH}, false) AS is_launch
FROM ({raw_orders_sql('instant_order')}) o"""

TAG_CLEARANCE_SQL = f"""SELECT order_code, sku, paid_at, COALESCE({_IN_CLEARANCE}, false) AS is_clearance
FROM ({typed_orders_sql('instant_order')}) o"""

TAG_NEW_DEV_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{period}' AS period, order_code, sku,
  CASE WHEN EXISTS (SELECT 1 FROM sku_lists s WHERE s.list_name = 'new_dev' AND s.scope = '{period}'
    AND s.item_key = o.sku) THEN '{C.NEW_DEV}' ELSE '{C.NOT_NEW_DEV}' END AS dev_flag
FROM ({raw_orders_sql(table)}) o""" for period, table in C.PERIOD_TABLES.items())

STOCK_CLASS_SQL = f"""SELECT order_code, platform, warehouse, sku, paid_at,
  CASE WHEN COALESCE((o.platform = 'amazon' AND {_IN_AMAZON}) OR ({_NOT_AMAZON} AND {_IN_OTHER}), false)
         THEN '{C.AGED}'
       WHEN COALESCE(o.platform = 'wish' AND {_IN_LAUNCH}, false) THEN '{C.LAUNCH}'
       WHEN COALESCE({_IN_CLEARANCE}, false) THEN '{C.CLEARANCE}'
       WHEN warehouse IN ({_quoted(C.DOMESTIC_WAREHOUSES)}) THEN '{C.DOMESTIC}'
       ELSE '{C.OVERSEAS}' END AS stock_class
FROM ({typed_orders_sql('instant_order')}) o"""
