"""Reference SQL (DuckDB dialect) for the enriched current and prior lines.

Written independently of the Spark plans: memberships are EXISTS subqueries,
eBay and non-eBay lines are credited by separate joins, the default run
configuration is written in as literals.  ``LINES_CTES`` defines the views
``current_period_lines``, ``current_owned_lines`` (raw owner, before folding)
and ``prior_period_lines`` for the report statements.
"""

from sellerpulse import config as C
from sellerpulse.functions.calendar import prior_cutoff
from sellerpulse.sources.lookups_sql import ACCOUNT_OWNERS_SQL, PRODUCT_OWNERS_SQL, _quoted
from sellerpulse.sources.orders_sql import timestamp_sql, typed_orders_sql

_CFG = C.DEFAULT_CONFIG
_SITES = _quoted(site for site, _ in _CFG.ebay_sites)
PRIOR_CUTOFF = prior_cutoff(C.DEFAULT_AS_OF).strftime("%Y-%m-%d %H:%M:%S")

_ZERO = "CAST(0 AS DECIMAL(18,4))"
_REFUND_ZEROED = f"CASE WHEN l.order_type = 'refund' THEN {_ZERO} ELSE l.revenue END"
_RESEND_ZEROED = f"CASE WHEN l.order_type = 'resend' THEN {_ZERO} ELSE l.avg_purchase_price END"


def _order_columns(revenue: str, price: str) -> str:
    """The sixteen order columns of ``l`` in order, revenue and price replaced."""
    exprs = {"revenue": f"{revenue} AS revenue", "avg_purchase_price": f"{price} AS avg_purchase_price"}
    return ", ".join(exprs.get(c, f"l.{c}") for c in C.ORDER_COLUMNS)


def _filtered(table: str) -> str:
    return f"""SELECT * FROM ({typed_orders_sql(table)}) o
WHERE platform IN ({_quoted(_CFG.platforms)})
  AND (sku IS NULL OR sku NOT IN ({_quoted(C.EXCLUDED_SKUS)}))
  AND (platform <> 'ebay' OR site IN ({_SITES}))"""


_AGED = f"""(l.platform = 'amazon' AND EXISTS (SELECT 1 FROM sku_lists s
      WHERE s.list_name = 'aged' AND s.scope = 'amazon' AND s.item_key = l.warehouse || l.sku))
   OR (l.platform IS DISTINCT FROM 'amazon' AND EXISTS (SELECT 1 FROM sku_lists s
      WHERE s.list_name = 'aged' AND s.scope = 'other' AND s.item_key = l.sku))"""

_LAUNCH = """l.platform = 'wish' AND EXISTS (SELECT 1 FROM sku_lists s
      WHERE s.list_name = 'launch' AND s.scope = 'wish' AND s.item_key = l.sku)"""

_CLEARANCE = f"""EXISTS (SELECT 1 FROM clearance_items i JOIN clearance_batches b ON i.batch = b.batch
      WHERE i.sku = l.sku AND b.starts_at <> '{C.CLEARANCE_OFF}'
        AND ({timestamp_sql('b.starts_at')}) <= l.paid_at)"""


def _new_dev(period: str) -> str:
    return f"""CASE WHEN EXISTS (SELECT 1 FROM sku_lists s WHERE s.list_name = 'new_dev'
      AND s.scope = '{period}' AND s.item_key = l.sku) THEN '{C.NEW_DEV}' ELSE '{C.NOT_NEW_DEV}' END"""


def _credited(lines_view: str) -> str:
    """Lines of ``lines_view`` with ``owner``: by account off eBay, by site and SKU on it."""
    return f"""SELECT l.*, COALESCE(a.salesperson, p.salesperson) AS owner
FROM {lines_view} l
LEFT JOIN ({ACCOUNT_OWNERS_SQL}) a
  ON l.platform <> 'ebay' AND a.platform = l.platform AND a.account = l.account
LEFT JOIN ({PRODUCT_OWNERS_SQL}) p
  ON l.platform = 'ebay' AND p.site = l.site AND p.sku = l.sku"""


_CURRENT_TAGGED = f"""SELECT {_order_columns(_REFUND_ZEROED, _RESEND_ZEROED)},
  CASE WHEN {_AGED} THEN '{C.AGED}'
       WHEN {_LAUNCH} THEN '{C.LAUNCH}'
       WHEN {_CLEARANCE} THEN '{C.CLEARANCE}'
       WHEN l.warehouse IN ({_quoted(C.DOMESTIC_WAREHOUSES)}) THEN '{C.DOMESTIC}'
       ELSE '{C.OVERSEAS}' END AS stock_class,
  {_new_dev('current')} AS dev_flag
FROM current_filtered l"""

_PRIOR_TAGGED = f"""SELECT {_order_columns(_REFUND_ZEROED, 'l.avg_purchase_price')},
  {_new_dev('prior')} AS dev_flag
FROM prior_filtered l
WHERE l.paid_at < TIMESTAMP '{PRIOR_CUTOFF}'"""

_CURRENT_COLUMNS = ", ".join(C.ORDER_COLUMNS)

LINES_CTES = f"""current_filtered AS ({_filtered('instant_order')}),
current_tagged AS ({_CURRENT_TAGGED}),
current_owned_lines AS (
  SELECT {_CURRENT_COLUMNS}, stock_class, dev_flag,
    TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * avg_purchase_price AS DECIMAL(18,4)) AS goods_value,
    owner
  FROM ({_credited('current_tagged')}) c),
current_period_lines AS (
  SELECT {_CURRENT_COLUMNS}, stock_class, dev_flag, goods_value,
    lower(COALESCE(owner, '{C.UNASSIGNED}')) AS salesperson
  FROM current_owned_lines),
prior_filtered AS ({_filtered('last_order')}),
prior_tagged AS ({_PRIOR_TAGGED}),
prior_period_lines AS (
  SELECT {_CURRENT_COLUMNS}, dev_flag, lower(COALESCE(owner, '{C.UNASSIGNED}')) AS salesperson
  FROM ({_credited('prior_tagged')}) c)"""


def with_lines(select: str) -> str:
    """A statement over the line views."""
    return f"WITH {LINES_CTES}\n{select}"


CURRENT_PERIOD_LINES_SQL = with_lines("SELECT * FROM current_period_lines")

PRIOR_PERIOD_LINES_SQL = with_lines("SELECT * FROM prior_period_lines")

PRIOR_PERIOD_CUTOFF_SQL = f"""SELECT * FROM ({typed_orders_sql('last_order')}) o
WHERE paid_at < TIMESTAMP '{PRIOR_CUTOFF}'"""

LOSS_LINES_SQL = with_lines("""SELECT order_code, order_type, sku, salesperson, stock_class, profit,
  stock_class = '特定库龄' AS is_aged
FROM current_period_lines
WHERE profit < 0 AND order_type IS DISTINCT FROM 'refund' AND order_type IS DISTINCT FROM 'resend'""")

ATTACH_TITLES_SQL = with_lines("""SELECT l.*, p.productTitle AS product_title
FROM current_period_lines l LEFT JOIN product p ON p.productSku = l.sku""")

STATEMENT_PROJECTION_SQL = with_lines(
    "SELECT " + ", ".join(f'l.{ours} AS "{theirs}"' for ours, theirs in C.STATEMENT_COLUMNS[:-1])
    + ', p.productTitle AS "productitle"\n'
    "FROM current_period_lines l LEFT JOIN product p ON p.productSku = l.sku")
