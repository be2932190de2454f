"""Reference SQL (DuckDB dialect) for list sell-through: every entry joined to the lines it matches."""

from sellerpulse import config as C
from sellerpulse.plans.lines_sql import LINES_CTES
from sellerpulse.sources.orders_sql import timestamp_sql

LIST_SELL_THROUGH_SQL = f"""WITH {LINES_CTES},
entries AS (
  SELECT DISTINCT list_name, scope, item_key, CAST(NULL AS TIMESTAMP) AS starts_at FROM sku_lists
  WHERE (list_name, scope) IN (('launch', 'wish'), ('new_dev', 'current'), ('aged', 'other'), ('aged', 'amazon'))
  UNION ALL
  SELECT DISTINCT 'clearance', i.batch, i.sku, {timestamp_sql('b.starts_at')}
  FROM clearance_items i JOIN clearance_batches b ON i.batch = b.batch
  WHERE b.starts_at <> '{C.CLEARANCE_OFF}' AND ({timestamp_sql('b.starts_at')}) IS NOT NULL)
SELECT e.list_name, e.scope, e.item_key, COUNT(l.order_code) AS lines,
  CAST(COALESCE(SUM(CASE WHEN l.order_type = 'refund' THEN 0 ELSE l.revenue END), 0) AS DOUBLE) AS revenue,
  CAST(COALESCE(SUM(l.profit), 0) AS DOUBLE) AS profit
FROM entries e LEFT JOIN current_filtered l ON CASE
  WHEN e.list_name = 'launch' THEN l.platform = 'wish' AND l.sku = e.item_key
  WHEN e.list_name = 'new_dev' THEN l.sku = e.item_key
  WHEN e.list_name = 'clearance' THEN l.sku = e.item_key AND l.paid_at >= e.starts_at
  WHEN e.scope = 'amazon' THEN l.platform = 'amazon' AND l.warehouse || l.sku = e.item_key
  ELSE l.platform <> 'amazon' AND l.sku = e.item_key END
GROUP BY e.list_name, e.scope, e.item_key"""
