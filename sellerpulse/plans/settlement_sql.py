"""Reference SQL (DuckDB dialect) for the monthly settlement: every line joined to its owners one by one."""

from sellerpulse import config as C
from sellerpulse.plans.lines_sql import LINES_CTES
from sellerpulse.sources.lookups_sql import PRODUCT_OWNERS_SQL, _quoted

MONTHLY_SETTLEMENT_SQL = f"""WITH {LINES_CTES},
dated AS (SELECT *, strftime(paid_at, '%Y%m') AS paid_month
  FROM (SELECT * FROM current_filtered UNION ALL SELECT * FROM prior_filtered) b),
owned AS (SELECT d.*, COALESCE(a.performance, p.salesperson) AS owner
  FROM dated d
  LEFT JOIN account_assign a ON d.platform <> 'ebay' AND a.platform = d.platform AND a.account = d.account
    AND a.createtime = d.paid_month AND a.performance NOT IN ({_quoted(C.ACCOUNT_PLACEHOLDERS)})
  LEFT JOIN ({PRODUCT_OWNERS_SQL}) p ON d.platform = 'ebay' AND p.site = d.site AND p.sku = d.sku)
SELECT paid_month, lower(COALESCE(owner, '{C.UNASSIGNED}')) AS salesperson, COUNT(*) AS lines,
  CAST(COALESCE(SUM(profit), 0) AS DOUBLE) AS profit,
  CAST(COALESCE(SUM(CASE WHEN order_type = 'refund' THEN 0 ELSE revenue END), 0) AS DOUBLE) AS revenue
FROM owned GROUP BY 1, 2"""
