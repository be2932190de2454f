"""Reference SQL (DuckDB dialect) for the reports, over the line views of
:mod:`sellerpulse.plans.lines_sql`.  Subset measures are computed as separate
aggregates joined back, the way a spreadsheet user would build them."""

from datetime import timedelta

from sellerpulse import config as C
from sellerpulse.plans.lines_sql import with_lines

_AGED = f"'{C.AGED}'"
_LOSS = ("profit < 0 AND order_type IS DISTINCT FROM 'refund' "
         "AND order_type IS DISTINCT FROM 'resend'")


def _sum(expr: str) -> str:
    return f"CAST(COALESCE(SUM({expr}), 0) AS DOUBLE)"


SALES_BY_STOCK_CLASS_SQL = with_lines(f"""SELECT salesperson, stock_class,
  {_sum('profit')} AS profit, {_sum('revenue')} AS revenue
FROM current_period_lines GROUP BY salesperson, stock_class""")

SALES_BY_SALESPERSON_SQL = with_lines(f"""SELECT salesperson,
  {_sum('profit')} AS profit, {_sum('revenue')} AS revenue
FROM current_period_lines GROUP BY salesperson""")

AGED_GOODS_VALUE_SQL = with_lines(f"""SELECT salesperson,
  CAST(SUM(COALESCE(goods_value, 0)) AS DOUBLE) AS aged_goods_value
FROM current_period_lines WHERE stock_class = {_AGED} GROUP BY salesperson""")

LOSS_PROFIT_SQL = with_lines(f"""SELECT salesperson, CAST(SUM(profit) AS DOUBLE) AS loss_profit
FROM current_period_lines WHERE {_LOSS} GROUP BY salesperson""")

LOSS_PROFIT_NON_AGED_SQL = with_lines(f"""SELECT salesperson,
  CAST(SUM(profit) AS DOUBLE) AS loss_profit_non_aged
FROM current_period_lines WHERE {_LOSS} AND stock_class <> {_AGED} GROUP BY salesperson""")

SALESPERSON_SCORECARD_SQL = with_lines(f"""SELECT t.salesperson, t.profit, t.revenue,
  a.aged_goods_value, l.loss_profit, n.loss_profit_non_aged
FROM (SELECT salesperson, {_sum('profit')} AS profit, {_sum('revenue')} AS revenue
      FROM current_period_lines GROUP BY salesperson) t
LEFT JOIN (SELECT salesperson, CAST(SUM(COALESCE(goods_value, 0)) AS DOUBLE) AS aged_goods_value
      FROM current_period_lines WHERE stock_class = {_AGED} GROUP BY salesperson) a
  ON a.salesperson = t.salesperson
LEFT JOIN (SELECT salesperson, CAST(SUM(profit) AS DOUBLE) AS loss_profit
      FROM current_period_lines WHERE {_LOSS} GROUP BY salesperson) l
  ON l.salesperson = t.salesperson
LEFT JOIN (SELECT salesperson, CAST(SUM(profit) AS DOUBLE) AS loss_profit_non_aged
      FROM current_period_lines WHERE {_LOSS} AND stock_class <> {_AGED} GROUP BY salesperson) n
  ON n.salesperson = t.salesperson""")

ACCOUNT_REPORT_SQL = with_lines(f"""SELECT t.account, t.revenue, t.profit,
  COALESCE(f.fba_revenue, 0) AS fba_revenue, COALESCE(f.fba_profit, 0) AS fba_profit
FROM (SELECT account, {_sum('revenue')} AS revenue, {_sum('profit')} AS profit
      FROM current_period_lines WHERE account IS NOT NULL GROUP BY account) t
LEFT JOIN (SELECT account, {_sum('revenue')} AS fba_revenue, {_sum('profit')} AS fba_profit
      FROM current_period_lines WHERE account IS NOT NULL AND contains(warehouse, 'FBA')
      GROUP BY account) f ON f.account = t.account""")

ZERO_FILL_MEASURES_SQL = with_lines(f"""SELECT platform, account,
  {_sum("CASE WHEN order_type = 'refund' THEN profit END")} AS refund_profit,
  {_sum("CASE WHEN contains(warehouse, 'FBA') THEN revenue END")} AS fba_revenue
FROM current_period_lines WHERE account IS NOT NULL GROUP BY platform, account""")

SUBSET_MEASURES_SQL = with_lines(f"""SELECT salesperson,
  {_sum('revenue')} AS revenue, {_sum('profit')} AS profit,
  {_sum("CASE WHEN order_type = 'refund' THEN revenue END")} AS refund_revenue,
  {_sum("CASE WHEN order_type = 'refund' THEN profit END")} AS refund_profit
FROM current_period_lines GROUP BY salesperson""")

DEVELOPER_REPORT_SQL = with_lines(f"""SELECT 'current' AS period, developer,
  {_sum('profit')} AS profit, {_sum('revenue')} AS revenue
FROM current_period_lines WHERE dev_flag = '{C.NEW_DEV}' AND developer IS NOT NULL GROUP BY developer
UNION ALL
SELECT 'prior' AS period, developer, {_sum('profit')} AS profit, {_sum('revenue')} AS revenue
FROM prior_period_lines WHERE dev_flag = '{C.NEW_DEV}' AND developer IS NOT NULL GROUP BY developer""")

PRIOR_SALES_BY_SALESPERSON_SQL = with_lines(f"""SELECT salesperson,
  {_sum('profit')} AS profit, {_sum('revenue')} AS revenue
FROM prior_period_lines GROUP BY salesperson""")

SALESPERSON_PERIOD_COMPARISON_SQL = with_lines(f"""SELECT COALESCE(c.salesperson, p.salesperson) AS salesperson,
  COALESCE(c.profit, 0) AS current_profit, COALESCE(c.revenue, 0) AS current_revenue,
  COALESCE(p.profit, 0) AS prior_profit, COALESCE(p.revenue, 0) AS prior_revenue
FROM (SELECT salesperson, {_sum('profit')} AS profit, {_sum('revenue')} AS revenue
      FROM current_period_lines GROUP BY salesperson) c
FULL OUTER JOIN (SELECT salesperson, {_sum('profit')} AS profit, {_sum('revenue')} AS revenue
      FROM prior_period_lines GROUP BY salesperson) p ON c.salesperson = p.salesperson""")

REPORT_ORDER_SQL = with_lines(f"""SELECT CAST(row_number() OVER (ORDER BY salesperson, stock_class) AS INTEGER)
    AS position, salesperson, stock_class, profit, revenue
FROM (SELECT salesperson, stock_class, {_sum('profit')} AS profit, {_sum('revenue')} AS revenue
      FROM current_period_lines GROUP BY salesperson, stock_class) r""")

UNOWNED_LINES_REPORT_SQL = with_lines(f"""SELECT platform,
  CASE WHEN platform <> 'ebay' THEN account END AS account,
  CASE WHEN platform = 'ebay' THEN site END AS site,
  CASE WHEN platform = 'ebay' THEN sku END AS sku,
  CAST(count(*) AS BIGINT) AS lines, {_sum('revenue')} AS revenue, {_sum('profit')} AS profit
FROM current_owned_lines WHERE owner IS NULL GROUP BY 1, 2, 3, 4""")

LATE_LINES_REPORT_SQL = with_lines(f"""SELECT platform, CAST(count(*) AS BIGINT) AS lines,
  {_sum("CASE WHEN order_type = 'refund' THEN 0 ELSE revenue END")} AS revenue,
  {_sum('profit')} AS profit, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at
FROM current_filtered
WHERE paid_at < TIMESTAMP '{(C.DEFAULT_AS_OF - timedelta(days=2)).strftime("%Y-%m-01 00:00:00")}'
GROUP BY platform""")
