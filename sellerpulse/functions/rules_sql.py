"""Reference SQL (DuckDB dialect) for the per-line rules and the calendar."""

from sellerpulse import config as C
from sellerpulse.sources.lookups_sql import _quoted
from sellerpulse.sources.orders_sql import raw_orders_sql, typed_orders_sql

_ZERO = "CAST(0 AS DECIMAL(18,4))"

ZERO_REFUND_REVENUE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{period}' AS period, order_code, order_type,
  CASE WHEN order_type = 'refund' THEN {_ZERO} ELSE revenue END AS revenue, profit
FROM ({typed_orders_sql(table)}) o""" for period, table in C.PERIOD_TABLES.items())

ZERO_RESEND_COST_SQL = f"""SELECT order_code, order_type, quantity,
  CASE WHEN order_type = 'resend' THEN {_ZERO} ELSE avg_purchase_price END AS avg_purchase_price
FROM ({typed_orders_sql('instant_order')}) o"""

GOODS_VALUE_SQL = f"""SELECT *, TRY_CAST(CAST(quantity AS DECIMAL(10,0)) * avg_purchase_price
  AS DECIMAL(18,4)) AS goods_value FROM ({ZERO_RESEND_COST_SQL}) r"""

WAREHOUSE_ORIGIN_SQL = f"""SELECT order_code, warehouse,
  CASE WHEN warehouse IN ({_quoted(C.DOMESTIC_WAREHOUSES)}) THEN '{C.DOMESTIC}'
       ELSE '{C.OVERSEAS}' END AS origin
FROM ({raw_orders_sql('instant_order')}) o"""

FBA_FLAG_SQL = f"""SELECT order_code, warehouse, COALESCE(contains(warehouse, 'FBA'), false) AS is_fba
FROM ({raw_orders_sql('instant_order')}) o"""

NORMALIZE_SALESPERSON_SQL = f"""SELECT performance, lower(COALESCE(performance, '{C.UNASSIGNED}'))
  AS salesperson FROM account_assign"""

REPORTING_CALENDAR_SQL = f"""SELECT as_of,
  strftime(as_of - INTERVAL 2 DAY, '%Y%m') AS assignment_month,
  CAST(CAST(as_of - INTERVAL 1 MONTH AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) AS prior_cutoff,
  strftime(as_of, '%Y%m%d') AS file_stamp
FROM (SELECT DISTINCT CAST(paid_at AS DATE) AS as_of FROM (
  SELECT paid_at FROM ({typed_orders_sql('instant_order')}) a
  UNION ALL SELECT paid_at FROM ({typed_orders_sql('last_order')}) b) p
  WHERE paid_at IS NOT NULL) d"""
