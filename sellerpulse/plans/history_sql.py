"""Reference SQL (DuckDB dialect) for the history rows of the two extracts of the default run."""

from sellerpulse import config as C
from sellerpulse.plans.history import extract_months
from sellerpulse.sources.orders_sql import typed_orders_sql

ORDER_HISTORY_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT *, '{month}' AS extract_month, strftime(paid_at, '%Y%m') AS paid_month "
    f"FROM ({typed_orders_sql(C.PERIOD_TABLES[period])}) o WHERE paid_at IS NOT NULL"
    for period, month in extract_months(C.DEFAULT_AS_OF).items())
