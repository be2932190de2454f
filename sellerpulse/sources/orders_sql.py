"""Reference SQL (DuckDB dialect) for reading and parsing order lines.

Tables are views named as in the source (``instant_order``, ``last_order`` …).
The statements restate the parsing rules independently of the Spark code and
serve as its test oracle.
"""

from sellerpulse import config as C

_NAMES = ", ".join(C.ORDER_COLUMNS)


def _money(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(trim({col}) AS DECIMAL(18,4)) END")


_QUANTITY = ("CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+(\\.0+)?') "
             "THEN TRY_CAST(regexp_extract(trim(quantity), '^(-?[0-9]+)', 1) AS INTEGER) END")


def timestamp_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({col} AS TIMESTAMP) "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}} "
            f"[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y/%m/%d %H:%M:%S') END")


def raw_orders_sql(table: str) -> str:
    """The table with its sixteen columns named by position."""
    return f"SELECT * FROM {table} AS t({_NAMES})"


def typed_orders_sql(table: str) -> str:
    return f"""SELECT order_type, platform, site, account, warehouse, order_code, sku,
  listed_owner, developer, {_money('revenue')} AS revenue, item_id,
  {_money('profit')} AS profit, {_QUANTITY} AS quantity,
  {_money('avg_purchase_price')} AS avg_purchase_price,
  {timestamp_sql('paid_at')} AS paid_at, country
FROM ({raw_orders_sql(table)}) raw"""


_PLATFORMS = ", ".join(f"'{p}'" for p in C.DEFAULT_CONFIG.platforms)
_EXCLUDED = ", ".join(f"'{s}'" for s in C.EXCLUDED_SKUS)

BIND_ORDER_SCHEMA_SQL = raw_orders_sql("instant_order")

COERCE_TYPES_SQL = typed_orders_sql("instant_order")

SELECT_PLATFORMS_SQL = (f"SELECT * FROM ({raw_orders_sql('instant_order')}) o "
                        f"WHERE platform IN ({_PLATFORMS})")

SCAN_ORDERS_SQL = SELECT_PLATFORMS_SQL

DROP_EXCLUDED_SKUS_SQL = (f"SELECT * FROM ({raw_orders_sql('instant_order')}) o "
                          f"WHERE sku IS NULL OR sku NOT IN ({_EXCLUDED})")


def _unparsable(table: str) -> str:
    parsers = {"revenue": _money("revenue"), "profit": _money("profit"),
               "quantity": _QUANTITY, "avg_purchase_price": _money("avg_purchase_price"),
               "paid_at": timestamp_sql("paid_at")}
    checks = []
    for col, parsed in parsers.items():
        checks.append(f"""SELECT '{table}' AS table_name, '{col}' AS column_name,
  CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND ({parsed}) IS NULL) AS BIGINT) AS bad_values,
  CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_values
FROM ({raw_orders_sql(table)}) r""")
    return "\nUNION ALL\n".join(checks)


UNPARSABLE_VALUES_REPORT_SQL = _unparsable("instant_order") + "\nUNION ALL\n" + _unparsable("last_order")
