"""Reading order lines: positional schema, platform and SKU filters, typed values.

Order tables are exported with their own column names (Chinese headings, database
names, or none at all), so columns are bound by position once, here, and by name
everywhere after.  Filters run on the raw text first, so they reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse import config as C
from sellerpulse.functions.parsing import parse_money, parse_quantity, parse_timestamp
from sellerpulse.sources.tables import as_source

MONEY_COLUMNS = ("revenue", "profit", "avg_purchase_price")
PARSED_COLUMNS = MONEY_COLUMNS + ("quantity", "paid_at")


def bind_order_schema(raw: DataFrame) -> DataFrame:
    """Name the sixteen order columns by position, whatever the source calls them."""
    if len(raw.columns) != len(C.ORDER_COLUMNS):
        raise ValueError(
            f"an order table has {len(C.ORDER_COLUMNS)} columns, got {len(raw.columns)}"
        )
    return raw.toDF(*C.ORDER_COLUMNS)


def platform_kept(platforms) -> Column:
    """Platform is exactly one of ``platforms``; each is kept on its own merit."""
    return F.col("platform").isin(list(platforms))


def sku_kept() -> Column:
    """Not one of the test SKUs; a line without a SKU is kept."""
    sku = F.col("sku")
    return sku.isNull() | ~sku.isin(list(C.EXCLUDED_SKUS))


def site_kept(config: C.RunConfig) -> Column:
    """eBay lines are credited per site; lines of sites with no owner column go."""
    sites = [site for site, _ in config.ebay_sites]
    is_ebay = F.col("platform").eqNullSafe(C.EBAY)
    return ~is_ebay | F.coalesce(F.col("site").isin(sites), F.lit(False))


def select_platforms(lines: DataFrame, platforms) -> DataFrame:
    """Keep lines whose platform is exactly one of ``platforms``."""
    return lines.where(platform_kept(platforms))


def drop_excluded_skus(lines: DataFrame) -> DataFrame:
    return lines.where(sku_kept())


def drop_unconfigured_sites(lines: DataFrame, config: C.RunConfig) -> DataFrame:
    return lines.where(site_kept(config))


def coerce_types(lines: DataFrame) -> DataFrame:
    """Parse measures and payment time; only an unreadable value becomes null."""
    parsed = {name: parse_money(F.col(name)) for name in MONEY_COLUMNS}
    parsed["quantity"] = parse_quantity(F.col("quantity"))
    parsed["paid_at"] = parse_timestamp(F.col("paid_at"))
    return lines.select(
        *[parsed[name].alias(name) if name in parsed else F.col(name)
          for name in C.ORDER_COLUMNS]
    )


def read_orders(spark: SparkSession, tables, period: str) -> DataFrame:
    """All rows of one period's order table, columns bound by position, as text."""
    return bind_order_schema(as_source(tables).read(spark, C.PERIOD_TABLES[period]))


def scan_orders(spark: SparkSession, tables, period: str, config: C.RunConfig) -> DataFrame:
    """One period's lines of the configured platforms, as stored text."""
    return select_platforms(read_orders(spark, tables, period), config.platforms)


def filtered_lines(raw: DataFrame, config: C.RunConfig) -> DataFrame:
    """Bound text lines of the configured platforms, test SKUs and unmapped sites
    gone, then typed.  Works on a batch read and on a stream alike."""
    kept = raw.where(platform_kept(config.platforms) & sku_kept() & site_kept(config))
    return coerce_types(kept)


def period_lines(spark: SparkSession, tables, period: str, config: C.RunConfig) -> DataFrame:
    """Filtered and typed lines of one period, before any business rule."""
    return filtered_lines(read_orders(spark, tables, period), config)


def unparsable_values(orders: DataFrame, table_name: str) -> DataFrame:
    """Per parsed column: values present but unreadable, and values missing.

    One aggregation pass over the table; the result has a row per column even
    when nothing is bad.
    """
    parsers = {c: parse_money for c in MONEY_COLUMNS}
    parsers.update(quantity=parse_quantity, paid_at=parse_timestamp)
    aggregates = []
    for c in PARSED_COLUMNS:
        raw_col = F.col(c)
        unreadable = raw_col.isNotNull() & parsers[c](raw_col).isNull()
        aggregates.append(F.count(F.when(unreadable, 1)).alias(f"bad_{c}"))
        aggregates.append(F.count(F.when(raw_col.isNull(), 1)).alias(f"null_{c}"))
    counts = orders.agg(*aggregates)
    stack = ", ".join(f"'{c}', bad_{c}, null_{c}" for c in PARSED_COLUMNS)
    return counts.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(PARSED_COLUMNS)}, {stack}) AS (column_name, bad_values, null_values)",
    )
