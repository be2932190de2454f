"""Reports: grouped sums over the enriched lines.

Each report is one ``groupBy`` whose subset measures (refunds, FBA, aged, loss
lines) are conditional sums inside the same aggregation, so a report costs one
partial aggregation per task and one small shuffle, whatever the number of
measures.  Sums run in decimal and are cast to double only in the result, so
they do not depend on partitioning.  Lines with a null group key are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse import config as C
from sellerpulse.functions import rules
from sellerpulse.functions.parsing import parse_money
from sellerpulse.functions.rules import sum_or_zero


def _double(column, name: str):
    return column.cast("double").alias(name)


def sales_by_stock_class(current: DataFrame) -> DataFrame:
    return (current.where(F.col("salesperson").isNotNull() & F.col("stock_class").isNotNull())
            .groupBy("salesperson", "stock_class")
            .agg(_double(sum_or_zero(F.col("profit")), "profit"),
                 _double(sum_or_zero(F.col("revenue")), "revenue")))


def sales_by_salesperson(lines: DataFrame) -> DataFrame:
    """Profit and revenue per salesperson; also the prior-period scorecard."""
    return (lines.groupBy("salesperson")
            .agg(_double(sum_or_zero(F.col("profit")), "profit"),
                 _double(sum_or_zero(F.col("revenue")), "revenue")))


def aged_goods_value(current: DataFrame) -> DataFrame:
    return (current.where(rules.is_aged(F.col("stock_class")))
            .groupBy("salesperson")
            .agg(_double(F.sum(F.coalesce(F.col("goods_value"), F.lit(0))), "aged_goods_value")))


def loss_profit(loss: DataFrame) -> DataFrame:
    return loss.groupBy("salesperson").agg(_double(F.sum("profit"), "loss_profit"))


def loss_profit_non_aged(loss: DataFrame) -> DataFrame:
    return (loss.where(~F.col("is_aged")).groupBy("salesperson")
            .agg(_double(F.sum("profit"), "loss_profit_non_aged")))


def salesperson_scorecard(current: DataFrame) -> DataFrame:
    """One row per salesperson; subset measures are null when nothing qualifies."""
    aged = rules.is_aged(F.col("stock_class"))
    loss = rules.is_loss_line(F.col("order_type"), F.col("profit"))
    return current.groupBy("salesperson").agg(
        _double(sum_or_zero(F.col("profit")), "profit"),
        _double(sum_or_zero(F.col("revenue")), "revenue"),
        _double(F.sum(F.when(aged, F.coalesce(F.col("goods_value"), F.lit(0)))), "aged_goods_value"),
        _double(F.sum(F.when(loss, F.col("profit"))), "loss_profit"),
        _double(F.sum(F.when(loss & ~aged, F.col("profit"))), "loss_profit_non_aged"),
    )


def account_report(current: DataFrame) -> DataFrame:
    """Per account name alone (a name on two platforms is one row), with FBA part."""
    fba = rules.is_fba(F.col("warehouse"))
    return (current.where(F.col("account").isNotNull()).groupBy("account").agg(
        _double(sum_or_zero(F.col("revenue")), "revenue"),
        _double(sum_or_zero(F.col("profit")), "profit"),
        _double(sum_or_zero(F.when(fba, F.col("revenue"))), "fba_revenue"),
        _double(sum_or_zero(F.when(fba, F.col("profit"))), "fba_profit"),
    ))


def zero_fill_measures(current: DataFrame) -> DataFrame:
    """Refund profit and FBA revenue per (platform, account), 0 rather than missing."""
    refund = rules.is_refund(F.col("order_type"))
    fba = rules.is_fba(F.col("warehouse"))
    return (current.where(F.col("account").isNotNull()).groupBy("platform", "account").agg(
        _double(sum_or_zero(F.when(refund, F.col("profit"))), "refund_profit"),
        _double(sum_or_zero(F.when(fba, F.col("revenue"))), "fba_revenue"),
    ))


def subset_measures(current: DataFrame) -> DataFrame:
    """Totals beside refund sums per salesperson, keeping those without refunds."""
    refund = rules.is_refund(F.col("order_type"))
    return current.groupBy("salesperson").agg(
        _double(sum_or_zero(F.col("revenue")), "revenue"),
        _double(sum_or_zero(F.col("profit")), "profit"),
        _double(sum_or_zero(F.when(refund, F.col("revenue"))), "refund_revenue"),
        _double(sum_or_zero(F.when(refund, F.col("profit"))), "refund_profit"),
    )


def _tagged(lines: DataFrame, period: str, columns) -> DataFrame:
    return lines.select(F.lit(period).alias("period"), *columns)


def developer_totals(lines: DataFrame, period: str) -> DataFrame:
    """Newly developed products per developer, for one period's lines."""
    return (lines.where((F.col("dev_flag") == C.NEW_DEV) & F.col("developer").isNotNull())
            .groupBy("developer")
            .agg(_double(sum_or_zero(F.col("profit")), "profit"),
                 _double(sum_or_zero(F.col("revenue")), "revenue"))
            .select(F.lit(period).alias("period"), "developer", "profit", "revenue"))


def developer_report(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Newly developed products per (period, developer)."""
    return developer_totals(current, C.CURRENT).unionByName(developer_totals(prior, C.PRIOR))


def salesperson_period_comparison(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Current and prior figures side by side: one aggregation over both periods."""
    cols = ["salesperson", "profit", "revenue"]
    both = _tagged(current, C.CURRENT, cols).unionByName(_tagged(prior, C.PRIOR, cols))
    is_current = F.col("period") == C.CURRENT
    is_prior = F.col("period") == C.PRIOR
    return both.groupBy("salesperson").agg(
        _double(sum_or_zero(F.when(is_current, F.col("profit"))), "current_profit"),
        _double(sum_or_zero(F.when(is_current, F.col("revenue"))), "current_revenue"),
        _double(sum_or_zero(F.when(is_prior, F.col("profit"))), "prior_profit"),
        _double(sum_or_zero(F.when(is_prior, F.col("revenue"))), "prior_revenue"),
    )


def approx_orders_by_salesperson(current: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct orders per salesperson (HyperLogLog++ sketches).

    Sketches merge across tasks, so a salesperson with a huge share of lines is
    combined map-side like any sum; no order codes are gathered in one place.
    """
    return current.groupBy("salesperson").agg(
        F.approx_count_distinct("order_code", rsd=relative_error).cast("bigint").alias("orders"))


def unowned_lines_report(owned: DataFrame) -> DataFrame:
    """Lines credited to no one, per platform and the key that found no owner.

    Off eBay the key is the account; on eBay it is the site and SKU.  A line
    without an owner is never duplicated by the owner join, so counts are exact.
    """
    on_ebay = F.col("platform").eqNullSafe(C.EBAY)
    return (owned.where(F.col("owner").isNull())
            .groupBy("platform",
                     F.when(~on_ebay, F.col("account")).alias("account"),
                     F.when(on_ebay, F.col("site")).alias("site"),
                     F.when(on_ebay, F.col("sku")).alias("sku"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 _double(sum_or_zero(F.col("revenue")), "revenue"),
                 _double(sum_or_zero(F.col("profit")), "profit")))


def late_lines_report(lines: DataFrame, month_start) -> DataFrame:
    """Per platform, lines of the current extract paid before the current month."""
    late = lines.where(F.col("paid_at") < F.lit(month_start).cast("timestamp_ntz"))
    return late.groupBy("platform").agg(
        F.count(F.lit(1)).alias("lines"),
        _double(sum_or_zero(F.col("revenue")), "revenue"),
        _double(sum_or_zero(F.col("profit")), "profit"),
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"))


# Report totals --------------------------------------------------------------
#
# All reports of the daily run come from one pass over a period's lines.  It groups them
# in four ways at once, so what is kept has a row per person and stock class, per account,
# per developer and per place, however many lines there are.

PEOPLE, ACCOUNTS, DEVELOPERS, PLACES = "people", "accounts", "developers", "places"
_GROUPS = {PEOPLE: ("salesperson", "stock_class"), ACCOUNTS: ("account",), DEVELOPERS: ("new_product_developer",),
           PLACES: ("platform", "site", "warehouse")}


def report_totals(lines: DataFrame) -> DataFrame:
    """Sums per person and stock class, account, developer of new products, and place.

    ``kind`` says which of these a row is.  Prior lines have no stock class or goods value.
    """
    missing = {"stock_class": "string", "goods_value": "decimal(18,4)"}
    lines = lines.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in missing.items() if name not in lines.columns],
                         F.when(F.col("dev_flag") == C.NEW_DEV, F.col("developer")).alias("new_product_developer"))
    refund, fba = rules.is_refund(F.col("order_type")), rules.is_fba(F.col("_warehouse"))
    loss, aged = rules.is_loss_line(F.col("order_type"), F.col("profit")), rules.is_aged(F.col("_stock_class"))
    measures = {
        "profit": F.col("profit"), "revenue": F.col("revenue"), "refund_profit": F.when(refund, F.col("profit")),
        "fba_revenue": F.when(fba, F.col("revenue")), "fba_profit": F.when(fba, F.col("profit")),
        "aged_goods_value": F.when(aged, F.coalesce("goods_value", F.lit(0))),
        "loss_profit": F.when(loss, F.col("profit")), "loss_profit_non_aged": F.when(loss & ~aged, F.col("profit")),
    }
    # A grouped column is null in the rows of other groupings, so measures read copies.
    keys = [F.col(name) for names in _GROUPS.values() for name in names]
    valued = lines.select("*", F.col("warehouse").alias("_warehouse"), F.col("stock_class").alias("_stock_class")).select(
        *keys, *[value.alias(f"_{name}") for name, value in measures.items()])
    kind = F.coalesce(*[F.when(F.grouping(names[0]) == 0, name) for name, names in _GROUPS.items()])
    sets = [[F.col(name) for name in names] for names in _GROUPS.values()]
    return valued.groupingSets(sets, *keys).agg(kind.alias("kind"), *[F.sum(f"_{name}").alias(name) for name in measures])


def _totals(totals: DataFrame, kind: str) -> DataFrame:
    return totals.where(F.col("kind") == kind)


def _doubles(*names: str, missing_as_zero: bool = True):
    return [_double(F.coalesce(name, F.lit(0)) if missing_as_zero else F.col(name), name) for name in names]


def stock_class_totals(totals: DataFrame) -> DataFrame:
    """:func:`sales_by_stock_class` from the report totals."""
    return _totals(totals, PEOPLE).where("salesperson is not null and stock_class is not null").select(
        "salesperson", "stock_class", *_doubles("profit", "revenue"))


def scorecard_totals(totals: DataFrame) -> DataFrame:
    """:func:`salesperson_scorecard` from the report totals."""
    subsets = ("aged_goods_value", "loss_profit", "loss_profit_non_aged")
    people = _totals(totals, PEOPLE).groupBy("salesperson").agg(
        *[F.sum(name).alias(name) for name in ("profit", "revenue", *subsets)])
    return people.select("salesperson", *_doubles("profit", "revenue"), *_doubles(*subsets, missing_as_zero=False))


def account_totals(totals: DataFrame) -> DataFrame:
    """:func:`account_report` from the report totals."""
    return _totals(totals, ACCOUNTS).where("account is not null").select(
        "account", *_doubles("revenue", "profit", "fba_revenue", "fba_profit"))


def new_product_totals(totals: DataFrame) -> DataFrame:
    """One period's part of :func:`developer_report`, without the period."""
    return _totals(totals, DEVELOPERS).where("new_product_developer is not null").select(
        F.col("new_product_developer").alias("developer"), *_doubles("profit", "revenue"))


def place_totals(totals: DataFrame) -> DataFrame:
    """The sums that the segment report starts from."""
    return _totals(totals, PLACES).select("platform", "site", "warehouse", "profit", "revenue", "refund_profit")


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_lines_report(orders: DataFrame, table_name: str) -> DataFrame:
    """Stored lines that are equal in every column, per platform: how many, and the
    revenue and profit of the copies beyond the first.  ``orders`` is unparsed text.

    Lines are told apart by a SHA-256 digest of all columns.  They are dealt out by it before
    they are counted: few have copies, so counting ahead would only keep each line in memory."""
    # With its length before it, no value can run into the next or pass for a missing one.
    values = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in C.ORDER_COLUMNS]
    line = F.unhex(F.sha2(F.concat(*values), 256)).alias("line")
    short = orders.select(line, "platform", "order_type", "revenue", "profit").repartition("line")
    lines = short.groupBy(*short.columns).agg(F.count("*").alias("copies")).where("copies > 1")
    extra = F.col("copies") - 1
    revenue = rules.zero_refund_revenue(F.col("order_type"), parse_money(F.col("revenue")))

    def added(value):
        return F.coalesce(F.sum(value * extra), F.lit(0)).cast("double")

    return lines.groupBy("platform").agg(
        F.count("*").alias("repeated_lines"), F.sum(extra).alias("extra_copies"),
        added(revenue).alias("extra_revenue"), added(parse_money(F.col("profit"))).alias("extra_profit"),
    ).select(F.lit(table_name).alias("table_name"), "*")
