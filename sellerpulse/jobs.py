"""Job entry points: each takes a session and the folder (or source) of the tables.

Every function returns a lazy DataFrame over the whole input tables; nothing is
collected.  ``config`` defaults to the standard platforms, eBay sites and run
date; pass a :class:`~sellerpulse.config.RunConfig` to change them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse import config as C
from sellerpulse.functions import calendar, rules
from sellerpulse.operators import tagging
from sellerpulse.operators.ordering import with_position
from sellerpulse.plans import flows, history, sell_through, settlement
from sellerpulse.plans import lines as P
from sellerpulse.plans import reports as R
from sellerpulse.plans import segments as S
from sellerpulse.session import run_dir
from sellerpulse.sources import lookups as L
from sellerpulse.sinks.outputs import Outputs, default_outputs
from sellerpulse.sources import orders as O

Config = C.RunConfig
DEFAULT = C.DEFAULT_CONFIG


def _inputs(spark, tables, config) -> P.RunInputs:
    return P.RunInputs(spark, tables, config)


def _orders(spark, tables, period=C.CURRENT) -> DataFrame:
    return O.read_orders(spark, tables, period)


def _typed(spark, tables, period=C.CURRENT) -> DataFrame:
    return O.coerce_types(_orders(spark, tables, period))


# Sources and lookups ------------------------------------------------------

def scan_orders(spark: SparkSession, tables, config: Config = DEFAULT,
                period: str = C.CURRENT) -> DataFrame:
    """One period's order lines of the configured platforms, as stored text."""
    return O.scan_orders(spark, tables, period, config)


def bind_order_schema(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """The current order table with its sixteen columns named by position."""
    return _orders(spark, tables)


def coerce_types(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return _typed(spark, tables)


def select_platforms(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return O.select_platforms(_orders(spark, tables), config.platforms)


def drop_excluded_skus(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return O.drop_excluded_skus(_orders(spark, tables))


def unparsable_values_report(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """Per order table and parsed column: unreadable and missing values."""
    return R.union_all([
        O.unparsable_values(_orders(spark, tables, period), C.PERIOD_TABLES[period])
        for period in (C.CURRENT, C.PRIOR)
    ])


def account_owners(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return _inputs(spark, tables, config).account_owners()


def product_owners(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return _inputs(spark, tables, config).product_owners()


def product_titles(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return _inputs(spark, tables, config).product_titles()


def launch_list(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return _inputs(spark, tables, config).launch_list()


def clearance_schedule(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return _inputs(spark, tables, config).clearance_schedule()


def new_dev_list(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return _inputs(spark, tables, config).new_dev_list()


def aged_list(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return _inputs(spark, tables, config).aged_list()


# Line rules over every stored line -----------------------------------------

def zero_refund_revenue(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    parts = []
    for period in (C.CURRENT, C.PRIOR):
        typed = _typed(spark, tables, period)
        parts.append(typed.select(
            F.lit(period).alias("period"), "order_code", "order_type",
            rules.zero_refund_revenue(F.col("order_type"), F.col("revenue")).alias("revenue"),
            "profit"))
    return R.union_all(parts)


def zero_resend_cost(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    typed = _typed(spark, tables)
    return typed.select(
        "order_code", "order_type", "quantity",
        rules.zero_resend_cost(F.col("order_type"), F.col("avg_purchase_price"))
        .alias("avg_purchase_price"))


def goods_value(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    priced = zero_resend_cost(spark, tables, config)
    return priced.withColumn(
        "goods_value", rules.goods_value(F.col("quantity"), F.col("avg_purchase_price")))


def warehouse_origin(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return _orders(spark, tables).select(
        "order_code", "warehouse", rules.warehouse_origin(F.col("warehouse")).alias("origin"))


def fba_flag(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return _orders(spark, tables).select(
        "order_code", "warehouse", rules.is_fba(F.col("warehouse")).alias("is_fba"))


def normalize_salesperson(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    assign = L.read_table(spark, tables, "account_assign", config)
    return assign.select(
        "performance", rules.fold_salesperson(F.col("performance")).alias("salesperson"))


def reporting_calendar(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """Assignment month, prior cutoff and file stamp for every date paid on."""
    dates = R.union_all([
        _typed(spark, tables, period).select(F.to_date("paid_at").alias("as_of"))
        for period in (C.CURRENT, C.PRIOR)
    ]).where(F.col("as_of").isNotNull()).distinct()
    as_of = F.col("as_of")
    return dates.select(
        "as_of",
        calendar.assignment_month_col(as_of).alias("assignment_month"),
        calendar.prior_cutoff_col(as_of).alias("prior_cutoff"),
        calendar.file_stamp_col(as_of).alias("file_stamp"))


def prior_period_cutoff(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    cutoff = calendar.prior_cutoff(config.as_of)
    return _typed(spark, tables, C.PRIOR).where(
        F.col("paid_at") < F.lit(cutoff).cast("timestamp_ntz"))


def tag_aged_by_sku(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    tagged = _inputs(spark, tables, config).join_lookups(_orders(spark, tables), "aged")
    not_amazon = ~F.col("platform").eqNullSafe(C.AMAZON)
    return tagged.select("order_code", "platform", "sku", (tagging.is_aged() & not_amazon).alias("is_aged"))


def tag_aged_by_warehouse_sku(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    tagged = _inputs(spark, tables, config).join_lookups(_orders(spark, tables), "aged")
    on_amazon = F.col("platform").eqNullSafe(C.AMAZON)
    return tagged.select("order_code", "platform", "warehouse", "sku", (tagging.is_aged() & on_amazon).alias("is_aged"))


def tag_launch(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    tagged = _inputs(spark, tables, config).join_lookups(_orders(spark, tables), "launch")
    return tagged.select("order_code", "platform", "sku", tagging.is_launch().alias("is_launch"))


def tag_clearance(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    tagged = _inputs(spark, tables, config).join_lookups(_typed(spark, tables), "clearance")
    return tagged.select("order_code", "sku", "paid_at", tagging.is_clearance().alias("is_clearance"))


def tag_new_dev(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    inputs = _inputs(spark, tables, config)
    return R.union_all([
        inputs.join_lookups(_orders(spark, tables, period), f"new_dev_{period}")
        .select(F.lit(period).alias("period"), "order_code", "sku", tagging.dev_flag().alias("dev_flag"))
        for period in (C.CURRENT, C.PRIOR)
    ])


def stock_class(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """The stock class of every stored current line."""
    lines = _inputs(spark, tables, config).join_lookups(_typed(spark, tables), "aged", "launch", "clearance")
    return lines.select(
        "order_code", "platform", "warehouse", "sku", "paid_at",
        tagging.stock_class(tagging.is_aged(), tagging.is_launch(), tagging.is_clearance(),
                            F.col("warehouse")).alias("stock_class"))


# Attribution ----------------------------------------------------------------

def _non_ebay_lines(spark, tables, config) -> DataFrame:
    return O.select_platforms(_orders(spark, tables), config.non_ebay_platforms)


def _ebay_lines(spark, tables, config) -> DataFrame:
    sites = [site for site, _ in config.ebay_sites]
    return (O.select_platforms(_orders(spark, tables), [C.EBAY])
            .where(F.col("site").isin(sites)))


def attribute_by_account(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """Non-eBay lines credited to their account's owner for the assignment month."""
    credited = _inputs(spark, tables, config).join_lookups(_non_ebay_lines(spark, tables, config), "account_owners")
    return credited.select("order_code", "platform", "account", "sku", "owner")


def attribute_by_site_sku(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """eBay lines of configured sites credited to the SKU's owner on that site."""
    credited = _inputs(spark, tables, config).join_lookups(_ebay_lines(spark, tables, config), "product_owners")
    return credited.select("order_code", "site", "sku", "owner")


def union_lines(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """Per-platform and per-site credited lines stacked by column name."""
    cols = ["order_code", "platform", "account", "site", "sku", "owner"]
    inputs = _inputs(spark, tables, config)
    inputs.measure("account_owners", "product_owners")
    by_account = inputs.join_lookups(_non_ebay_lines(spark, tables, config), "account_owners")
    by_site = inputs.join_lookups(_ebay_lines(spark, tables, config), "product_owners")
    return by_account.select(*cols).unionByName(by_site.select(*cols))


# Enriched lines -------------------------------------------------------------

def current_period_lines(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return P.current_period_lines(_inputs(spark, tables, config))


def prior_period_lines(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return P.prior_period_lines(_inputs(spark, tables, config))


def loss_lines(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return P.loss_lines(current_period_lines(spark, tables, config))


def attach_titles(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    inputs = _inputs(spark, tables, config)
    return P.titled_lines(inputs, P.current_period_lines(inputs))


def statement_projection(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return P.statement_projection(attach_titles(spark, tables, config))


# Reports ------------------------------------------------------------------

def sales_by_stock_class(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return R.sales_by_stock_class(current_period_lines(spark, tables, config))


def sales_by_salesperson(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return R.sales_by_salesperson(current_period_lines(spark, tables, config))


def aged_goods_value(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return R.aged_goods_value(current_period_lines(spark, tables, config))


def loss_profit(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return R.loss_profit(loss_lines(spark, tables, config))


def loss_profit_non_aged(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return R.loss_profit_non_aged(loss_lines(spark, tables, config))


def salesperson_scorecard(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return R.salesperson_scorecard(current_period_lines(spark, tables, config))


def account_report(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return R.account_report(current_period_lines(spark, tables, config))


def zero_fill_measures(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return R.zero_fill_measures(current_period_lines(spark, tables, config))


def subset_measures(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return R.subset_measures(current_period_lines(spark, tables, config))


def approx_orders_by_salesperson(spark: SparkSession, tables,
                                 config: Config = DEFAULT) -> DataFrame:
    return R.approx_orders_by_salesperson(current_period_lines(spark, tables, config))


def _both_periods(spark, tables, config):
    inputs = _inputs(spark, tables, config)
    inputs.measure("aged", "launch", "clearance", "new_dev_current", "new_dev_prior", "owners")
    return P.current_period_lines(inputs), P.prior_period_lines(inputs)


def developer_report(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return R.developer_report(*_both_periods(spark, tables, config))


def prior_sales_by_salesperson(spark: SparkSession, tables,
                               config: Config = DEFAULT) -> DataFrame:
    return R.sales_by_salesperson(prior_period_lines(spark, tables, config))


def salesperson_period_comparison(spark: SparkSession, tables,
                                  config: Config = DEFAULT) -> DataFrame:
    return R.salesperson_period_comparison(*_both_periods(spark, tables, config))


def site_report(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return S.site_report(current_period_lines(spark, tables, config))


def uk_split_report(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return S.uk_split_report(current_period_lines(spark, tables, config))


def amazon_fulfilment_report(spark: SparkSession, tables,
                             config: Config = DEFAULT) -> DataFrame:
    return S.amazon_fulfilment_report(current_period_lines(spark, tables, config))


def warehouse_group_report(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return S.warehouse_group_report(current_period_lines(spark, tables, config))


def segment_report(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return S.segment_report(current_period_lines(spark, tables, config))


def stack_periods(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    return S.stack_periods(*_both_periods(spark, tables, config))


def unowned_lines_report(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """Current lines credited to nobody, per platform and unmatched key."""
    return R.unowned_lines_report(P.current_lines(_inputs(spark, tables, config)))


def late_lines_report(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """Per platform, current-extract lines paid before the current month began."""
    inputs = _inputs(spark, tables, config)
    lines = inputs.period_lines(C.CURRENT).withColumn(
        "revenue", rules.zero_refund_revenue(F.col("order_type"), F.col("revenue")))
    month_start = _dt.datetime.strptime(calendar.assignment_month(config.as_of), "%Y%m")
    return R.late_lines_report(lines, month_start)


def repeated_lines_report(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """Per order table and platform, lines stored more than once and what their copies add."""
    parts = [R.repeated_lines_report(_orders(spark, tables, period), C.PERIOD_TABLES[period])
             for period in (C.CURRENT, C.PRIOR)]
    return parts[0].union(parts[1])


def monthly_settlement(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """Settled figures per payment month and salesperson over both extracts."""
    return settlement.monthly_settlement(_inputs(spark, tables, config))


def list_sell_through(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """How every launch, new-product, aged-stock and clearance entry sells."""
    return sell_through.list_sell_through(_inputs(spark, tables, config))


def report_order(spark: SparkSession, tables, config: Config = DEFAULT) -> DataFrame:
    """The stock-class report with the position each row takes in the written file."""
    report = sales_by_stock_class(spark, tables, config)
    return with_position(report, ["salesperson", "stock_class"])


# Writing outputs ------------------------------------------------------------

def _outputs(spark, outputs: Outputs | None) -> Outputs:
    return outputs or default_outputs(spark)


def write_platform_detail(spark: SparkSession, tables, config: Config = DEFAULT,
                          outputs: Outputs | None = None) -> DataFrame:
    """Per-platform detail CSVs stamped with the run date; rows per file."""
    return flows.platform_detail_files(spark, tables, _outputs(spark, outputs), config)


def write_personal_statements(spark: SparkSession, tables, config: Config = DEFAULT,
                              outputs: Outputs | None = None) -> DataFrame:
    """Each salesperson's own current lines as a file; what the files hold per person."""
    return flows.personal_statement_files(spark, tables, _outputs(spark, outputs), config)


def order_history_load(spark: SparkSession, tables, config: Config = DEFAULT,
                       root: str | None = None) -> DataFrame:
    """Load both order extracts into the lasting history under ``root``; their history rows."""
    store = history.OrderHistory(root or run_dir(spark, "history"))
    return history.load_order_history(spark, tables, store, config)


def write_all_detail(spark: SparkSession, tables, config: Config = DEFAULT,
                     outputs: Outputs | None = None) -> DataFrame:
    """The all-platform detail CSV with titles, read back."""
    return flows.all_detail_file(spark, tables, _outputs(spark, outputs), config)


def write_reports(spark: SparkSession, tables, config: Config = DEFAULT,
                  outputs: Outputs | None = None) -> DataFrame:
    """The six report CSVs; rows and header flag per file."""
    return flows.write_reports(spark, tables, _outputs(spark, outputs), config)


def write_segment_report(spark: SparkSession, tables, config: Config = DEFAULT,
                         outputs: Outputs | None = None) -> DataFrame:
    """The segment file of both periods, read back."""
    return flows.segment_report_file(spark, tables, _outputs(spark, outputs), config)


def replace_statement_table(spark: SparkSession, tables, config: Config = DEFAULT,
                            outputs: Outputs | None = None) -> DataFrame:
    """The statement table after replacing its content with the projected lines."""
    return flows.replace_statement(spark, tables, _outputs(spark, outputs), config)


def publish_statement(spark: SparkSession, tables, config: Config = DEFAULT,
                      outputs: Outputs | None = None) -> DataFrame:
    """Publish titled current lines to the statement table; its content after the run."""
    return flows.replace_statement(spark, tables, _outputs(spark, outputs), config)


def current_period_reports(spark: SparkSession, tables, config: Config = DEFAULT,
                           outputs: Outputs | None = None) -> DataFrame:
    return flows.current_period_reports(spark, tables, _outputs(spark, outputs), config)


def prior_period_reports(spark: SparkSession, tables, config: Config = DEFAULT,
                         outputs: Outputs | None = None) -> DataFrame:
    return flows.prior_period_reports(spark, tables, _outputs(spark, outputs), config)


def daily_performance_run(spark: SparkSession, tables, config: Config = DEFAULT,
                          outputs: Outputs | None = None) -> DataFrame:
    """The whole daily job; one row per written output with its row count."""
    return flows.daily_performance_run(spark, tables, _outputs(spark, outputs), config)


def run_config(as_of: _dt.date | None = None, **overrides) -> Config:
    """A RunConfig with the standard defaults and the given changes."""
    base = DEFAULT if as_of is None else DEFAULT.with_as_of(as_of)
    return replace(base, **overrides) if overrides else base
