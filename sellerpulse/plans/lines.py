"""The enriched order-line facts every report sums.

:func:`current_lines` and :func:`prior_lines` are single lazy plans: one scan of
the period's order table, native filters and parsing, then left joins to the
lookups (broadcast when measured small).  They keep the owner as matched; the
folded ``salesperson`` column is added by :func:`with_salesperson`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse import config as C
from sellerpulse.functions import rules
from sellerpulse.functions.calendar import prior_cutoff
from sellerpulse.operators import attribution, tagging
from sellerpulse.operators.joins import Lookup, LookupSides, count_rows
from sellerpulse.sources import lookups as L
from sellerpulse.sources.orders import filtered_lines, period_lines

class RunInputs:
    """The tables of one run and its lookups, built once and shared by its plans."""

    def __init__(self, spark: SparkSession, tables, config: C.RunConfig = C.DEFAULT_CONFIG):
        self.spark = spark
        self.tables = tables
        self.config = config
        self._cache: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}
        self.sides = LookupSides(config.broadcast_row_limit, self.table_rows)
        self._sides_built = False

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = L.read_table(self.spark, self.tables, name, self.config)
        return self._cache[name]

    def table_rows(self, names) -> dict[str, int]:
        """Row counts of source tables, counted together once per run."""
        todo = [n for n in names if n not in self._rows]
        self._rows.update(count_rows({n: self.table(n) for n in todo}))
        return {n: self._rows[n] for n in names}

    # Lookups as the business defines them.
    def account_owners(self) -> DataFrame:
        return L.account_owners_for(self.table("account_assign"), self.config)

    def product_owners(self) -> DataFrame:
        return L.product_owners(self.table("product"), self.config.site_columns)

    def product_titles(self) -> DataFrame:
        return L.product_titles(self.table("product"))

    def clearance_schedule(self) -> DataFrame:
        return L.clearance_schedule(self.table("clearance_batches"),
                                    self.table("clearance_items"))

    def launch_list(self) -> DataFrame:
        return L.launch_list(self.table("sku_lists"))

    def new_dev_list(self) -> DataFrame:
        return L.new_dev_list(self.table("sku_lists"))

    def aged_list(self) -> DataFrame:
        return L.aged_list(self.table("sku_lists"))

    def clearance_start_lists(self) -> DataFrame:
        """All active clearance starts of each SKU, in order."""
        return self.clearance_schedule().groupBy(F.col("sku").alias("_start_sku")).agg(
            F.array_sort(F.collect_set("starts_at")).alias("starts"))

    def _build_sides(self) -> None:
        if self._sides_built:
            return
        lists, items, product = {"sku_lists": 1}, {"clearance_items": 1}, {"product": len(self.config.ebay_sites)}

        def add(name: str, build, bound: dict[str, int], keys) -> None:
            self.sides.add(name, Lookup(build, bound, keys))

        add("aged", lambda: tagging.aged_side(self.aged_list()), lists, tagging.aged_keys)
        add("launch", lambda: tagging.launch_side(self.launch_list()), lists, tagging.launch_keys)
        add("clearance", lambda: tagging.clearance_side(L.clearance_starts(self.clearance_schedule())), items,
            tagging.clearance_keys)
        add("clearance_starts", self.clearance_start_lists, items, lambda: [(F.col("sku"), "_start_sku")])
        for period in (C.CURRENT, C.PRIOR):
            add(f"new_dev_{period}", lambda period=period: tagging.new_dev_side(self.new_dev_list(), period), lists,
                tagging.new_dev_keys)
        add("owners", lambda: attribution.owner_side(self.account_owners(), self.product_owners(), self.config),
            {"account_assign": 1, **product}, attribution.owner_keys)
        add("account_owners", lambda: attribution.account_side(self.account_owners()), {"account_assign": 1},
            attribution.account_keys)
        add("product_owners", lambda: attribution.site_sku_side(self.product_owners()), product, attribution.site_sku_keys)
        add("titles", lambda: attribution.titles_side(self.product_titles()), {"product": 1}, attribution.title_keys)
        self._sides_built = True

    def join_lookups(self, lines: DataFrame, *names: str) -> DataFrame:
        """The lines with the columns of the named lookups; none is lost if nothing matches."""
        self._build_sides()
        return self.sides.join(lines, *names)

    def measure(self, *names: str) -> dict[str, int]:
        """Row bounds of the named lookups, from one count of their source tables."""
        self._build_sides()
        return self.sides.row_bounds(*names)

    def period_lines(self, period: str) -> DataFrame:
        """Typed lines of the configured platforms, test SKUs and unmapped sites gone."""
        return period_lines(self.spark, self.tables, period, self.config)


def current_lines(inputs: RunInputs, raw: DataFrame | None = None) -> DataFrame:
    """Current lines with stock class, developer flag, goods value and raw owner.

    ``raw`` are bound text lines to enrich instead of the current order table,
    such as a stream of new lines.  The plan is one chain of left joins to the
    lookups followed by a single projection of every rule.
    """
    lines = inputs.period_lines(C.CURRENT) if raw is None else filtered_lines(raw, inputs.config)
    joined = inputs.join_lookups(lines, "aged", "launch", "clearance", "new_dev_current", "owners")
    order_type = F.col("order_type")
    price = rules.zero_resend_cost(order_type, F.col("avg_purchase_price"))
    computed = {
        "revenue": rules.zero_refund_revenue(order_type, F.col("revenue")),
        "avg_purchase_price": price,
    }
    return joined.select(
        *[computed[c].alias(c) if c in computed else F.col(c) for c in C.ORDER_COLUMNS],
        tagging.stock_class(tagging.is_aged(), tagging.is_launch(), tagging.is_clearance(),
                            F.col("warehouse")).alias("stock_class"),
        tagging.dev_flag().alias("dev_flag"),
        rules.goods_value(F.col("quantity"), price).alias("goods_value"),
        "owner")


def prior_lines(inputs: RunInputs, raw: DataFrame | None = None) -> DataFrame:
    """Prior lines paid before the cutoff, refunds zeroed, prior flag, raw owner.

    They are credited to the owners of the current assignment month, so the two
    periods compare the same people.
    """
    cutoff = F.lit(prior_cutoff(inputs.config.as_of)).cast("timestamp_ntz")
    lines = inputs.period_lines(C.PRIOR) if raw is None else filtered_lines(raw, inputs.config)
    joined = inputs.join_lookups(lines.where(F.col("paid_at") < cutoff), "new_dev_prior", "owners")
    revenue = rules.zero_refund_revenue(F.col("order_type"), F.col("revenue"))
    return joined.select(
        *[revenue.alias(c) if c == "revenue" else F.col(c) for c in C.ORDER_COLUMNS],
        tagging.dev_flag().alias("dev_flag"), "owner")


def with_salesperson(lines: DataFrame) -> DataFrame:
    """Replace the raw owner by the folded salesperson name."""
    cols = [c for c in lines.columns if c != "owner"]
    return lines.select(*cols, rules.fold_salesperson(F.col("owner")).alias("salesperson"))


def current_period_lines(inputs: RunInputs, raw: DataFrame | None = None) -> DataFrame:
    return with_salesperson(current_lines(inputs, raw))


def prior_period_lines(inputs: RunInputs) -> DataFrame:
    return with_salesperson(prior_lines(inputs))


def loss_lines(current: DataFrame) -> DataFrame:
    """Lines sold at a loss that are neither refunds nor resends, marked if aged."""
    return current.where(rules.is_loss_line(F.col("order_type"), F.col("profit"))).select(
        "order_code", "order_type", "sku", "salesperson", "stock_class", "profit",
        rules.is_aged(F.col("stock_class")).alias("is_aged"))


def titled_lines(inputs: RunInputs, current: DataFrame) -> DataFrame:
    """Current lines with the product title, for the detail file and the statement."""
    return inputs.join_lookups(current, "titles").select(*current.columns, "product_title")


def statement_projection(titled: DataFrame) -> DataFrame:
    """Rename titled lines to the statement table's database column names."""
    return titled.select(*[F.col(ours).alias(theirs) for ours, theirs in C.STATEMENT_COLUMNS])


def titled_statement(statement: DataFrame) -> DataFrame:
    """The titled lines that rows of the statement table came from."""
    return statement.select(*[F.col(theirs).alias(ours) for ours, theirs in C.STATEMENT_COLUMNS])
