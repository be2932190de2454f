"""The daily run: enrich both periods, write every report, detail file and table.

One pass over each period's lines gives the totals that all report files come from;
only these totals are kept, and they are small however many lines there are.  The
titled current lines are stored once, in the statement table, and the all-platform
detail file is written from there.

Every output is replaced on a rerun with the same ``as_of``, also where the new content
is empty: the detail files of a date lie in one folder, which a run replaces as a whole.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from sellerpulse import config as C
from sellerpulse.functions.calendar import file_stamp
from sellerpulse.functions.rules import sum_or_zero
from sellerpulse.plans import lines as P
from sellerpulse.plans import reports as R
from sellerpulse.plans import segments as S
from sellerpulse.sinks.csv import read_csv, write_csv
from sellerpulse.sinks.outputs import Outputs


def _stats(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "output string, rows bigint")


# Detail files -------------------------------------------------------------

def _dated(folder: str, outputs: Outputs, config: C.RunConfig) -> str:
    return outputs.path(f"{folder}/{file_stamp(config.as_of)}")


def write_platform_detail(owned: DataFrame, outputs: Outputs, config: C.RunConfig) -> int:
    """Current lines as matched (owner not folded), in one CSV folder per platform with lines."""
    name = F.concat(F.col("platform"), F.lit(file_stamp(config.as_of))).alias("file_name")
    detail = owned.withColumnRenamed("owner", "salesperson").select("*", name)
    return write_csv(detail, _dated(C.PLATFORM_DETAIL_DIR, outputs, config), partition_by=["file_name"])


def read_platform_detail(spark: SparkSession, outputs: Outputs, schema: StructType, config: C.RunConfig) -> DataFrame:
    """What the date's files hold; ``schema`` is that of the lines, ``file_name`` is added."""
    named = StructType(schema.fields + [StructField("file_name", StringType(), True)])
    return read_csv(spark, _dated(C.PLATFORM_DETAIL_DIR, outputs, config), named)


def write_personal_statements(current: DataFrame, outputs: Outputs, config: C.RunConfig) -> int:
    """Each salesperson's lines in a CSV folder of their own.

    A folder is named by the readable part of the name and a digest of all of it, so
    different names never share one.  A person with very many lines gets several files.
    """
    readable = F.substring(F.regexp_replace("salesperson", r"[^\p{L}\p{N}]+", "_"), 1, 40)
    person = F.concat(readable, F.lit("-"), F.substring(F.sha2("salesperson", 256), 1, 32))
    named = current.select("*", person.alias("person")).hint("rebalance", "person")
    return write_csv(named, _dated(C.PERSONAL_STATEMENT_DIR, outputs, config), partition_by=["person"])


def read_personal_statements(spark: SparkSession, outputs: Outputs, schema: StructType, config: C.RunConfig) -> DataFrame:
    return read_csv(spark, _dated(C.PERSONAL_STATEMENT_DIR, outputs, config), schema).select(*schema.names)


def write_all_detail(titled: DataFrame, outputs: Outputs) -> int:
    return write_csv(titled, outputs.path(C.ALL_DETAIL_FILE))


def read_all_detail(spark: SparkSession, outputs: Outputs, schema) -> DataFrame:
    return read_csv(spark, outputs.path(C.ALL_DETAIL_FILE), schema)


# Report files -------------------------------------------------------------

def current_report_files(totals: DataFrame) -> list[tuple]:
    """(file, frame, sort keys, header) of the current-period report files.

    ``totals`` are the current lines' report totals (:func:`reports.report_totals`).
    """
    return [
        (C.ACCOUNT_REPORT_FILE, R.account_totals(totals), ["account"], True),
        (C.STOCK_CLASS_REPORT_FILE, R.stock_class_totals(totals), ["salesperson", "stock_class"], False),
        (C.SCORECARD_CURRENT_FILE, R.scorecard_totals(totals), ["salesperson"], True),
        (C.DEVELOPER_CURRENT_FILE, R.new_product_totals(totals), ["developer"], True),
    ]


def prior_report_files(totals: DataFrame) -> list[tuple]:
    """The prior-period report files, from the prior lines' report totals."""
    return [
        (C.DEVELOPER_PRIOR_FILE, R.new_product_totals(totals), ["developer"], True),
        (C.SCORECARD_PRIOR_FILE, R.scorecard_totals(totals).select("salesperson", "profit", "revenue"),
         ["salesperson"], True),
    ]


def write_report_files(spark: SparkSession, files: list[tuple], outputs: Outputs) -> list[tuple]:
    """Write each report in its order; return (file, rows, has_header)."""
    return [(name, write_csv(frame, outputs.path(name), header=header, sort_by=keys), header)
            for name, frame, keys, header in files]


# Segment file -------------------------------------------------------------

# Folders of the segment file, named so that the current period comes first.
_SEGMENT_PARTS = {C.CURRENT: 1, C.PRIOR: 2}

SEGMENT_FILE_SCHEMA = StructType([
    StructField("period_label", StringType(), True), StructField("segment", StringType(), True),
    StructField("segment_rank", IntegerType(), True), StructField("profit", DoubleType(), True),
    StructField("revenue", DoubleType(), True), StructField("refund_profit", DoubleType(), True),
])


def write_segments(segments: DataFrame, period: str, outputs: Outputs) -> int:
    """Current rows replace the whole file; prior rows replace only the prior part."""
    part = _SEGMENT_PARTS[period]
    labelled = segments.select(F.lit(C.PERIOD_LABELS[period]).alias("period_label"), *segments.columns)
    if period == C.CURRENT:
        return write_csv(labelled.withColumn("part", F.lit(part)), outputs.path(C.SEGMENT_FILE),
                         partition_by=["part"], sort_by=["segment_rank"])
    return write_csv(labelled, outputs.path(f"{C.SEGMENT_FILE}/part={part}"), sort_by=["segment_rank"])


def read_segments(spark: SparkSession, outputs: Outputs) -> DataFrame:
    return read_csv(spark, outputs.path(C.SEGMENT_FILE), SEGMENT_FILE_SCHEMA).select(*SEGMENT_FILE_SCHEMA.names)


# Flows --------------------------------------------------------------------

class DailyRun:
    """One run of the job over a set of tables, writing to ``outputs``."""

    def __init__(self, spark: SparkSession, tables, outputs: Outputs,
                 config: C.RunConfig = C.DEFAULT_CONFIG):
        self.spark = spark
        self.inputs = P.RunInputs(spark, tables, config)
        self.outputs = outputs
        self.config = config
        self._kept: list[DataFrame] = []

    def keep(self, frame: DataFrame) -> DataFrame:
        kept = frame.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(kept)
        return kept

    def release(self) -> None:
        for frame in self._kept:
            frame.unpersist()
        self._kept.clear()

    def totals(self, lines: DataFrame) -> DataFrame:
        return self.keep(R.report_totals(lines))

    def current_flow(self) -> list[tuple[str, int]]:
        """Per-platform detail, current reports and the current segment rows."""
        self.inputs.measure()
        owned = P.current_lines(self.inputs)
        self.current = P.with_salesperson(owned)
        detail_rows = write_platform_detail(owned, self.outputs, self.config)
        totals = self.totals(self.current)
        written = write_report_files(self.spark, current_report_files(totals), self.outputs)
        segment_rows = write_segments(S.segment_report_of(R.place_totals(totals)), C.CURRENT, self.outputs)
        counts = {name: rows for name, rows, _ in written}
        return [
            ("stock_class_report", counts[C.STOCK_CLASS_REPORT_FILE]),
            ("scorecard_current", counts[C.SCORECARD_CURRENT_FILE]),
            ("account_report", counts[C.ACCOUNT_REPORT_FILE]),
            ("developer_current", counts[C.DEVELOPER_CURRENT_FILE]),
            ("segment_current", segment_rows),
            ("platform_detail", detail_rows),
        ]

    def prior_flow(self) -> list[tuple[str, int]]:
        """Prior scorecard, prior developer rows and the prior segment rows."""
        self.inputs.measure()
        totals = self.totals(P.prior_period_lines(self.inputs))
        written = write_report_files(self.spark, prior_report_files(totals), self.outputs)
        segment_rows = write_segments(S.segment_report_of(R.place_totals(totals)), C.PRIOR, self.outputs)
        counts = {name: rows for name, rows, _ in written}
        return [
            ("scorecard_prior", counts[C.SCORECARD_PRIOR_FILE]),
            ("developer_prior", counts[C.DEVELOPER_PRIOR_FILE]),
            ("segment_prior", segment_rows),
        ]

    def publish(self) -> list[tuple[str, int]]:
        """The statement table, and the all-platform detail with titles from the stored rows."""
        stored = self.outputs.statement.replace(P.statement_projection(P.titled_lines(self.inputs, self.current)))
        rows = write_all_detail(P.titled_statement(stored), self.outputs)
        return [("all_detail", rows), ("statement", rows)]


def current_period_reports(spark: SparkSession, tables, outputs: Outputs,
                           config: C.RunConfig = C.DEFAULT_CONFIG) -> DataFrame:
    run = DailyRun(spark, tables, outputs, config)
    try:
        return _stats(spark, run.current_flow())
    finally:
        run.release()


def prior_period_reports(spark: SparkSession, tables, outputs: Outputs,
                         config: C.RunConfig = C.DEFAULT_CONFIG) -> DataFrame:
    run = DailyRun(spark, tables, outputs, config)
    try:
        return _stats(spark, run.prior_flow())
    finally:
        run.release()


def daily_performance_run(spark: SparkSession, tables, outputs: Outputs,
                          config: C.RunConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Run both flows and publish; one row per written output with its rows."""
    run = DailyRun(spark, tables, outputs, config)
    try:
        current = dict(run.current_flow())
        published = dict(run.publish())
        prior = dict(run.prior_flow())
    finally:
        run.release()
    segment_rows = read_segments(spark, outputs).count()
    return _stats(spark, [
        ("platform_detail", current["platform_detail"]),
        ("all_detail", published["all_detail"]),
        ("stock_class_report", current["stock_class_report"]),
        ("scorecard_current", current["scorecard_current"]),
        ("scorecard_prior", prior["scorecard_prior"]),
        ("account_report", current["account_report"]),
        ("developer_current", current["developer_current"]),
        ("developer_prior", prior["developer_prior"]),
        ("segment_report", segment_rows),
        ("statement", published["statement"]),
    ])


def write_reports(spark: SparkSession, tables, outputs: Outputs,
                  config: C.RunConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """The six report files of the run; one row per file with rows and header flag."""
    run = DailyRun(spark, tables, outputs, config)
    try:
        run.inputs.measure()
        current = run.totals(P.current_period_lines(run.inputs))
        prior = run.totals(P.prior_period_lines(run.inputs))
        written = write_report_files(
            spark, current_report_files(current) + prior_report_files(prior), outputs)
    finally:
        run.release()
    return spark.createDataFrame(written, "file_name string, rows bigint, has_header boolean")


def platform_detail_files(spark: SparkSession, tables, outputs: Outputs,
                          config: C.RunConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Write the per-platform detail files; lines and lines without an owner that each file holds."""
    owned = P.current_lines(P.RunInputs(spark, tables, config))
    write_platform_detail(owned, outputs, config)
    stored = read_platform_detail(spark, outputs, owned.withColumnRenamed("owner", "salesperson").schema, config)
    return stored.groupBy("file_name").agg(
        F.count("*").alias("rows"), F.count(F.when(F.col("salesperson").isNull(), 1)).alias("unowned"))


def personal_statement_files(spark: SparkSession, tables, outputs: Outputs,
                             config: C.RunConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Write each salesperson's own lines to their file; what the files hold per person."""
    current = P.current_period_lines(P.RunInputs(spark, tables, config))
    write_personal_statements(current, outputs, config)
    return read_personal_statements(spark, outputs, current.schema, config).groupBy("salesperson").agg(
        F.count("*").alias("lines"), sum_or_zero(F.col("profit")).cast("double").alias("profit"),
        sum_or_zero(F.col("revenue")).cast("double").alias("revenue"))


def segment_report_file(spark: SparkSession, tables, outputs: Outputs,
                        config: C.RunConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Write the segment file, current rows first and then prior, and read it back."""
    inputs = P.RunInputs(spark, tables, config)
    write_segments(S.segment_report(P.current_period_lines(inputs)), C.CURRENT, outputs)
    write_segments(S.segment_report(P.prior_period_lines(inputs)), C.PRIOR, outputs)
    rows = read_segments(spark, outputs)
    first = F.col("period_label") == C.PERIOD_LABELS[C.CURRENT]
    return rows.orderBy(F.desc(first), "segment_rank").select("period_label", "segment", "profit", "revenue", "refund_profit")


def all_detail_file(spark: SparkSession, tables, outputs: Outputs,
                    config: C.RunConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Write the all-platform detail file with titles and read it back."""
    inputs = P.RunInputs(spark, tables, config)
    titled = P.titled_lines(inputs, P.current_period_lines(inputs))
    write_all_detail(titled, outputs)
    return read_all_detail(spark, outputs, titled.schema)


def replace_statement(spark: SparkSession, tables, outputs: Outputs,
                      config: C.RunConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Replace the statement table with the titled current lines; read it back."""
    inputs = P.RunInputs(spark, tables, config)
    projected = P.statement_projection(P.titled_lines(inputs, P.current_period_lines(inputs)))
    outputs.statement.replace(projected)
    return outputs.statement.read(spark)
