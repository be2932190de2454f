"""Current-period jobs on Structured Streaming, for order lines that keep arriving.

New order files are picked up as they land; the lookups are static tables
joined to each micro-batch (broadcast when their size bound allows).  Progress
and aggregation state live in a checkpoint folder under the shared folder, so a
stopped or failed query resumes where it left off:

* line facts go to a file sink, whose commit log makes every micro-batch land exactly
  once, also when it is retried;
* statement rows go to the statement table that the daily run fills, one part per
  micro-batch;
* running totals are kept as streaming state; each micro-batch replaces the
  published result table with the complete, current totals, so a retried batch
  publishes the same table again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerpulse import config as C
from sellerpulse.functions.rules import sum_or_zero
from sellerpulse.plans import lines as P
from sellerpulse.plans import segments as S
from sellerpulse.session import run_dir
from sellerpulse.sinks.folder_table import FolderTable
from sellerpulse.sinks.outputs import folder_outputs
from sellerpulse.sources.orders import bind_order_schema
from sellerpulse.sources.tables import as_source


@dataclass(frozen=True)
class StreamPlaces:
    """Checkpoint and output folders of one streaming job."""

    checkpoint: str
    output: str


def stream_places(spark: SparkSession, name: str, work_dir: str | None = None) -> StreamPlaces:
    base = (work_dir or run_dir(spark, name)).rstrip("/")
    return StreamPlaces(f"{base}/checkpoint", f"{base}/output")


def order_stream(spark: SparkSession, tables, source_path: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Current order lines as a stream of bound text lines.

    ``source_path`` is a folder (or pattern) where order files arrive; by default
    the current order table of ``tables``.
    """
    source = as_source(tables)
    path = source_path or source.stream_path(C.CURRENT_ORDERS_TABLE)
    layout = (spark.read.format(source.format).options(**source.options).load(path).schema
              if source_path else source.layout(spark, C.CURRENT_ORDERS_TABLE))
    reader = spark.readStream.schema(layout).format(source.format).options(**source.options)
    if source.format == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return bind_order_schema(reader.load(path))


def _trigger(writer, available_now: bool, interval: str | None):
    return writer.trigger(availableNow=True) if available_now or not interval \
        else writer.trigger(processingTime=interval)


def start_current_lines(inputs: P.RunInputs, stream: DataFrame, places: StreamPlaces,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append enriched current lines to a Parquet folder, exactly once per batch."""
    lines = P.current_period_lines(inputs, stream)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("path", places.output).option("checkpointLocation", places.checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_statement_append(inputs: P.RunInputs, stream: DataFrame, places: StreamPlaces,
                           available_now: bool = True, interval: str | None = None,
                           table: FolderTable | None = None) -> StreamingQuery:
    """Add titled lines to the statement table, by default one in the output folder.

    Each batch is a part of the table named by the stream and the batch's number, so a
    batch that is retried replaces itself.
    """
    target = table or statement_table(places)
    lines = P.current_period_lines(inputs, stream)

    def add(batch: DataFrame, batch_id: int) -> None:
        target.put(f"{places.checkpoint}/{batch_id}", batch)

    writer = (P.statement_projection(P.titled_lines(inputs, lines)).writeStream.outputMode("append")
              .foreachBatch(add).option("checkpointLocation", places.checkpoint))
    return _trigger(writer, available_now, interval).start()


def statement_table(places: StreamPlaces) -> FolderTable:
    return folder_outputs(places.output).statement


def _replace_result(path: str, finish=None):
    def publish(batch: DataFrame, batch_id: int) -> None:
        FolderTable(path).replace(finish(batch) if finish else batch)
    return publish


def start_salesperson_totals(inputs: P.RunInputs, stream: DataFrame, places: StreamPlaces,
                             available_now: bool = True,
                             interval: str | None = None) -> StreamingQuery:
    """Running profit and revenue per salesperson, kept as checkpointed state."""
    lines = P.current_period_lines(inputs, stream)
    totals = lines.groupBy("salesperson").agg(
        sum_or_zero(F.col("profit")).cast("double").alias("profit"),
        sum_or_zero(F.col("revenue")).cast("double").alias("revenue"))
    writer = (totals.writeStream.outputMode("complete")
              .foreachBatch(_replace_result(places.output))
              .option("checkpointLocation", places.checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_segment_totals(inputs: P.RunInputs, stream: DataFrame, places: StreamPlaces,
                         available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """The running segment report; ranks are given to each published result."""
    lines = P.current_period_lines(inputs, stream)
    writer = (S.place_sums(lines).writeStream.outputMode("complete")
              .foreachBatch(_replace_result(places.output, S.segment_report_of))
              .option("checkpointLocation", places.checkpoint))
    return _trigger(writer, available_now, interval).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _published(spark: SparkSession, places: StreamPlaces) -> DataFrame:
    return FolderTable(places.output).read(spark)


def _run(spark, tables, config, name, start, work_dir=None, source_path=None,
         max_files_per_trigger=None, read=_published) -> DataFrame:
    places = stream_places(spark, name, work_dir)
    inputs = P.RunInputs(spark, tables, config)
    stream = order_stream(spark, tables, source_path, max_files_per_trigger)
    run_to_end(start(inputs, stream, places))
    return read(spark, places)


def streaming_current_lines(spark: SparkSession, tables, config: C.RunConfig = C.DEFAULT_CONFIG,
                            work_dir: str | None = None, source_path: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all order lines available now; return the accumulated line facts."""
    return _run(spark, tables, config, "streaming_current_lines", start_current_lines,
                work_dir, source_path, max_files_per_trigger,
                lambda spark, places: spark.read.parquet(places.output))


def streaming_salesperson_totals(spark: SparkSession, tables,
                                 config: C.RunConfig = C.DEFAULT_CONFIG,
                                 work_dir: str | None = None, source_path: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, tables, config, "streaming_salesperson_totals", start_salesperson_totals,
                work_dir, source_path, max_files_per_trigger)


def streaming_segment_totals(spark: SparkSession, tables, config: C.RunConfig = C.DEFAULT_CONFIG,
                             work_dir: str | None = None, source_path: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, tables, config, "streaming_segment_totals", start_segment_totals,
                work_dir, source_path, max_files_per_trigger)


def streaming_statement_append(spark: SparkSession, tables,
                               config: C.RunConfig = C.DEFAULT_CONFIG,
                               work_dir: str | None = None, source_path: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, tables, config, "streaming_statement_append", start_statement_append,
                work_dir, source_path, max_files_per_trigger,
                lambda spark, places: statement_table(places).read(spark))
