"""Reading the order tables and lookups from a database through Spark's JDBC source."""

import uuid

import golden
from sellerpulse import jobs
from sellerpulse.sinks.outputs import DERBY_DRIVER
from sellerpulse.sources.tables import TableSource


def test_jobs_read_a_database_like_files(spark, tmp_path):
    files = golden.write_tables(str(tmp_path / "files"))
    url = f"jdbc:derby:memory:orders_{uuid.uuid4().hex};create=true"
    props = {"driver": DERBY_DRIVER}
    for name in ("instant_order", "last_order", "account_assign", "product", "sku_lists",
                 "clearance_batches", "clearance_items"):
        spark.read.parquet(f"{files}/{name}.parquet").write.mode("overwrite").jdbc(url, name, properties=props)
    # Text columns land as CLOB, which the database cannot compare, so filters run in Spark.
    source = TableSource(url, "jdbc", {**props, "pushDownPredicate": "false"},
                         partition_predicates={"instant_order": ["1 = 1"]})
    from_db = sorted(map(tuple, jobs.salesperson_scorecard(spark, source, golden.CONFIG).collect()))
    from_files = sorted(map(tuple, jobs.salesperson_scorecard(spark, files, golden.CONFIG).collect()))
    assert from_db == from_files
    assert jobs.current_period_lines(spark, source, golden.CONFIG).count() == 9


def test_jobs_read_csv_exports_by_position(spark, tmp_path):
    files = golden.write_tables(str(tmp_path / "files"))
    exports = str(tmp_path / "exports")
    for name in ("instant_order", "last_order", "account_assign", "product", "sku_lists",
                 "clearance_batches", "clearance_items"):
        frame = spark.read.parquet(f"{files}/{name}.parquet")
        if name in ("instant_order", "last_order"):
            # Exported headings differ from the job's names; columns bind by position.
            frame = frame.toDF(*[f"列{i}" for i in range(1, 17)])
        frame.write.mode("overwrite").option("header", "true").csv(f"{exports}/{name}.csv")
    source = TableSource(exports, "csv")
    from_csv = sorted(map(tuple, jobs.salesperson_scorecard(spark, source, golden.CONFIG).collect()))
    from_files = sorted(map(tuple, jobs.salesperson_scorecard(spark, files, golden.CONFIG).collect()))
    assert from_csv == from_files
