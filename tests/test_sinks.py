"""Files and tables written by the jobs: bytes, round trips and reruns."""

import dataclasses
import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from conftest import bag, data_dir
from sellerpulse import config as C
from sellerpulse import jobs
from sellerpulse.plans import flows
from sellerpulse.plans.reports import repeated_lines_report
from sellerpulse.sinks.csv import BOM, ROWS_PER_FILE, read_csv, write_csv
from sellerpulse.sinks.outputs import Outputs, folder_outputs, private_statement_table


@pytest.fixture()
def outputs(tmp_path):
    return folder_outputs(str(tmp_path / "out"))


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return golden.write_tables(str(tmp_path_factory.mktemp("golden")))


def _parts(folder):
    return sorted(glob.glob(os.path.join(folder, "**", "*.csv"), recursive=True))


def test_csv_round_trip_keeps_text_nulls_and_spaces(spark, tmp_path):
    # Awkward text values made up for the test.
    rows = [(" lead", "trail ", 'say "hi", ok', "line\nbreak", "", None, Decimal("1.2300"),
             dt.datetime(2026, 5, 1, 2, 3, 4)),
            (None, "日本", "a,b", None, None, "x", None, None)]
    schema = ("a string, b string, c string, d string, e string, f string, g decimal(18,4), "
              "h timestamp_ntz")
    frame = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "rt")
    assert write_csv(frame, path) == 2
    back = read_csv(spark, path, frame.schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    first = open(_parts(path)[0], "rb").read()
    assert first.startswith(BOM.encode("utf-8") + b"a,b,c")


def test_large_outputs_are_cut_into_files_of_bounded_size(spark, tmp_path):
    rows = spark.range(0, 2 * ROWS_PER_FILE + 1, 1, 1).select(F.col("id").cast("string").alias("a"), F.lit("x\ny").alias("b"))
    assert write_csv(rows, str(tmp_path / "whole")) == rows.count()
    assert write_csv(rows, str(tmp_path / "bare"), header=False, sort_by=["a"]) == rows.count()
    for name, header in (("whole", True), ("bare", False)):
        assert len(glob.glob(str(tmp_path / name / "*.csv"))) >= 3
        back = read_csv(spark, str(tmp_path / name), rows.schema, header=header)
        assert back.exceptAll(rows).isEmpty() and back.count() == rows.count()


def test_headerless_report_starts_with_mark_and_keeps_order(spark, tables, outputs):
    files = {r["file_name"]: r for r in jobs.write_reports(spark, tables, golden.CONFIG, outputs).collect()}
    assert files[C.STOCK_CLASS_REPORT_FILE]["has_header"] is False
    assert all(r["has_header"] for n, r in files.items() if n != C.STOCK_CLASS_REPORT_FILE)
    (part,) = _parts(outputs.path(C.STOCK_CLASS_REPORT_FILE))
    text = open(part, "rb").read().decode("utf-8")
    assert text.startswith(BOM + "alice,")
    names = [line.split(",")[0].lstrip(BOM) for line in text.splitlines()]
    assert names == sorted(names)
    scorecard = open(_parts(outputs.path(C.SCORECARD_PRIOR_FILE))[0], encoding="utf-8-sig").read()
    assert scorecard.splitlines()[1:] == ["alice,12.0,60.0", "bob,-18.0,0.0"]


def detail_files(outputs):
    """The detail files there are, by name; each lies in the folder of its date."""
    return sorted(p.rsplit("file_name=", 1)[1] for p in glob.glob(outputs.path(C.PLATFORM_DETAIL_DIR) + "/*/file_name=*"))


def test_rerun_replaces_detail_files_of_that_date_only(spark, tables, outputs):
    jobs.write_platform_detail(spark, tables, golden.CONFIG, outputs).collect()
    other_day = dataclasses.replace(golden.CONFIG, as_of=dt.date(2024, 3, 23))
    jobs.write_platform_detail(spark, tables, other_day, outputs).collect()
    again = {r["file_name"]: r["rows"] for r in
             jobs.write_platform_detail(spark, tables, golden.CONFIG, outputs).collect()}
    assert detail_files(outputs) == sorted(f"{p}{d}" for p in ("amazon", "ebay", "shopee", "wish")
                                           for d in ("20240322", "20240323"))
    fewer = dataclasses.replace(golden.CONFIG, platforms=("amazon", "walmart"))
    jobs.write_platform_detail(spark, tables, fewer, outputs).collect()
    assert detail_files(outputs) == sorted(["amazon20240322"] + [f"{p}20240323" for p in ("amazon", "ebay", "shopee", "wish")])
    assert again == {"amazon20240322": 3, "ebay20240322": 2, "shopee20240322": 2,
                     "wish20240322": 2}


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_statement_table_is_replaced_not_appended(spark, tables, outputs, kind):
    if kind == "database":
        outputs = Outputs(outputs.root, private_statement_table())
    first = jobs.publish_statement(spark, tables, golden.CONFIG, outputs).count()
    second = jobs.replace_statement_table(spark, tables, golden.CONFIG, outputs)
    assert first == second.count() == 9
    assert second.columns == [theirs for _, theirs in C.STATEMENT_COLUMNS]


def test_daily_run_twice_gives_same_outputs(spark, tables, outputs):
    once = sorted(map(tuple, jobs.daily_performance_run(spark, tables, golden.CONFIG, outputs).collect()))
    twice = sorted(map(tuple, jobs.daily_performance_run(spark, tables, golden.CONFIG, outputs).collect()))
    assert once == twice
    assert outputs.statement.read(spark).count() == 9


def test_segment_file_holds_current_rows_first(spark, tables, outputs):
    jobs.write_segment_report(spark, tables, golden.CONFIG, outputs).collect()
    text = "".join(open(part, encoding="utf-8-sig").read() for part in _parts(outputs.path(C.SEGMENT_FILE)))
    rows = [line.split(",") for line in text.splitlines() if not line.startswith("period_label")]
    assert [row[0] for row in rows] == sorted((row[0] for row in rows), key=["本期", "上期"].index)
    for period in ("本期", "上期"):
        ranks = [int(row[2]) for row in rows if row[0] == period]
        assert ranks == list(range(1, len(ranks) + 1)) != []


def test_personal_statements_never_share_a_file(spark, outputs):
    # Names made up for the test: spaces, slashes, case, other scripts, nothing at all.
    names = ["lan ruo", "lan ruo ", "lan/ruo", "lan_ruo", "..", "", "兰若", "x" * 300, "未指定"]
    lines = spark.createDataFrame([(name, 'a "b", c', None, "") for name in names * 2], "salesperson string, a string, b string, c string")
    assert flows.write_personal_statements(lines, outputs, golden.CONFIG) == 18
    files = glob.glob(outputs.path(C.PERSONAL_STATEMENT_DIR) + "/20240322/person=*")
    assert len(files) == len(names)
    for file in files:
        held = read_csv(spark, file, lines.schema).collect()
        assert len(held) == 2 and held[0] == held[1] and tuple(held[0])[1:] == ('a "b", c', None, "")
    assert flows.write_personal_statements(lines.where("salesperson = '..'"), outputs, golden.CONFIG) == 2
    assert len(glob.glob(outputs.path(C.PERSONAL_STATEMENT_DIR) + "/20240322/person=*")) == 1


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_report_files_hold_the_reports(spark, outputs, sample):
    folder = data_dir(sample)
    jobs.write_reports(spark, folder, outputs=outputs).collect()
    developers = jobs.developer_report(spark, folder)
    expected = {
        C.ACCOUNT_REPORT_FILE: (jobs.account_report(spark, folder), True),
        C.STOCK_CLASS_REPORT_FILE: (jobs.sales_by_stock_class(spark, folder), False),
        C.SCORECARD_CURRENT_FILE: (jobs.salesperson_scorecard(spark, folder), True),
        C.DEVELOPER_CURRENT_FILE: (developers.where("period = 'current'").drop("period"), True),
        C.DEVELOPER_PRIOR_FILE: (developers.where("period = 'prior'").drop("period"), True),
        C.SCORECARD_PRIOR_FILE: (jobs.prior_sales_by_salesperson(spark, folder), True),
    }
    for name, (frame, header) in expected.items():
        written = read_csv(spark, outputs.path(name), frame.schema, header=header)
        assert bag(written.collect()) == bag(frame.collect()), name


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_reruns_leave_nothing_stale(spark, tables, outputs, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        jobs.write_platform_detail(spark, tables, golden.CONFIG, outputs).collect()
        both = jobs.write_segment_report(spark, tables, golden.CONFIG, outputs).collect()
        assert {r["period_label"] for r in both} == {"本期", "上期"}
        # A day on which neither extract has a line that the job keeps.
        none = dataclasses.replace(golden.CONFIG, platforms=("walmart",))
        assert jobs.write_segment_report(spark, tables, none, outputs).collect() == []
        empty = tables_without_lines(spark, tables, outputs.root + "-empty")
        assert jobs.write_platform_detail(spark, empty, golden.CONFIG, outputs).collect() == []
        assert jobs.write_segment_report(spark, empty, golden.CONFIG, outputs).collect() == []
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def tables_without_lines(spark, tables, folder):
    """The same lookups with order tables that hold no line."""
    for path in glob.glob(tables + "/*.parquet"):
        frame = spark.read.parquet(path)
        if "order" in os.path.basename(path):
            frame = frame.limit(0)
        frame.write.parquet(os.path.join(folder, os.path.basename(path)))
    return folder


def test_repeated_lines_are_counted_in_full(spark, tmp_path):
    line = {c: "x" for c in C.ORDER_COLUMNS} | {"platform": "ebay", "order_type": "sale", "revenue": "2.50", "profit": "-1"}
    refund = line | {"order_type": "refund", "sku": None}
    rows = [line, refund, line, refund, line, line | {"quantity": "2.0"}]
    for name in C.PERIOD_TABLES.values():
        frame = spark.createDataFrame([tuple(r[c] for c in C.ORDER_COLUMNS) for r in rows],
                                      ", ".join(f"{c} string" for c in C.ORDER_COLUMNS))
        frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = sorted(map(tuple, jobs.repeated_lines_report(spark, str(tmp_path)).collect()))
    assert found == [("instant_order", "ebay", 2, 3, 5.0, -3.0), ("last_order", "ebay", 2, 3, 5.0, -3.0)]


def test_repeated_lines_are_told_apart_by_every_column(spark):
    texts = [("x", None), (None, "x"), ("x1:y", "z"), ("x", "1:yz"), ("", None), (None, None), ("-", None)]
    rows = [tuple({"site": a, "account": b}.get(c, "x") for c in C.ORDER_COLUMNS) for a, b in texts]
    orders = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in C.ORDER_COLUMNS))
    assert repeated_lines_report(orders, "t").collect() == []
    assert [r["extra_copies"] for r in repeated_lines_report(orders.union(orders), "t").collect()] == [len(texts)]


def test_repeated_lines_are_counted_by_short_keys(spark):
    plan = jobs.repeated_lines_report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "HashAggregate(keys=[line" in line]
    assert grouped and not any("warehouse" in line or "item_id" in line for line in grouped)
    # Nothing is held in memory between the scan and the first exchange.
    scanned = plan.split("Exchange hashpartitioning(line")
    assert len(scanned) == 3 and not any("Aggregate" in part.split("FileScan")[0] for part in scanned[1:])


def test_scans_read_only_what_a_report_needs(spark):
    plan = jobs.fba_flag(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.split("ReadSchema: struct<")[1].split(">")[0].count(":") == 2
