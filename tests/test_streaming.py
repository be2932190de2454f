"""Streaming jobs: results equal the batch jobs, across restarts and replayed batches."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from conftest import bag, data_dir
from sellerpulse import jobs
from sellerpulse.streaming import order_stream as ST

PARTS = 4


@pytest.fixture(scope="module")
def pieces(tmp_path_factory):
    """The small sample's current orders cut into files that arrive one by one."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "instant_order.parquet"))
    folder = tmp_path_factory.mktemp("pieces")
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(paths, inbox):
    os.makedirs(inbox, exist_ok=True)
    for path in paths:
        target = os.path.join(inbox, path.name)
        if not os.path.exists(target):
            os.link(path, target)


CASES = {
    "lines": (ST.streaming_current_lines, jobs.current_period_lines),
    "totals": (ST.streaming_salesperson_totals, jobs.sales_by_salesperson),
    "segments": (ST.streaming_segment_totals, jobs.segment_report),
    "statement": (ST.streaming_statement_append, jobs.statement_projection),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_restart_resumes_without_loss_or_repeats(spark, pieces, tmp_path, name):
    stream_job, batch_job = CASES[name]
    tables = data_dir("sf0.001")
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")
    _arrive(pieces[:2], inbox)
    stream_job(spark, tables, work_dir=work, source_path=inbox, max_files_per_trigger=1).collect()
    _arrive(pieces[2:], inbox)
    got = stream_job(spark, tables, work_dir=work, source_path=inbox, max_files_per_trigger=1)
    want = batch_job(spark, tables)
    assert got.columns == want.columns
    assert bag(got.collect()) == bag(want.collect())


@pytest.mark.parametrize("name", ["lines", "totals"])
def test_replayed_batch_adds_nothing_twice(spark, pieces, tmp_path, name):
    stream_job, batch_job = CASES[name]
    tables = data_dir("sf0.001")
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")
    _arrive(pieces, inbox)
    stream_job(spark, tables, work_dir=work, source_path=inbox, max_files_per_trigger=1).collect()
    # Forget that the last batch was committed, as after a crash between its
    # write and its commit; the restarted query runs that batch again.
    folder = os.path.join(work, "checkpoint", "commits")
    last = max(int(os.path.basename(p)) for p in glob.glob(os.path.join(folder, "[0-9]*")))
    for leftover in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(folder, leftover)):
            os.remove(os.path.join(folder, leftover))
    got = stream_job(spark, tables, work_dir=work, source_path=inbox, max_files_per_trigger=1)
    assert bag(got.collect()) == bag(batch_job(spark, tables).collect())
