"""Jobs that write files, tables or streams, against reference SQL of their results."""

import pytest

from conftest import assert_same_bag, data_dir, duck_for
from sellerpulse import jobs
from sellerpulse.plans import flows_sql, history_sql, lines_sql, reports_sql, segments_sql
from sellerpulse.streaming import order_stream

CASES = {
    "write_platform_detail": (jobs.write_platform_detail, flows_sql.WRITE_PLATFORM_DETAIL_SQL),
    "write_all_detail": (jobs.write_all_detail, lines_sql.ATTACH_TITLES_SQL),
    "write_personal_statements": (jobs.write_personal_statements, flows_sql.WRITE_PERSONAL_STATEMENTS_SQL),
    "order_history_load": (jobs.order_history_load, history_sql.ORDER_HISTORY_LOAD_SQL),
    "write_reports": (jobs.write_reports, flows_sql.WRITE_REPORTS_SQL),
    "replace_statement_table": (jobs.replace_statement_table, lines_sql.STATEMENT_PROJECTION_SQL),
    "publish_statement": (jobs.publish_statement, lines_sql.STATEMENT_PROJECTION_SQL),
    "current_period_reports": (jobs.current_period_reports, flows_sql.CURRENT_PERIOD_REPORTS_SQL),
    "prior_period_reports": (jobs.prior_period_reports, flows_sql.PRIOR_PERIOD_REPORTS_SQL),
    "daily_performance_run": (jobs.daily_performance_run, flows_sql.DAILY_PERFORMANCE_RUN_SQL),
    "streaming_current_lines": (order_stream.streaming_current_lines,
                                lines_sql.CURRENT_PERIOD_LINES_SQL),
    "streaming_salesperson_totals": (order_stream.streaming_salesperson_totals,
                                     reports_sql.SALES_BY_SALESPERSON_SQL),
    "streaming_segment_totals": (order_stream.streaming_segment_totals,
                                 segments_sql.SEGMENT_REPORT_SQL),
    "streaming_statement_append": (order_stream.streaming_statement_append,
                                   lines_sql.STATEMENT_PROJECTION_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = data_dir(request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    assert_same_bag(job(spark, path), con, sql)
