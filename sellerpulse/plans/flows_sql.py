"""Reference SQL (DuckDB dialect) for what the writing jobs report: the rows of
each written output, computed from the line views without writing anything."""

from sellerpulse import config as C
from sellerpulse.functions.calendar import file_stamp
from sellerpulse.plans.lines_sql import with_lines

_STAMP = file_stamp(C.DEFAULT_AS_OF)

_COUNTS = {
    "platform_detail": "SELECT count(*) FROM current_owned_lines",
    "all_detail": "SELECT count(*) FROM current_period_lines l LEFT JOIN product p ON p.productSku = l.sku",
    "stock_class_report": "SELECT count(*) FROM (SELECT DISTINCT salesperson, stock_class FROM current_period_lines) x",
    "scorecard_current": "SELECT count(DISTINCT salesperson) FROM current_period_lines",
    "scorecard_prior": "SELECT count(DISTINCT salesperson) FROM prior_period_lines",
    "account_report": "SELECT count(DISTINCT account) FROM current_period_lines",
    "developer_current": f"""SELECT count(DISTINCT developer) FROM current_period_lines
        WHERE dev_flag = '{C.NEW_DEV}'""",
    "developer_prior": f"""SELECT count(DISTINCT developer) FROM prior_period_lines
        WHERE dev_flag = '{C.NEW_DEV}'""",
}


def _segment_count(view: str) -> str:
    return f"""SELECT
  (SELECT count(DISTINCT site) FROM {view} WHERE platform IN ('ebay', 'amazon', 'shopee'))
  + (SELECT count(DISTINCT CASE WHEN site IN ('Amazon.co.uk', 'UK') THEN 1 ELSE 0 END) FROM {view})
  + (SELECT count(DISTINCT COALESCE(contains(warehouse, 'FBA'), false)) FROM {view}
     WHERE platform = 'amazon')
  + (SELECT count(DISTINCT CASE
       WHEN warehouse IN ('SHZZ [上海中转仓]', 'WZC [温州仓]', 'SH [上海奉贤仓]') THEN 1
       WHEN contains(warehouse, 'FBA') THEN 2
       WHEN warehouse IN ('UK [英国仓]', '4PX-UK [4px英国仓]', '4PX-UK-LONDON [4px英国伦敦仓]') THEN 3
       WHEN warehouse IN ('GSW [古斯美西仓]', 'GSE [古斯美东仓]') THEN 4
       WHEN warehouse = 'SZC [深圳仓]' THEN 5 END) FROM {view})"""


_COUNTS["segment_current"] = _segment_count("current_period_lines")
_COUNTS["segment_prior"] = _segment_count("prior_period_lines")
_COUNTS["segment_report"] = f"SELECT ({_segment_count('current_period_lines')}) + ({_segment_count('prior_period_lines')})"
_COUNTS["statement"] = _COUNTS["all_detail"]


def _outputs(names) -> str:
    return with_lines("\nUNION ALL\n".join(
        f"SELECT '{name}' AS output, CAST(({_COUNTS[name]}) AS BIGINT) AS rows" for name in names))


DAILY_PERFORMANCE_RUN_SQL = _outputs([
    "platform_detail", "all_detail", "stock_class_report", "scorecard_current",
    "scorecard_prior", "account_report", "developer_current", "developer_prior",
    "segment_report", "statement"])

CURRENT_PERIOD_REPORTS_SQL = _outputs([
    "stock_class_report", "scorecard_current", "account_report", "developer_current",
    "segment_current", "platform_detail"])

PRIOR_PERIOD_REPORTS_SQL = _outputs(["scorecard_prior", "developer_prior", "segment_prior"])

WRITE_REPORTS_SQL = with_lines("\nUNION ALL\n".join(
    f"SELECT '{file}' AS file_name, CAST(({_COUNTS[count]}) AS BIGINT) AS rows, {header} AS has_header"
    for file, count, header in [
        (C.ACCOUNT_REPORT_FILE, "account_report", "true"),
        (C.STOCK_CLASS_REPORT_FILE, "stock_class_report", "false"),
        (C.SCORECARD_CURRENT_FILE, "scorecard_current", "true"),
        (C.DEVELOPER_CURRENT_FILE, "developer_current", "true"),
        (C.DEVELOPER_PRIOR_FILE, "developer_prior", "true"),
        (C.SCORECARD_PRIOR_FILE, "scorecard_prior", "true"),
    ]))

WRITE_PLATFORM_DETAIL_SQL = with_lines(f"""SELECT platform || '{_STAMP}' AS file_name,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE owner IS NULL) AS BIGINT) AS unowned
FROM current_owned_lines GROUP BY platform""")

WRITE_PERSONAL_STATEMENTS_SQL = with_lines("""SELECT salesperson, COUNT(*) AS lines,
  CAST(COALESCE(SUM(profit), 0) AS DOUBLE) AS profit, CAST(COALESCE(SUM(revenue), 0) AS DOUBLE) AS revenue
FROM current_period_lines GROUP BY salesperson""")
