"""Reference SQL (DuckDB dialect) for the segment report: one grouped query per
segment kind, stacked, then ranked in report order."""

from sellerpulse import config as C
from sellerpulse.plans.lines_sql import with_lines
from sellerpulse.sources.lookups_sql import _quoted

_MEASURES = """CAST(COALESCE(SUM(profit), 0) AS DOUBLE) AS profit,
  CAST(COALESCE(SUM(revenue), 0) AS DOUBLE) AS revenue,
  CAST(COALESCE(SUM(CASE WHEN order_type = 'refund' THEN profit END), 0) AS DOUBLE) AS refund_profit"""

_GROUP_CASES = "\n".join(
    f"    WHEN contains(warehouse, 'FBA') THEN '{name}'" if members is None
    else f"    WHEN warehouse IN ({_quoted(members)}) THEN '{name}'"
    for name, members in C.WAREHOUSE_GROUPS)

_FIXED_ORDER = "\n".join(
    f"    WHEN '{name}' THEN {i}" for i, name in enumerate(C.FIXED_SEGMENT_ORDER, start=1))


def _segments(view: str) -> str:
    return f"""SELECT 0 AS kind, site AS segment, {_MEASURES} FROM {view}
WHERE platform IN ({_quoted(C.SITE_REPORT_PLATFORMS)}) AND site IS NOT NULL GROUP BY site
UNION ALL
SELECT 1, CASE WHEN site IN ({_quoted(C.UK_SITES)}) THEN '{C.UK_SEGMENT}' ELSE '{C.NON_UK_SEGMENT}' END,
  {_MEASURES} FROM {view} GROUP BY 2
UNION ALL
SELECT 2, CASE WHEN contains(warehouse, 'FBA') THEN '{C.AMAZON_FBA_SEGMENT}'
  ELSE '{C.AMAZON_NON_FBA_SEGMENT}' END, {_MEASURES} FROM {view} WHERE platform = 'amazon' GROUP BY 2
UNION ALL
SELECT 3, g, {_MEASURES} FROM (SELECT *, CASE
{_GROUP_CASES}
    END AS g FROM {view}) w WHERE g IS NOT NULL GROUP BY g"""


def _ranked(view: str, label: str | None = None) -> str:
    label_col = f"'{label}' AS period_label, " if label else ""
    return f"""SELECT {label_col}segment, CAST(row_number() OVER (ORDER BY kind,
  CASE WHEN kind = 0 THEN 0 ELSE CASE segment
{_FIXED_ORDER}
  END END, segment) AS INTEGER) AS segment_rank, profit, revenue, refund_profit
FROM ({_segments(view)}) s"""


def _one_kind(kind: int, name: str = "segment") -> str:
    return with_lines(f"""SELECT segment AS {name}, profit, revenue, refund_profit
FROM ({_segments('current_period_lines')}) s WHERE kind = {kind}""")


SITE_REPORT_SQL = _one_kind(0, "site")
UK_SPLIT_REPORT_SQL = _one_kind(1)
AMAZON_FULFILMENT_REPORT_SQL = _one_kind(2)
WAREHOUSE_GROUP_REPORT_SQL = _one_kind(3)

SEGMENT_REPORT_SQL = with_lines(_ranked("current_period_lines"))

STACK_PERIODS_SQL = with_lines(
    _ranked("current_period_lines", C.PERIOD_LABELS[C.CURRENT])
    + "\nUNION ALL\n" + _ranked("prior_period_lines", C.PERIOD_LABELS[C.PRIOR]))
