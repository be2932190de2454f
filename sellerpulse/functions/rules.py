"""Line rules as Column expressions.

They are plain expressions so Catalyst can fold, push down and code-generate them.
All text comparisons are exact and case-sensitive; a null never equals anything,
but the rules state where a null counts as "not" (a null order type is no refund,
a null warehouse is overseas and not FBA).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerpulse import config as C
from sellerpulse.functions.parsing import MONEY_TYPE


def _is(column: Column, value: str) -> Column:
    """Null-safe equality that is false, never null, for a null input."""
    return column.eqNullSafe(F.lit(value))


def _in(column: Column, values) -> Column:
    return F.coalesce(column.isin(list(values)), F.lit(False))


def is_refund(order_type: Column) -> Column:
    return _is(order_type, C.REFUND)


def is_resend(order_type: Column) -> Column:
    return _is(order_type, C.RESEND)


def zero_refund_revenue(order_type: Column, revenue: Column) -> Column:
    """Revenue is 0 on a refund line; profit is left as exported."""
    return F.when(is_refund(order_type), F.lit(0).cast(MONEY_TYPE)).otherwise(revenue)


def zero_resend_cost(order_type: Column, price: Column) -> Column:
    """A resend carries no purchase cost of its own."""
    return F.when(is_resend(order_type), F.lit(0).cast(MONEY_TYPE)).otherwise(price)


def goods_value(quantity: Column, price: Column) -> Column:
    """Quantity times purchase price; null if either is null."""
    return (quantity.cast("decimal(10,0)") * price).try_cast(MONEY_TYPE)


def is_domestic_warehouse(warehouse: Column) -> Column:
    return _in(warehouse, C.DOMESTIC_WAREHOUSES)


def warehouse_origin(warehouse: Column) -> Column:
    return F.when(is_domestic_warehouse(warehouse), C.DOMESTIC).otherwise(C.OVERSEAS)


def is_fba(warehouse: Column) -> Column:
    """True if the warehouse name contains FBA (case-sensitive); false for null."""
    return F.coalesce(warehouse.contains(C.FBA_MARK), F.lit(False))


def fold_salesperson(owner: Column) -> Column:
    """Placeholder for no owner, then lower case, so case variants merge. No trim."""
    return F.lower(F.coalesce(owner, F.lit(C.UNASSIGNED)))


def is_loss_line(order_type: Column, profit: Column) -> Column:
    """Sold at a loss and neither a refund nor a resend; tested per line."""
    return (
        F.coalesce(profit < 0, F.lit(False))
        & ~is_refund(order_type)
        & ~is_resend(order_type)
    )


def is_aged(stock_class: Column) -> Column:
    return _is(stock_class, C.AGED)


def uk_segment(site: Column) -> Column:
    return F.when(_in(site, C.UK_SITES), C.UK_SEGMENT).otherwise(C.NON_UK_SEGMENT)


def amazon_fulfilment_segment(platform: Column, warehouse: Column) -> Column:
    return F.when(
        _is(platform, C.AMAZON),
        F.when(is_fba(warehouse), C.AMAZON_FBA_SEGMENT).otherwise(C.AMAZON_NON_FBA_SEGMENT),
    )


def warehouse_group(warehouse: Column) -> Column:
    """The warehouse group of the segment report, or null for other warehouses."""
    expr = None
    for name, members in C.WAREHOUSE_GROUPS:
        test = is_fba(warehouse) if members is None else _in(warehouse, members)
        expr = F.when(test, name) if expr is None else expr.when(test, name)
    return expr


def site_segment(platform: Column, site: Column) -> Column:
    """The site itself for the marketplaces reported per site, else null."""
    return F.when(_in(platform, C.SITE_REPORT_PLATFORMS) & site.isNotNull(), site)


def sum_or_zero(value: Column) -> Column:
    """A grouped sum in which nulls are skipped and an all-null group is 0."""
    return F.coalesce(F.sum(value), F.lit(0))
