"""Every job against its independently written reference SQL, on DuckDB."""

import pytest

from conftest import assert_same_bag, data_dir, duck_for
from sellerpulse import jobs
from sellerpulse.functions import rules_sql
from sellerpulse.operators import attribution_sql, tagging_sql
from sellerpulse.plans import lines_sql, reports_sql, segments_sql, sell_through_sql, settlement_sql
from sellerpulse.sources import lookups_sql, orders_sql

CASES = {
    "scan_orders": (jobs.scan_orders, orders_sql.SCAN_ORDERS_SQL),
    "bind_order_schema": (jobs.bind_order_schema, orders_sql.BIND_ORDER_SCHEMA_SQL),
    "coerce_types": (jobs.coerce_types, orders_sql.COERCE_TYPES_SQL),
    "select_platforms": (jobs.select_platforms, orders_sql.SELECT_PLATFORMS_SQL),
    "drop_excluded_skus": (jobs.drop_excluded_skus, orders_sql.DROP_EXCLUDED_SKUS_SQL),
    "unparsable_values_report": (jobs.unparsable_values_report,
                                 orders_sql.UNPARSABLE_VALUES_REPORT_SQL),
    "account_owners": (jobs.account_owners, lookups_sql.ACCOUNT_OWNERS_SQL),
    "product_owners": (jobs.product_owners, lookups_sql.PRODUCT_OWNERS_SQL),
    "product_titles": (jobs.product_titles, lookups_sql.PRODUCT_TITLES_SQL),
    "launch_list": (jobs.launch_list, lookups_sql.LAUNCH_LIST_SQL),
    "new_dev_list": (jobs.new_dev_list, lookups_sql.NEW_DEV_LIST_SQL),
    "aged_list": (jobs.aged_list, lookups_sql.AGED_LIST_SQL),
    "clearance_schedule": (jobs.clearance_schedule, lookups_sql.CLEARANCE_SCHEDULE_SQL),
    "zero_refund_revenue": (jobs.zero_refund_revenue, rules_sql.ZERO_REFUND_REVENUE_SQL),
    "zero_resend_cost": (jobs.zero_resend_cost, rules_sql.ZERO_RESEND_COST_SQL),
    "goods_value": (jobs.goods_value, rules_sql.GOODS_VALUE_SQL),
    "warehouse_origin": (jobs.warehouse_origin, rules_sql.WAREHOUSE_ORIGIN_SQL),
    "fba_flag": (jobs.fba_flag, rules_sql.FBA_FLAG_SQL),
    "normalize_salesperson": (jobs.normalize_salesperson, rules_sql.NORMALIZE_SALESPERSON_SQL),
    "reporting_calendar": (jobs.reporting_calendar, rules_sql.REPORTING_CALENDAR_SQL),
    "tag_aged_by_sku": (jobs.tag_aged_by_sku, tagging_sql.TAG_AGED_BY_SKU_SQL),
    "tag_aged_by_warehouse_sku": (jobs.tag_aged_by_warehouse_sku,
                                  tagging_sql.TAG_AGED_BY_WAREHOUSE_SKU_SQL),
    "tag_launch": (jobs.tag_launch, tagging_sql.TAG_LAUNCH_SQL),
    "tag_clearance": (jobs.tag_clearance, tagging_sql.TAG_CLEARANCE_SQL),
    "tag_new_dev": (jobs.tag_new_dev, tagging_sql.TAG_NEW_DEV_SQL),
    "stock_class": (jobs.stock_class, tagging_sql.STOCK_CLASS_SQL),
    "attribute_by_account": (jobs.attribute_by_account, attribution_sql.ATTRIBUTE_BY_ACCOUNT_SQL),
    "attribute_by_site_sku": (jobs.attribute_by_site_sku,
                              attribution_sql.ATTRIBUTE_BY_SITE_SKU_SQL),
    "union_lines": (jobs.union_lines, attribution_sql.UNION_LINES_SQL),
    "current_period_lines": (jobs.current_period_lines, lines_sql.CURRENT_PERIOD_LINES_SQL),
    "prior_period_lines": (jobs.prior_period_lines, lines_sql.PRIOR_PERIOD_LINES_SQL),
    "prior_period_cutoff": (jobs.prior_period_cutoff, lines_sql.PRIOR_PERIOD_CUTOFF_SQL),
    "loss_lines": (jobs.loss_lines, lines_sql.LOSS_LINES_SQL),
    "attach_titles": (jobs.attach_titles, lines_sql.ATTACH_TITLES_SQL),
    "statement_projection": (jobs.statement_projection, lines_sql.STATEMENT_PROJECTION_SQL),
    "sales_by_stock_class": (jobs.sales_by_stock_class, reports_sql.SALES_BY_STOCK_CLASS_SQL),
    "sales_by_salesperson": (jobs.sales_by_salesperson, reports_sql.SALES_BY_SALESPERSON_SQL),
    "aged_goods_value": (jobs.aged_goods_value, reports_sql.AGED_GOODS_VALUE_SQL),
    "loss_profit": (jobs.loss_profit, reports_sql.LOSS_PROFIT_SQL),
    "loss_profit_non_aged": (jobs.loss_profit_non_aged, reports_sql.LOSS_PROFIT_NON_AGED_SQL),
    "salesperson_scorecard": (jobs.salesperson_scorecard, reports_sql.SALESPERSON_SCORECARD_SQL),
    "account_report": (jobs.account_report, reports_sql.ACCOUNT_REPORT_SQL),
    "zero_fill_measures": (jobs.zero_fill_measures, reports_sql.ZERO_FILL_MEASURES_SQL),
    "subset_measures": (jobs.subset_measures, reports_sql.SUBSET_MEASURES_SQL),
    "developer_report": (jobs.developer_report, reports_sql.DEVELOPER_REPORT_SQL),
    "prior_sales_by_salesperson": (jobs.prior_sales_by_salesperson,
                                   reports_sql.PRIOR_SALES_BY_SALESPERSON_SQL),
    "salesperson_period_comparison": (jobs.salesperson_period_comparison,
                                      reports_sql.SALESPERSON_PERIOD_COMPARISON_SQL),
    "monthly_settlement": (jobs.monthly_settlement, settlement_sql.MONTHLY_SETTLEMENT_SQL),
    "list_sell_through": (jobs.list_sell_through, sell_through_sql.LIST_SELL_THROUGH_SQL),
    "report_order": (jobs.report_order, reports_sql.REPORT_ORDER_SQL),
    "unowned_lines_report": (jobs.unowned_lines_report, reports_sql.UNOWNED_LINES_REPORT_SQL),
    "late_lines_report": (jobs.late_lines_report, reports_sql.LATE_LINES_REPORT_SQL),
    "site_report": (jobs.site_report, segments_sql.SITE_REPORT_SQL),
    "uk_split_report": (jobs.uk_split_report, segments_sql.UK_SPLIT_REPORT_SQL),
    "amazon_fulfilment_report": (jobs.amazon_fulfilment_report,
                                 segments_sql.AMAZON_FULFILMENT_REPORT_SQL),
    "warehouse_group_report": (jobs.warehouse_group_report,
                               segments_sql.WAREHOUSE_GROUP_REPORT_SQL),
    "segment_report": (jobs.segment_report, segments_sql.SEGMENT_REPORT_SQL),
    "stack_periods": (jobs.stack_periods, segments_sql.STACK_PERIODS_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    assert_same_bag(job(spark, path), con, sql)


SHUFFLED = ["current_period_lines", "prior_period_lines", "salesperson_scorecard",
            "attribute_by_account", "attribute_by_site_sku", "union_lines", "attach_titles",
            "stock_class", "tag_new_dev", "list_sell_through"]


@pytest.mark.parametrize("name", SHUFFLED)
def test_shuffle_joins_match_reference_sql(spark, name):
    """With no lookup small enough to broadcast, salted shuffle joins give the same rows."""
    path = data_dir("sf0.01")
    config = jobs.run_config(broadcast_row_limit=0)
    job, sql = CASES[name]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same_bag(job(spark, path, config), duck_for(path), sql)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
