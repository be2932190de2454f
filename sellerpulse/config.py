"""Run configuration and the business vocabulary of the sales-performance job.

Every value that must match the order system's exports is written here once, as
plain text.  Jobs receive a :class:`RunConfig`; nothing reads the clock on its own,
so one run always uses one ``as_of`` date.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

# The sixteen order-line columns, in the positional order of the order exports.
ORDER_COLUMNS = (
    "order_type", "platform", "site", "account", "warehouse", "order_code", "sku",
    "listed_owner", "developer", "revenue", "item_id", "profit", "quantity",
    "avg_purchase_price", "paid_at", "country",
)

# Platforms with rules of their own.
AMAZON = "amazon"   # aged-stock keys are warehouse + SKU; FBA split
EBAY = "ebay"       # lines are credited by site and SKU, not by account
WISH = "wish"       # launch products

# Order types the line rules test for (exact, case-sensitive).
REFUND = "refund"
RESEND = "resend"

# Test SKUs that are never real sales.
EXCLUDED_SKUS = ("S3148030710", "TEST1")

# Stock classes, in the order they were introduced by the business.
DOMESTIC = "中仓"            # shipped from a warehouse in China
OVERSEAS = "海外仓"          # shipped from any other warehouse
CLEARANCE = "当月转清仓"     # moved to clearance this month
LAUNCH = "新品"              # launch product (Wish)
AGED = "特定库龄"            # aged stock

# Developer flag values.
NEW_DEV = "开发新品"
NOT_NEW_DEV = "非开发新品"

# Placeholder salesperson for a line with no owner.
UNASSIGNED = "未指定"

# Account owners that are placeholders, not people.
ACCOUNT_PLACEHOLDERS = ("未指定", "未分配")
# Product owners that are placeholders (unspecified, not sold, infringing, hazardous).
PRODUCT_PLACEHOLDERS = ("未指定", "不做", "侵权", "危险品")

# Warehouses whose stock counts as domestic.
DOMESTIC_WAREHOUSES = ("SH [上海奉贤仓]", "WZC [温州仓]", "SZC [深圳仓]")

# Substring marking a Fulfilment-by-Amazon warehouse (case-sensitive).
FBA_MARK = "FBA"

# Sites reported as UK in the UK split.
UK_SITES = ("Amazon.co.uk", "UK")
UK_SEGMENT = "`UK"
NON_UK_SEGMENT = "`非UK"

# Platforms whose sites get their own segment rows.
SITE_REPORT_PLATFORMS = (EBAY, AMAZON, "shopee")

# Amazon fulfilment segments.
AMAZON_FBA_SEGMENT = "amazonFBA"
AMAZON_NON_FBA_SEGMENT = "amazon非FBA"

# Warehouse groups of the segment report, in report order; FBA仓 is matched by FBA_MARK.
WAREHOUSE_GROUPS = (
    ("中&温", ("SHZZ [上海中转仓]", "WZC [温州仓]", "SH [上海奉贤仓]")),
    ("FBA仓", None),
    ("UK仓", ("UK [英国仓]", "4PX-UK [4px英国仓]", "4PX-UK-LONDON [4px英国伦敦仓]")),
    ("US仓", ("GSW [古斯美西仓]", "GSE [古斯美东仓]")),
    ("深圳仓", ("SZC [深圳仓]",)),
)

# Fixed segments after the site rows, in report order.
FIXED_SEGMENT_ORDER = (
    UK_SEGMENT, NON_UK_SEGMENT, AMAZON_NON_FBA_SEGMENT, AMAZON_FBA_SEGMENT,
) + tuple(name for name, _ in WAREHOUSE_GROUPS)

# Period keys and the labels the segment file carries.
CURRENT = "current"
PRIOR = "prior"
PERIOD_LABELS = {CURRENT: "本期", PRIOR: "上期"}

# Source table names.
CURRENT_ORDERS_TABLE = "instant_order"
PRIOR_ORDERS_TABLE = "last_order"
PERIOD_TABLES = {CURRENT: CURRENT_ORDERS_TABLE, PRIOR: PRIOR_ORDERS_TABLE}

# Names of the membership lists in sku_lists.
LAUNCH_LIST = "launch"
NEW_DEV_LIST = "new_dev"
AGED_LIST = "aged"
AGED_SCOPE_AMAZON = "amazon"
AGED_SCOPE_OTHER = "other"
LAUNCH_SCOPE = "wish"

# A clearance batch with this start is switched off.
CLEARANCE_OFF = "无"

# Output file and table names of the daily run.
PLATFORM_DETAIL_DIR = "个人业绩"
PERSONAL_STATEMENT_DIR = "个人明细"
ALL_DETAIL_FILE = "全平台业绩本月"
ACCOUNT_REPORT_FILE = "店铺销售业绩"
STOCK_CLASS_REPORT_FILE = "各仓库销售业绩"
SCORECARD_CURRENT_FILE = "销售业绩本月"
DEVELOPER_CURRENT_FILE = "开发业绩本月"
DEVELOPER_PRIOR_FILE = "开发业绩上月"
SCORECARD_PRIOR_FILE = "销售业绩上月"
SEGMENT_FILE = "站点销售数据"
STATEMENT_TABLE = "custom_statement"

# Database column names of the statement table, in table order.
STATEMENT_COLUMNS = (
    ("order_type", "orderType"), ("platform", "platform"), ("site", "site"),
    ("account", "account"), ("warehouse", "warehouse"), ("order_code", "orderCode"),
    ("sku", "sku"), ("listed_owner", "seller"), ("developer", "developer"),
    ("revenue", "saleroom"), ("item_id", "itemID"), ("profit", "profits"),
    ("quantity", "number"), ("avg_purchase_price", "purchasePrice"),
    ("paid_at", "paytime"), ("country", "country"), ("stock_class", "sortingdepot"),
    ("dev_flag", "newon"), ("goods_value", "value"), ("salesperson", "sales"),
    ("product_title", "productitle"),
)

# The run date the jobs use when the caller names none: the day the bundled
# order extracts were taken.
DEFAULT_AS_OF = _dt.date(2026, 5, 22)


@dataclass(frozen=True)
class RunConfig:
    """Everything one run of the job depends on besides its input tables.

    ``platforms`` are processed independently; ``ebay_sites`` maps each configured
    eBay site to the product-master column naming its owner.  eBay lines on other
    sites are not credited to anyone and are left out of every output.
    """

    as_of: _dt.date = DEFAULT_AS_OF
    platforms: tuple[str, ...] = ("amazon", "ebay", "wish", "shopee")
    ebay_sites: tuple[tuple[str, str], ...] = (
        ("UK", "uk_owner"), ("US", "us_owner"), ("DE", "de_owner"),
    )
    # Largest lookup, in rows, that is shipped whole to every executor; bigger
    # lookups are joined by shuffling both sides on the join key.
    broadcast_row_limit: int = 2_000_000

    def with_as_of(self, as_of: _dt.date) -> "RunConfig":
        return replace(self, as_of=as_of)

    @property
    def site_columns(self) -> dict[str, str]:
        return dict(self.ebay_sites)

    @property
    def non_ebay_platforms(self) -> tuple[str, ...]:
        return tuple(p for p in self.platforms if p != EBAY)


DEFAULT_CONFIG = RunConfig()
