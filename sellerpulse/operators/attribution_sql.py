"""Reference SQL (DuckDB dialect) for crediting lines to owners."""

from sellerpulse import config as C
from sellerpulse.sources.lookups_sql import ACCOUNT_OWNERS_SQL, PRODUCT_OWNERS_SQL, _quoted
from sellerpulse.sources.orders_sql import raw_orders_sql

_CFG = C.DEFAULT_CONFIG
_NON_EBAY = _quoted(p for p in _CFG.platforms if p != C.EBAY)
_SITES = _quoted(site for site, _ in _CFG.ebay_sites)

ATTRIBUTE_BY_ACCOUNT_SQL = f"""SELECT o.order_code, o.platform, o.account, o.sku, a.salesperson AS owner
FROM ({raw_orders_sql('instant_order')}) o
LEFT JOIN ({ACCOUNT_OWNERS_SQL}) a ON a.platform = o.platform AND a.account = o.account
WHERE o.platform IN ({_NON_EBAY})"""

ATTRIBUTE_BY_SITE_SKU_SQL = f"""SELECT o.order_code, o.site, o.sku, p.salesperson AS owner
FROM ({raw_orders_sql('instant_order')}) o
LEFT JOIN ({PRODUCT_OWNERS_SQL}) p ON p.site = o.site AND p.sku = o.sku
WHERE o.platform = 'ebay' AND o.site IN ({_SITES})"""

UNION_LINES_SQL = f"""SELECT o.order_code, o.platform, o.account, o.site, o.sku, a.salesperson AS owner
FROM ({raw_orders_sql('instant_order')}) o
LEFT JOIN ({ACCOUNT_OWNERS_SQL}) a ON a.platform = o.platform AND a.account = o.account
WHERE o.platform IN ({_NON_EBAY})
UNION ALL
SELECT o.order_code, o.platform, o.account, o.site, o.sku, p.salesperson AS owner
FROM ({raw_orders_sql('instant_order')}) o
LEFT JOIN ({PRODUCT_OWNERS_SQL}) p ON p.site = o.site AND p.sku = o.sku
WHERE o.platform = 'ebay' AND o.site IN ({_SITES})"""
