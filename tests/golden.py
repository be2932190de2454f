"""A hand-worked example: fourteen order lines and lookups with known results.

All names, accounts and amounts are made up for the tests.  The run date is
2024-03-22: assignment month 202403, prior cutoff 2024-02-21 00:00:00.
"""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from sellerpulse.config import RunConfig

CONFIG = RunConfig(as_of=dt.date(2024, 3, 22))

WAREHOUSES = {
    "SH": "SH [上海奉贤仓]", "WZC": "WZC [温州仓]", "SZC": "SZC [深圳仓]",
    "SHZZ": "SHZZ [上海中转仓]", "UK": "UK [英国仓]", "GSW": "GSW [古斯美西仓]",
    "FBA-UK": "FBA-UK",
}

# order_code, period, order_type, platform, site, account, warehouse, sku, developer,
# revenue, profit, quantity, avg_purchase_price, paid_at
LINES = [
    ("G01", "current", "sale", "amazon", "Amazon.co.uk", "am1", "FBA-UK", "A", "dev1", "100", "30", "2", "10", "2024-03-05 00:00:00"),
    ("G02", "current", "sale", "amazon", "Amazon.com", "am1", "SH", "A", "dev1", "50", "-5", "1", "10", "2024-03-05 00:00:00"),
    ("G03", "current", "refund", "amazon", "Amazon.co.uk", "am1", "FBA-UK", "B", "dev2", "40", "-40", "1", "8", "2024-03-06 00:00:00"),
    ("G04", "current", "resend", "ebay", "UK", "eb1", "UK", "C", "dev2", "0", "-12", "3", "4", "2024-03-07 00:00:00"),
    ("G05", "current", "sale", "ebay", "US", "eb1", "GSW", "C", "dev2", "20", "-3", "2", "4", "2024-03-08 00:00:00"),
    ("G06", "current", "sale", "ebay", "FR", "eb1", "SH", "B", "dev2", "70", "7", "1", "8", "2024-03-08 00:00:00"),
    ("G07", "current", "sale", "wish", None, "wi1", "SZC", "D", "dev1", "30", "9", "1", "6", "2024-03-12 00:00:00"),
    ("G08", "current", "sale", "shopee", "MY", "sh1", "WZC", "D", "dev1", "25", "5", "1", "6", "2024-03-10 00:00:00"),
    ("G09", "current", "sale", "shopee", "MY", "sh1", "SHZZ", "D", None, "15", "2", "1", "6", "2024-03-09 23:59:59"),
    ("G10", "current", "sale", "wish", None, "wi1", "SH", "C", "dev2", "10", "1", "1", "4", "2024-03-15 00:00:00"),
    ("G11", "current", "sale", "amazon", "Amazon.com", "am1", "SH", "TEST1", "dev1", "99", "9", "1", "1", "2024-03-15 00:00:00"),
    ("G12", "prior", "sale", "amazon", "Amazon.co.uk", "am1", "FBA-UK", "B", "dev2", "60", "12", "1", "8", "2024-02-20 23:59:59"),
    ("G13", "prior", "sale", "amazon", "Amazon.co.uk", "am1", "FBA-UK", "B", "dev2", "80", "16", "1", "8", "2024-02-21 00:00:00"),
    ("G14", "prior", "refund", "wish", None, "wi1", "SH", "B", "dev2", "18", "-18", "1", "8", "2024-02-03 00:00:00"),
]

# Source headings differ from the job's names on purpose: columns bind by position.
SOURCE_HEADINGS = [f"col{i}" for i in range(1, 17)]


def order_table(period: str) -> pd.DataFrame:
    rows = []
    for (code, p, otype, platform, site, account, wh, sku, dev, rev, profit, qty, price,
         paid) in LINES:
        if p != period:
            continue
        rows.append([otype, platform, site, account, WAREHOUSES.get(wh, wh), code, sku, None,
                     dev, rev, None, profit, qty, price, paid, None])
    return pd.DataFrame(rows, columns=SOURCE_HEADINGS, dtype="object")


def lookup_tables() -> dict[str, pd.DataFrame]:
    return {
        "account_assign": pd.DataFrame(
            [("amazon", "am1", "Alice", "202403"), ("wish", "wi1", "Bob", "202403"),
             ("shopee", "sh1", "未分配", "202403"), ("amazon", "am1", "Stale", "202402")],
            columns=["platform", "account", "performance", "createtime"]),
        "product": pd.DataFrame(
            [("A", "Title A", None, None, None), ("B", "Title B", None, None, None),
             ("C", "Title C", "ALICE", "侵权", None), ("D", "Title D", None, None, None)],
            columns=["productSku", "productTitle", "uk_owner", "us_owner", "de_owner"]),
        "sku_lists": pd.DataFrame(
            [("aged", "amazon", "FBA-UKA"), ("aged", "other", "C"), ("launch", "wish", "C"),
             ("launch", "wish", "D"), ("new_dev", "current", "A"), ("new_dev", "current", "D"),
             ("new_dev", "prior", "B")],
            columns=["list_name", "scope", "item_key"]),
        "clearance_batches": pd.DataFrame(
            [("b1", "2024-03-10 00:00:00"), ("b2", "无")], columns=["batch", "starts_at"]),
        "clearance_items": pd.DataFrame([("b1", "D"), ("b2", "B")], columns=["batch", "sku"]),
    }


def write_tables(folder: str, overrides: dict | None = None) -> str:
    """Write the example as Parquet tables under ``folder``; ``overrides`` replace tables."""
    tables = {"instant_order": order_table("current"), "last_order": order_table("prior"),
              **lookup_tables(), **(overrides or {})}
    os.makedirs(folder, exist_ok=True)
    for name, frame in tables.items():
        write_text_table(frame, os.path.join(folder, f"{name}.parquet"))
    return folder


def write_text_table(frame: pd.DataFrame, path: str) -> None:
    """Write a frame as a Parquet file whose columns are all text."""
    schema = pa.schema([(c, pa.string()) for c in frame.columns])
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
