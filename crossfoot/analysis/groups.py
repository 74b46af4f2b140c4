"""Group products and accounts into connected components by shared identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.text import clean_key
from crossfoot.operators.components import connected_components
from crossfoot.operators.directory import get_shop_owners
from crossfoot.operators.joins import lookup_join


def group_linked_products(
    df: DataFrame, item_col: str, code_cols: Sequence[str]
) -> DataFrame:
    """Group items that share a value in any of ``code_cols``, within or across shops.

    Each ``sid`` and item is labelled with its group's lowest member and ``group_size``. Placeholder
    codes are ignored, and codes only match within the same column.
    """
    link_keys = (
        F.concat(F.lit(f"{code_col}:"), clean_key(code_col)) for code_col in code_cols
    )
    memberships = (
        df.select("sid", item_col, *code_cols)
        .distinct()
        .select(
            F.struct("sid", clean_key(item_col).alias(item_col)).alias("member"),
            F.explode(F.array(*link_keys)).alias("link"),
        )
        .filter(F.isnotnull("member.sid") & F.isnotnull(F.col("member")[item_col]))
    )
    return connected_components(memberships).select(
        "member.*",
        F.col("root.sid").alias("group_sid"),
        F.col("root")[item_col].alias(f"group_{item_col}"),
        "group_size",
    )


def group_linked_accounts(shop_records: DataFrame) -> DataFrame:
    """Group accounts that share shops, with each group's ID, account count and shop count."""
    accounts = connected_components(
        shop_records.selectExpr("account_id AS member", "sid AS link")
    )
    shops_per_account = (
        get_shop_owners(shop_records)
        .groupBy("account_id")
        .agg(F.count("*").alias("shops"))
    )
    shop_counts = (
        lookup_join(accounts, shops_per_account, {"account_id": "member"})
        .groupBy("root")
        .agg(F.zeroifnull(F.sum("shops")).alias("shop_count"))
    )
    return lookup_join(accounts, shop_counts, ["root"]).selectExpr(
        "member AS account_id",
        "root AS group_id",
        "group_size AS account_count",
        "shop_count",
    )
