"""Jobs for shops and listings: ownership, request planning and scoping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.analysis import groups, keys
from crossfoot.frames import union_all
from crossfoot.functions.numbers import cast_amounts_to_double
from crossfoot.functions.text import non_empty, split_ids, trim
from crossfoot.jobs import marketplace as market
from crossfoot.operators import cleaning, directory, responses
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.scoping import restrict_to_listings
from crossfoot.plans.periods import Period
from crossfoot.sinks.keyed_table import KeyedTable
from crossfoot.sources.tables import ParquetTables
from crossfoot.storage import materialize, resolve_output_folder, save_table

_DIRECTORY_COLUMNS = (
    "shop_key",
    "account_id",
    "sid",
    "profile_id",
    "shop_name",
    "country",
)


def text_directory_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shop ID, name and country from plain-text shop list responses."""
    decoded_df = responses.decode(
        responses.deduplicate_responses(_read_shop_list_calls(spark, data_dir))
    )
    return directory.parse_text_shop_lists(
        decoded_df.filter(F.isnull("payload")), ["response_id"]
    )


def scope_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the settled sales that scoping excludes from the profit check, with reasons."""
    tables = ParquetTables(spark, data_dir)
    records_df, settlements_df = market.load_profit_sides(tables)
    exclusions_df = keys.summarize_scope_exclusions(
        settlements_df,
        records_df,
        tables["shop_records"],
        "msku",
        "settlement_sales_amount",
    )
    return exclusions_df.withColumn(
        "sales_amount", F.col("amount").cast("decimal(28,2)")
    ).drop("amount")


def shared_shop_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shops reported by multiple accounts and check whether their monthly sales match."""
    records_df = market.with_profit_month(
        ParquetTables(spark, data_dir)["api_profit_rows"]
    )
    group_keys = ["sid", "report_month"]
    return cast_amounts_to_double(
        keys.find_account_conflicts(
            records_df, group_keys, "total_sales_amount", market.TOLERANCE
        )
    )


def account_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share shops; each group can be checked independently."""
    return groups.group_linked_accounts(ParquetTables(spark, data_dir)["shop_records"])


def _read_shop_list_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir)["api_responses"].filter(
        F.col("feed") == "shop_list"
    )


def _conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = ParquetTables(spark, data_dir)["shop_records"]
    return directory.normalize_shops(records_df, ["account_id", "record_id"])
