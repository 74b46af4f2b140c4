"""Build the shop directory: known shops, their owning accounts and their ID mappings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.functions.text import (
    as_text,
    first_non_empty,
    first_non_null,
    lines,
    non_empty,
    scope_key,
    trim,
)
from crossfoot.operators import responses
from crossfoot.operators.joins import lookup_join

# API field names for each directory field, in priority order.
SHOP_ALIASES = {
    "sid": ("sid", "s_id", "id", "store_id"),
    "profile_id": ("profile_id", "profileId"),
    "shop_name": ("name", "shop_name", "alias", "store_name"),
    "country": ("country", "country_code", "region"),
}

# Patterns for labelled values in free-text shop lists.
_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"
SID_PATTERN = _WORD_START + r"(?i:sid)(?U:\s*)[:：](?U:\s*)([0-9]+)"
NAME_LABEL_PATTERN = "(?i)店铺名|shop_name|^name"
COUNTRY_LABEL_PATTERN = "(?i)国家|country"
COUNTRY_CODE_PATTERN = _WORD_START + "[A-Z]{2}" + _WORD_END
LABEL_SEPARATORS = (":", "：", "?")


def normalize_shops(
    records: DataFrame,
    keep_cols: Sequence[str],
    aliases: Mapping[str, Sequence[str]] = SHOP_ALIASES,
) -> DataFrame:
    """Map shop records to the directory schema, using the first non-empty alias for each field.

    ``shop_key`` is the sid, falling back to the profile ID. It is null if both are missing.
    """
    available = set(records.columns)
    fields = [
        first_non_empty(
            *(name for name in names if name in available), F.lit(None)
        ).alias(field)
        for field, names in aliases.items()
    ]
    return records.select(*keep_cols, *fields).withColumn(
        "shop_key", F.coalesce("sid", "profile_id")
    )


def deduplicate_shops(shops: DataFrame, order_col: str) -> DataFrame:
    """Keep the entire first record per ``shop_key``, ordered by account and then ``order_col``.

    ``account_count`` is the number of accounts that list the shop.
    """
    fields = shops.drop("shop_key", "account_id", order_col).columns
    return (
        shops.filter(F.isnotnull("shop_key"))
        .groupBy("shop_key", "account_id")
        .agg(F.min(F.struct("account_id", order_col, *fields)).alias("first"))
        .groupBy("shop_key")
        .agg(F.min("first").alias("first"), F.count("*").alias("account_count"))
        .select("shop_key", "first.*", "account_count")
    )


def get_shop_owners(shop_records: DataFrame) -> DataFrame:
    """Return each ``sid`` as a string, with the minimum ``account_id`` that lists it."""
    shops = shop_records.filter(F.isnotnull("sid"))
    return shops.groupBy(as_text("sid").alias("sid")).agg(
        F.min("account_id").alias("account_id")
    )


def parse_text_shop_lists(
    df: DataFrame, keep_cols: Sequence[str], text_col: str = "body"
) -> DataFrame:
    """Parse free-text shop lists into one row per line with a sid, adding a 1-based ``line_no``.

    Lines are split on commas. The name comes from the segment with a name label, or else the second
    segment. The country is the last code in the segment with a country label, or else in the line.
    """

    def extract_last_country_code(segment: Column) -> Column:
        codes = F.regexp_extract_all(segment, F.lit(COUNTRY_CODE_PATTERN), 0)
        return F.try_element_at(codes, F.lit(-1))

    def filter_segments(pattern: str) -> Column:
        return F.filter("pieces", lambda segment: segment.rlike(pattern))

    line = F.col("line")
    name_segment = F.col("name_piece")
    segments = F.filter(F.split(line, "[,，]"), lambda segment: trim(segment) != "")
    name_candidates = (
        F.when(
            name_segment.contains(separator),
            F.substring_index(name_segment, separator, -1),
        )
        for separator in LABEL_SEPARATORS
    )
    labelled_name = first_non_null(filter_segments(NAME_LABEL_PATTERN))
    labelled_codes = F.transform(
        filter_segments(COUNTRY_LABEL_PATTERN), extract_last_country_code
    )
    return (
        df.select(*keep_cols, F.posexplode(lines(text_col)).alias("index", "line"))
        .filter(line.rlike(SID_PATTERN))
        .withColumn(
            "pieces",
            F.transform(segments, lambda segment: F.btrim(segment, F.lit(" \t-"))),
        )
        .withColumn("name_piece", F.coalesce(labelled_name, F.get("pieces", 1)))
        .select(
            *keep_cols,
            (F.col("index") + 1).alias("line_no"),
            F.regexp_extract(line, SID_PATTERN, 1).alias("sid"),
            scope_key(F.coalesce(*name_candidates, name_segment)).alias("shop_name"),
            F.coalesce(
                first_non_null(labelled_codes), extract_last_country_code(line)
            ).alias("country"),
        )
    )


def extract_shop_records(responses_df: DataFrame) -> DataFrame:
    """Extract normalized shop records from decoded JSON or free-text shop list responses.

    Each record includes its ``account_id``, ``response_id`` and ``position`` in the response.
    """
    id_cols = ["account_id", "response_id"]
    text_records = parse_text_shop_lists(
        responses_df.filter(F.isnull("payload")), id_cols
    )
    envelopes = responses.parse_envelopes(responses_df)
    json_records = responses.explode_records(envelopes, id_cols, bare_objects=True)
    names = [name for aliases in SHOP_ALIASES.values() for name in aliases]
    shop_records = union_all(
        [
            responses.extract_fields(json_records, names).withColumnRenamed(
                "record_no", "position"
            ),
            text_records.withColumnRenamed("line_no", "position"),
        ]
    )
    return normalize_shops(shop_records, [*id_cols, "position"])


def fill_shop_ids(
    records: DataFrame,
    shop_records: DataFrame,
    requested_ids_col: str = "request_profile_ids",
) -> DataFrame:
    """Fill empty ``sid`` and ``profile_id`` in ad records, preserving all rows and other values.

    Each record is matched to the latest shop record for its account and profile, falling back to
    the request's profiles if exactly one is known. ``matched_by`` is profile, request or none.
    Shops are resolved per distinct request and profile, so the records are joined only once.
    """
    latest_shops = (
        shop_records.filter(F.col("profile_id") != "")
        .groupBy("account_id", F.col("profile_id").alias("candidate"))
        .agg(as_text(F.max_by("sid", "record_id")).alias("sid"))
    )
    join_keys = ["account_id", "profile_id", requested_ids_col]
    candidate_ids = F.concat(
        F.array("profile_id"), F.coalesce(requested_ids_col, F.array())
    )
    candidates = (
        records.select(*join_keys)
        .distinct()
        .select("*", F.posexplode(candidate_ids).alias("index", "candidate"))
    )
    shops = (
        lookup_join(candidates, latest_shops, ["account_id", "candidate"], "inner")
        .groupBy(*join_keys)
        .agg(
            F.min(F.struct("index", "candidate", "sid")).alias("_shop"),
            F.count("*").alias("known"),
        )
        .filter((F.col("_shop.index") == 0) | (F.col("known") == 1))
        .drop("known")
    )
    shop = F.col("_shop")
    updates = {
        "sid": F.coalesce(non_empty("sid"), shop["sid"], as_text("sid")),
        "profile_id": F.coalesce(
            non_empty("profile_id"), shop["candidate"], F.col("profile_id")
        ),
        "matched_by": F.when(shop["index"] == 0, "profile")
        .when(shop["index"] > 0, "request")
        .otherwise("none"),
    }
    return (
        lookup_join(records, shops, join_keys, nulls_match=True)
        .withColumns(updates)
        .drop("_shop")
    )
