"""Warehouse consistency checks to run before attributing a mismatch to the API.

Windows run over one shop's daily totals, so their size is bounded by the number of days rather
than by the shop's row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.frames import create_literal_df, union_all
from crossfoot.functions import verdicts
from crossfoot.functions.dates import to_month
from crossfoot.operators.joins import lookup_join
from crossfoot.storage import materialize, stage

KNOWN_SHOP_RULE = "known_shop"


@dataclass(frozen=True)
class SumRule:
    """A rule requiring one column to equal the sum of other columns."""

    name: str
    total: str
    parts: Sequence[str]
    tolerance: Decimal = Decimal("0.01")

    def holds(self) -> Column:
        """Return whether a row satisfies the rule, or null if a required value is missing."""
        return verdicts.is_within_tolerance(
            F.col(self.total), sum(map(F.col, self.parts)), self.tolerance
        )


@dataclass(frozen=True)
class RuleCheckResults:
    """A ``summary`` per table and rule, and each table's violating rows tagged by rule name."""

    summary: DataFrame
    violations: Mapping[str, DataFrame]


def check_rules(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, Sequence[SumRule]],
    shops_df: DataFrame,
) -> RuleCheckResults:
    """Check each table's sum rules and its referential integrity against the shop table.

    Rows are aggregated per shop before the join to the shop table. Only the unknown shops are
    joined back to fetch their rows.
    """
    counts_df = union_all(
        _count_violations_by_shop(name, df, rules.get(name, ()))
        for name, df in tables.items()
    )
    known_shops_df = shops_df.select("sid").distinct().withColumn("known", F.lit(True))
    is_unknown_shop = (F.col("rule_name") == KNOWN_SHOP_RULE) & F.isnull("known")
    counts_df = materialize(
        lookup_join(counts_df, known_shops_df, ["sid"]).withColumn(
            "violating",
            F.when(is_unknown_shop, F.col("checked")).otherwise(F.col("violating")),
        )
    )
    expected_rules = [(name, KNOWN_SHOP_RULE) for name in tables]
    expected_rules += [
        (name, rule.name) for name in tables for rule in rules.get(name, ())
    ]
    rules_df = create_literal_df(
        shops_df.sparkSession, expected_rules, "table_name string, rule_name string"
    )
    summary_df = (
        union_all([counts_df, rules_df])
        .groupBy("table_name", "rule_name")
        .agg(
            F.zeroifnull(F.sum("checked")).alias("checked_rows"),
            F.zeroifnull(F.sum(F.col("rows") - F.col("checked"))).alias("skipped_rows"),
            F.zeroifnull(F.sum("violating")).alias("violating_rows"),
            F.count_if((F.col("violating") > 0) & F.isnotnull("sid")).alias(
                "violating_shops"
            ),
        )
    )
    unknown_shops_df = stage(counts_df.filter(is_unknown_shop).select("sid").distinct())
    violations = {
        name: _find_violations(df, rules.get(name, ()), unknown_shops_df)
        for name, df in tables.items()
    }
    return RuleCheckResults(summary_df, violations)


def find_duplicate_loads(
    df: DataFrame, natural_key: Sequence[str], amount_col: str
) -> DataFrame:
    """Return the duplicate keys with their ``duplicate_kind`` and ``excess`` amount.

    Duplicates are identical, reloaded (only ``loaded_at`` differs) or restated. The latest row is
    authoritative, with ties broken by the largest amount; the other rows make up the excess.

    Duplicates are rare, so a first pass over key hashes finds the candidate rows, and only those
    are compared in full.
    """
    key_hash = F.xxhash64(*natural_key)
    hash_counts_df = df.groupBy(key_hash.alias("key_hash")).count()
    duplicate_hashes_df = stage(hash_counts_df.filter("count > 1").select("key_hash"))
    values = F.struct(*df.drop(*natural_key, "loaded_at").columns)
    duplicate_kind = (
        F.when(F.min(values) != F.max(values), "restated")
        .when(F.min("loaded_at") != F.max("loaded_at"), "reloaded")
        .otherwise("identical")
    )
    latest_amount = F.max(F.struct("loaded_at", amount_col))[amount_col]
    return (
        lookup_join(df, duplicate_hashes_df, {"key_hash": key_hash}, "left_semi")
        .groupBy(*natural_key)
        .agg(
            F.count("*").alias("row_count"),
            duplicate_kind.alias("duplicate_kind"),
            (F.zeroifnull(F.sum(amount_col)) - F.zeroifnull(latest_amount)).alias(
                "excess"
            ),
        )
        .filter("row_count > 1")
    )


def missing_days(
    df: DataFrame, reference_df: DataFrame, date_col: str = "report_date"
) -> DataFrame:
    """Find each shop's date gaps and count the days of each gap present in ``reference_df``."""
    sides = {"present": df, "witnessed": reference_df}
    days_df = (
        union_all(
            side_df.select("sid", date_col, F.lit(1).alias(name))
            for name, side_df in sides.items()
        )
        .dropna(subset=["sid", date_col])
        .groupBy("sid", date_col)
        .agg(*(F.zeroifnull(F.max(name)).alias(name) for name in sides))
    )
    shop_window = Window.partitionBy("sid").orderBy(date_col)
    reference_only_days = F.count_if(F.col("witnessed") > F.col("present")).over(
        shop_window
    )
    previous_day = F.lag(date_col).over(shop_window)
    return (
        days_df.withColumn("so_far", reference_only_days)
        .filter("present = 1")
        .select(
            "sid",
            F.date_add(previous_day, 1).alias("first_missing"),
            F.date_sub(date_col, 1).alias("last_missing"),
            (F.datediff(date_col, previous_day) - 1).alias("missing_days"),
            (F.col("so_far") - F.lag("so_far").over(shop_window))
            .cast("int")
            .alias("witnessed_days"),
        )
        .filter("missing_days > 0")
    )


def compute_running_balance(inflow_df: DataFrame, outflow_df: DataFrame) -> DataFrame:
    """Compute each shop's daily ``inflow``, ``outflow``, ``balance`` and trailing 7-day change.

    Both DataFrames must have ``sid``, ``day`` and ``units`` columns.
    """
    sides = {"inflow": inflow_df, "outflow": outflow_df}
    daily_df = (
        union_all(df.withColumnRenamed("units", name) for name, df in sides.items())
        .dropna(subset=["sid", "day"])
        .groupBy("sid", "day")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in sides))
        .withColumn("day_no", F.unix_date("day"))
    )
    net_flow = F.sum(F.col("inflow") - F.col("outflow"))
    shop_window = Window.partitionBy("sid").orderBy("day_no")
    week_window = shop_window.rangeBetween(-6, 0)
    balance_cols = {
        "balance": net_flow.over(shop_window),
        "week_change": net_flow.over(week_window),
    }
    return daily_df.withColumns(balance_cols).drop("day_no")


def profile_load_lags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts, shop counts and cumulative share loaded per table, month and lag in days.

    Each table must have ``sid``, ``day`` and ``loaded_at`` columns.
    """
    lags_df = union_all(
        df.filter(F.isnotnull("day")).select(
            F.lit(name).alias("table_name"),
            to_month("day").alias("report_month"),
            F.datediff(F.col("loaded_at").cast("date"), "day").alias("lag_days"),
            "sid",
        )
        for name, df in tables.items()
    )
    month_window = Window.partitionBy("table_name", "report_month")
    loaded_share = F.sum("row_count").over(month_window.orderBy("lag_days")) / F.sum(
        "row_count"
    ).over(month_window)
    return (
        lags_df.groupBy("table_name", "report_month", "lag_days")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("sid").alias("shop_count")
        )
        .withColumn("loaded_share", loaded_share)
    )


def detect_daily_anomalies(
    df: DataFrame,
    amount_col: str,
    date_col: str = "report_date",
    min_days: int = 14,
    threshold: int = 6,
) -> DataFrame:
    """Find daily totals more than ``threshold`` median absolute deviations from the shop's median.

    Totals are scaled to whole numbers before taking medians, so that doubles represent them exactly.
    """
    scale_factor = 10 ** getattr(df.schema[amount_col].dataType, "scale", 0)
    shop_window = Window.partitionBy("sid")
    deviation = F.col("total") - F.col("median")
    return (
        df.dropna(subset=["sid", date_col, amount_col])
        .groupBy("sid", date_col)
        .agg((F.sum(amount_col) * scale_factor).cast("double").alias("total"))
        .withColumns(
            {
                "days": F.count("*").over(shop_window),
                "median": F.median("total").over(shop_window),
            }
        )
        .filter(F.col("days") >= min_days)
        .withColumn("spread", F.median(F.abs(deviation)).over(shop_window))
        .filter(
            (F.col("spread") > 0) & (F.abs(deviation) > F.col("spread") * threshold)
        )
        .select(
            "sid",
            date_col,
            *(
                (F.col(name) / scale_factor).alias(name)
                for name in ("total", "median", "spread")
            ),
            (deviation / F.col("spread")).alias("score"),
        )
    )


def _count_violations_by_shop(
    table_name: str, df: DataFrame, rules: Sequence[SumRule]
) -> DataFrame:
    checks = {rule.name: rule.holds() for rule in rules}
    checks[KNOWN_SHOP_RULE] = F.when(F.isnotnull("sid"), True)
    counts = (
        F.struct(
            F.lit(rule_name).alias("rule_name"),
            F.count(is_valid).alias("checked"),
            F.count_if(~is_valid).alias("violating"),
        )
        for rule_name, is_valid in checks.items()
    )
    per_shop_df = df.groupBy("sid").agg(
        F.count("*").alias("rows"), F.array(*counts).alias("counts")
    )
    return per_shop_df.select(
        F.lit(table_name).alias("table_name"), "sid", "rows", F.inline("counts")
    )


def _find_violations(
    df: DataFrame, rules: Sequence[SumRule], unknown_shops_df: DataFrame
) -> DataFrame:
    flagged_df = lookup_join(
        df, unknown_shops_df.withColumn("_stranger", F.lit(KNOWN_SHOP_RULE)), ["sid"]
    )
    violated_rules = [
        *(F.when(~rule.holds(), rule.name) for rule in rules),
        F.col("_stranger"),
    ]
    return (
        flagged_df.filter(F.isnotnull(F.coalesce(*violated_rules)))
        .select(F.explode(F.array(*violated_rules)).alias("rule_name"), *df.columns)
        .filter(F.isnotnull("rule_name"))
    )
