"""Predict which keys will fail reconciliation before the month's warehouse data is available."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import create_literal_df, union_all
from crossfoot.functions.text import clean_key
from crossfoot.operators.joins import lookup_join
from crossfoot.storage import materialize, save_table, write_table

# Smoothing prior for shops with little history: a pseudo-count of keys and their failure rate.
PRIOR_KEYS = 4
PRIOR_RATE = 0.25
# Shop log-odds are rounded to this step to bound the number of distinct feature vectors.
LOG_ODDS_STEP = 0.1

_WEIGHT_SCHEMA = "intercept double, weights array<double>"


def train_risk_model(details: DataFrame, item_col: str, model_dir: str) -> None:
    """Train a failure model on historical details for source keys and save it to ``model_dir``.

    The model consists of per-shop and per-item failure history, and a logistic regression on that
    history and source data quality indicators. Each training key's own label is excluded from its
    history (leave-one-out). Features are discrete, so the regression is fitted on a small table of
    counts: its cost does not grow with the data, and its result does not depend on row order.
    """
    labelled = materialize(
        details.withColumn("failed", (~F.col("passed")).cast("long"))
    )
    shop_history, item_history = (
        save_table(
            _history(labelled, group_cols, level), f"{model_dir}/{level}_history"
        )
        for level, group_cols in _history_keys(item_col).items()
    )
    leave_one_out_counts = {
        f"{level}_{stat}": F.col(f"{level}_{stat}") - row_contribution
        for level in _history_keys(item_col)
        for stat, row_contribution in (("keys", 1), ("failures", F.col("failed")))
    }
    features = _build_features(item_col)
    feature_counts = (
        _join_failure_history(labelled, shop_history, item_history, item_col)
        .withColumns(leave_one_out_counts)
        .groupBy(F.array(*features).alias("values"), "failed")
        .agg(F.count("*").alias("weight"))
    )
    dummy_rows = [([0.0] * len(features), label, 1) for label in (0, 1)]
    dummy_df = create_literal_df(
        labelled.sparkSession, dummy_rows, feature_counts.schema
    )
    training_df = union_all([feature_counts, dummy_df]).orderBy(
        "values", "failed", "weight"
    )
    estimator = LogisticRegression(
        labelCol="failed", weightCol="weight", regParam=0.001, tol=1e-4
    )
    model = estimator.fit(
        materialize(training_df).withColumn("features", array_to_vector("values"))
    )
    weights = [(model.intercept, model.coefficients.toArray().tolist())]
    write_table(
        create_literal_df(labelled.sparkSession, weights, _WEIGHT_SCHEMA),
        f"{model_dir}/weights",
    )


def score_risk(df: DataFrame, item_col: str, model_dir: str) -> DataFrame:
    """Add ``risk``, the failure probability predicted by the model saved in ``model_dir``.

    Only ``sid``, ``item_col``, ``source_value`` and ``source_rows`` are used.
    """
    reader = df.sparkSession.read
    shop_history, item_history = (
        reader.parquet(f"{model_dir}/{level}_history")
        for level in _history_keys(item_col)
    )
    intercept, weights = (
        reader.schema(_WEIGHT_SCHEMA).parquet(f"{model_dir}/weights").first()
    )
    terms = (
        feature * weight
        for feature, weight in zip(_build_features(item_col), weights, strict=True)
    )
    risk = 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
    return _join_failure_history(df, shop_history, item_history, item_col).select(
        *df.columns, risk.alias("risk")
    )


def _history_keys(item_col: str) -> dict[str, list[str]]:
    return {"shop": ["sid"], "item": ["sid", item_col]}


def _history(df: DataFrame, group_cols: Sequence[str], level: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count("*").alias(f"{level}_keys"), F.sum("failed").alias(f"{level}_failures")
    )


def _join_failure_history(
    df: DataFrame, shop_history: DataFrame, item_history: DataFrame, item_col: str
) -> DataFrame:
    with_item_history = lookup_join(
        df, item_history, ["sid", item_col], nulls_match=True
    )
    return lookup_join(with_item_history, shop_history, ["sid"], nulls_match=True)


def _build_features(item_col: str) -> list[Column]:
    failure_count = F.zeroifnull("shop_failures")
    key_count = F.zeroifnull("shop_keys")
    smoothed_rate = (failure_count + PRIOR_KEYS * PRIOR_RATE) / (key_count + PRIOR_KEYS)
    shop_log_odds = (
        F.round(F.log(smoothed_rate / (1 - smoothed_rate)) / LOG_ODDS_STEP)
        * LOG_ODDS_STEP
    )
    has_clean_keys = (clean_key("sid") == F.col("sid")) & (
        clean_key(item_col) == F.col(item_col)
    )
    indicators = (
        F.col("item_failures") > 0,
        F.col("item_failures") > 1,
        F.col("item_keys") > F.col("item_failures"),
        F.col("source_rows") > 1,
        F.isnull("source_value"),
        F.col("source_value") == 0,
        has_clean_keys,
    )
    single_row_log_odds = F.when(F.col("source_rows") > 1, 0.0).otherwise(shop_log_odds)
    return [
        shop_log_odds,
        single_row_log_odds,
        *(F.when(indicator, 1.0).otherwise(0.0) for indicator in indicators),
    ]
