"""Incrementally update stored reconciliation results with late-arriving warehouse rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.frames import quoted
from crossfoot.functions import verdicts
from crossfoot.functions.numbers import WIDE_COLUMN, add_amounts, sum_amounts
from crossfoot.operators.compare import (
    Comparison,
    reconcile,
    sum_to_grain,
    with_verdicts,
)
from crossfoot.operators.joins import lookup_join
from crossfoot.sinks.keyed_table import KeyedTable
from crossfoot.storage import materialize


class StoredComparison:
    """Comparison details, persisted by key and metric with their exact sums.

    The initial run and the late rows are stored separately, and a key's details are always
    recomputed from both. There is no running total, so every step is idempotent. Late rows are
    added using the amount type, so an affected key fails if one of its sums overflows that type.
    """

    def __init__(
        self, spark: SparkSession, comparison: Comparison, folder: str
    ) -> None:
        if comparison.metric_keys or comparison.scope or not comparison.keys:
            raise ValueError(
                "Late rows can only be applied to an unscoped comparison at one grain"
            )
        empty_df = spark.range(0).select()
        schema = reconcile(empty_df, empty_df, comparison).schema
        self._comparison = comparison
        self._folder = folder
        self._grain = [*comparison.keys, "metric"]
        self._first = KeyedTable(spark, f"{folder}/first_run", schema, self._grain)
        self._details = KeyedTable(spark, f"{folder}/details", schema, self._grain)

    def read(self) -> DataFrame:
        """Return the current details, equivalent to a full run over all rows seen so far."""
        return self._details.read()

    def first_run(self, source_df: DataFrame, target_df: DataFrame) -> None:
        """Run the full comparison and store the result, unless it is already stored."""
        self._first.upsert(
            reconcile(source_df, target_df, self._comparison), change_id="first_run"
        )
        self._details.upsert(self._first.read(), change_id="first_run")

    def apply_late_rows(self, late_df: DataFrame) -> DataFrame:
        """Add late-arriving target rows to the sums and return the details of the affected keys.

        Each result row also has ``target_before`` from the initial run, the cumulative
        ``late_rows`` count and an ``outcome``: new, healed, broken, still_failing or still_passing.

        A row is identified by all its columns and counted by its maximum number of occurrences in
        any single load. Loads can therefore overlap or be replayed without double counting, while
        duplicates within a load still count.
        """
        incoming_df = materialize(self._per_distinct_row(late_df))
        ledger_keys = ["_row", "metric"]
        ledger = KeyedTable(
            late_df.sparkSession,
            f"{self._folder}/late",
            incoming_df.schema,
            ledger_keys,
        )
        stored_counts_df = ledger.read().select(
            *ledger_keys, F.col("late_rows").alias("counted")
        )
        _upsert_if_nonempty(
            ledger,
            lookup_join(incoming_df, stored_counts_df, ledger_keys).filter(
                "late_rows > nvl(counted, 0)"
            ),
        )

        affected_keys_df = incoming_df.select(*self._grain).distinct()
        late_totals_df = (
            lookup_join(
                ledger.read(),
                affected_keys_df,
                self._grain,
                "left_semi",
                nulls_match=True,
            )
            .groupBy(*self._grain)
            .agg(
                F.sum("late_rows").alias("late_rows"),
                sum_amounts("added").alias("added"),
            )
        )
        outcomes_df = materialize(self._outcomes(late_totals_df))
        join_keys = [*self._grain, "target_rows"]
        current_df = self.read().select(*join_keys)
        _upsert_if_nonempty(
            self._details,
            lookup_join(
                outcomes_df, current_df, join_keys, "left_anti", nulls_match=True
            ),
        )
        return outcomes_df

    def _per_distinct_row(self, late_df: DataFrame) -> DataFrame:
        keys = self._comparison.keys
        metrics = self._comparison.metrics
        row_hash = F.sha2(
            F.to_json(F.struct(*map(quoted, sorted(late_df.columns)))), 256
        )
        sums_by_metric = F.map_from_arrays(F.lit(list(metrics)), "sums")
        hashed_df = late_df.withColumn("_row", row_hash)
        return sum_to_grain(
            hashed_df, {**keys, "_row": "_row"}, list(metrics.values())
        ).select(
            "key.*",
            F.col("rows").alias("late_rows"),
            F.explode(sums_by_metric).alias("metric", "added"),
        )

    def _outcomes(self, late_totals_df: DataFrame) -> DataFrame:
        baseline_df = self._first.read().withColumnsRenamed(
            {"target_value": "target_before", "passed": "passed_before"}
        )
        source_rows = F.zeroifnull("source_rows")
        updated_df = lookup_join(
            late_totals_df, baseline_df, self._grain, nulls_match=True
        ).withColumns(
            {
                "target_value": add_amounts(F.col("target_before"), F.col("added")),
                WIDE_COLUMN: F.when(F.isnull("added"), F.col(WIDE_COLUMN)),
                "presence": verdicts.presence(source_rows, F.col("late_rows")),
                "source_rows": source_rows,
                "target_rows": F.zeroifnull("target_rows") + F.col("late_rows"),
            }
        )
        passed_before = F.col("passed_before")
        passed_now = F.col("passed")
        outcome = (
            F.when(passed_before.isNull(), "new")
            .when(passed_before & passed_now, "still_passing")
            .when(passed_before, "broken")
            .when(passed_now, "healed")
            .otherwise("still_failing")
        )
        verdicts_df = with_verdicts(updated_df, self._comparison).withColumn(
            "outcome", outcome
        )
        return verdicts_df.drop("added", "passed_before")


def _upsert_if_nonempty(table: KeyedTable, df: DataFrame) -> None:
    df = materialize(df)
    if not df.isEmpty():
        table.upsert(df)
