"""Mix sources to target weights by upsampling and downsampling documents.

A source's sampling *rate* is its target divided by its total token count. Each of its documents is
emitted ``floor(rate)`` times, plus once more with probability equal to the fractional part.
Sampling is based on a hash of the document id, so it is deterministic across reruns and retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import create_literal_df
from crossfoot.llm.expressions import indices, coalesce_to_empty
from crossfoot.llm.scratch import StoredTable, store
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.ordering import with_row_number

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# A source is hot if it has over 1 / MAX_HOT_SOURCES of all documents, which bounds their number.
MAX_HOT_SOURCES = 10_000
# Sum weights as decimals so that the result does not depend on row order.
_WEIGHT_TYPE = "decimal(28,15)"
_DRAW_BITS = 53


@dataclass(frozen=True)
class Mixture:
    """A per-source sampling plan.

    Each source has ``documents``, ``source_size``, ``weight``, ``target``, ``rate`` and ``seed``.
    """

    sources: StoredTable

    def allot(self, documents: DataFrame) -> DataFrame:
        """Add each document's ``source_size``, ``target`` and number of ``copies``.

        Existing columns with those names are replaced and all others are preserved. A null source
        is treated as a distinct source, and sources missing from the mixture get zero copies. Rows
        with the same ``doc_id``, ``source`` and ``size`` are sampled identically, even if the id is
        null. Empty input produces empty output.
        """
        plan = F.col("_of_source")
        copies = _copies(plan["rate"], plan["seed"])
        new_cols = {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": copies,
        }
        return (
            _join_sources(documents, self.sources)
            .withColumns(new_cols)
            .drop("_of_source")
        )

    def mix(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus: ``allot`` exploded to one row per ``copy``, numbered from 0."""
        return self.allot(documents).withColumn(
            "copy", F.explode(indices(F.col("copies")))
        )


def with_word_counts(documents: DataFrame) -> DataFrame:
    """Set ``size`` to the full text's word count, splitting on ASCII whitespace (0 for null)."""
    word_count = F.regexp_count(coalesce_to_empty("text"), F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.withColumn("size", word_count.cast("long"))


def named_weights(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFunction:
    """Return a weight function that looks up sources by name, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        lookup = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        joined = lookup_join(sources, lookup, ["source"], nulls_match=True)
        return joined.fillna(float(default), ["weight"])

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted in code point order, with null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        ranked = with_row_number(sources, [], [F.asc_nulls_last("source")])
        return ranked.select(
            *sources.columns, F.get(F.lit(list(weights)), index).alias("weight")
        )

    return add_weights


def plan_mixture(
    documents: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1,
    max_repeats: float = 4,
    seeds: Sequence[int] = range(16),
) -> Mixture:
    """Compute each source's target and rate from all rows' ``doc_id``, ``source`` and ``size``.

    A null size counts as 0. A source with no tokens or a null weight gets a target of 0.

    Args:
        volume: Output size as a multiple of the total input size, split across sources by weight.
        max_repeats: Caps each target at this multiple of its source's size. The excess is
            redistributed by weight; if all sources are capped, the mix falls short of ``volume``.
        seeds: Candidate seeds. A source with few documents or skewed sizes can miss its target by
            chance, so each uses the seed that comes closest, with ties going to the smallest seed.
            With a single seed, all draws are independent.
    """
    if volume < 0 or max_repeats < 0 or not seeds:
        raise ValueError(
            "volume and max_repeats cannot be negative, and a seed is needed"
        )
    sizes = store(
        documents.groupBy("source").agg(
            F.count("*").alias("documents"),
            F.zeroifnull(F.sum("size")).alias("source_size"),
        )
    )
    weight = F.col("weight")
    size = F.col("source_size")
    weighted = store(
        weight_fn(sizes.frame).withColumn(
            "weight", F.zeroifnull(weight).cast(_WEIGHT_TYPE)
        ),
        lightest=F.min(weight),
    )
    if (weighted.figures["lightest"] or 0) < 0:
        raise ValueError("A source's weight cannot be negative")
    tokens_per_weight = _tokens_per_weight(weighted.frame, volume, max_repeats)
    target = F.least(weight * tokens_per_weight, size * float(max_repeats))
    rate = F.zeroifnull(F.try_divide(target, size))
    rates = store(weighted.frame.withColumns({"target": target, "rate": rate}))
    return Mixture(store(_with_nearest_seed(documents, rates, seeds)))


def _tokens_per_weight(sources: DataFrame, volume: float, max_repeats: float) -> float:
    """Compute tokens per unit of weight by water-filling until no more sources reach their cap.

    Each iteration runs one aggregation over the sources and collects three values to the driver.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    level = 0.0
    while True:
        is_capped = weight * level >= size * float(max_repeats)
        cols = (size, F.when(is_capped, size), F.when(~is_capped, weight))
        total, capped_size, uncapped_weight = sources.agg(
            *(F.sum(col) for col in cols)
        ).first()
        if not uncapped_weight:
            return level
        remaining_tokens = Fraction(volume) * total - Fraction(max_repeats) * (
            capped_size or 0
        )
        next_level = float(remaining_tokens / Fraction(uncapped_weight))
        if next_level <= level:
            return level
        level = next_level


def _with_nearest_seed(
    documents: DataFrame, rates: StoredTable, seeds: Sequence[int]
) -> DataFrame:
    candidates = [F.lit(seed).cast("long") for seed in seeds]
    if len(candidates) == 1:
        return rates.frame.withColumn("seed", candidates[0])
    rate = F.col("_of_source.rate")
    target = F.max("_of_source.target")
    errors = (
        F.abs(F.sum(F.col("size") * _copies(rate, seed)) - target)
        for seed in candidates
    )
    scored_seeds = (
        F.struct(error.alias("by"), seed.alias("seed"))
        for error, seed in zip(errors, candidates)
    )
    best_seeds = (
        _join_sources(documents.select("doc_id", "source", "size"), rates)
        .groupBy("source")
        .agg(F.least(*scored_seeds)["seed"].alias("seed"))
    )
    return lookup_join(rates.frame, best_seeds, ["source"], nulls_match=True)


def _copies(rate: Column, seed: Column) -> Column:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(seed, "source", "size", "doc_id"), 64 - _DRAW_BITS
    )
    has_extra_copy = hash_bits / float(1 << _DRAW_BITS) < rate - F.floor(rate)
    return F.zeroifnull(F.floor(rate) + has_extra_copy.cast("long"))


def _join_sources(documents: DataFrame, sources: StoredTable) -> DataFrame:
    """Join each document to its row in ``sources``, added as the struct ``_of_source``.

    If ``sources`` is too large to broadcast, only the hot sources are broadcast. Their documents
    avoid a shuffle, so only documents from the smaller sources are shuffled.
    """

    def join_plan(df: DataFrame, plan: DataFrame, how: str) -> DataFrame:
        lookup = plan.select("source", F.struct("*").alias("_of_source"))
        return lookup_join(
            df.drop("_of_source"), lookup, ["source"], how, nulls_match=True
        )

    if sources.is_small:
        return join_plan(documents, sources.side, "left")
    total = sources.frame.agg(F.zeroifnull(F.sum("documents"))).first()[0]
    hot_sources = F.broadcast(
        sources.frame.filter(F.col("documents") * MAX_HOT_SOURCES > total)
    )
    cold_docs = join_plan(
        join_plan(documents, hot_sources, "left_anti"), sources.frame, "left"
    )
    return join_plan(documents, hot_sources, "inner").unionByName(cold_docs)
