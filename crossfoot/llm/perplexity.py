"""Filter low-quality documents by their perplexity under a language model of trusted text.

A model assigns much higher likelihood to its training texts than to equally good unseen ones. To
avoid this leakage, texts are hashed into folds, and each fold is scored by a model trained on the
other folds' trusted texts. No text or exact duplicate is ever scored by a model trained on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.llm.kneser_ney import LanguageModel, train_model
from crossfoot.llm.scratch import StoredTable, deduplicate_by_id, store
from crossfoot.operators.joins import lookup_join

SCORING_WAVES = 3
# Log perplexities are rounded up to this many decimal places, which bounds the number of distinct
# values that an exact quantile has to hold.
LIMIT_PLACES = 3


@dataclass(frozen=True)
class PerplexityClassifier:
    """One language model per fold, and the maximum allowed perplexity per ``lang``."""

    models: Sequence[LanguageModel]
    limits: StoredTable

    def judge(self, documents: DataFrame, waves: int = SCORING_WAVES) -> DataFrame:
        """Score each document and check it against its language's perplexity limit.

        Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``perplexity_limit`` and
        ``kept``.

        Null or empty texts have null perplexity and are rejected. Long texts are not truncated, and
        the limit is inclusive. Languages absent from the trusted texts have no limit, so their
        documents are kept. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated
        by ``doc_id``, keeping the greatest text. Other columns are ignored. Empty input gives empty
        output.
        """
        scored = _score_documents(_deduplicate_documents(documents), self.models, waves)
        has_words = F.col("n_words") > 0
        perplexity = F.exp("log_perplexity")
        within_limit = F.coalesce(perplexity <= F.col("perplexity_limit"), F.lit(True))
        return lookup_join(scored, self.limits.side, ["lang"], nulls_match=True).select(
            "doc_id",
            "lang",
            "n_words",
            F.when(has_words, perplexity).alias("perplexity"),
            "perplexity_limit",
            (has_words & within_limit).alias("kept"),
        )


def fit_classifier(
    trusted: DataFrame, quantile: float = 0.99, folds: int = 2, order: int = 3
) -> PerplexityClassifier:
    """Train on trusted documents (``doc_id``, ``text``, ``lang``) and set each language's limit.

    The limit is the given ``quantile`` of perplexity over the language's trusted texts that contain
    words, so the false rejection rate does not depend on how much low-quality text a corpus has.
    Limits are noisier for languages with fewer texts. Duplicates count once. A null language uses
    the limit computed over all languages. If no trusted text contains words, there are no limits.
    """
    if folds < 2:
        raise ValueError(
            "A text can only be scored apart from its training with two folds or more"
        )
    trusted = _deduplicate_documents(trusted)
    models = [
        train_model(trusted.filter(_assign_fold(folds) != fold), order)
        for fold in range(folds)
    ]
    rounded_score = (
        F.ceil(F.col("log_perplexity") * 10**LIMIT_PLACES) / 10**LIMIT_PLACES
    )
    distinct = (
        _score_documents(trusted, models, 1)
        .filter("n_words > 0")
        .drop("doc_id")
        .distinct()
    )
    scores = store(distinct.select("lang", rounded_score.alias("score"))).frame
    limit = F.exp(_estimate_quantile(quantile)).alias("perplexity_limit")
    limits_by_lang = scores.dropna(subset="lang").groupBy("lang").agg(limit)
    limits = limits_by_lang.unionByName(scores.agg(limit), allowMissingColumns=True)
    return PerplexityClassifier(models, store(limits))


def trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled with a ``quality`` of 1 and not labelled ``toxic``.

    Fitting reads the result several times, so it is materialized if the join needs a shuffle.
    """
    trusted_ids = store(
        labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")
    )
    trusted = trusted_ids.joined_to(
        documents.select("doc_id", "text", "lang"), ["doc_id"], "left_semi"
    )
    return trusted if trusted_ids.is_small else store(trusted).frame


def _estimate_quantile(quantile: float) -> Column:
    """Estimate an upper quantile of ``score``, extrapolating for small samples.

    The maximum of n scores only estimates the n / (n + 1) quantile. Beyond it the tail is assumed
    to be exponential (after Hutson, 2002), halving as it does from the 80th to the 90th percentile.
    """

    def percentile(fraction: float) -> Column:
        return F.expr(
            f"percentile_disc({float(fraction)}D) WITHIN GROUP (ORDER BY score)"
        )

    halvings = F.greatest(F.lit(0), -F.log2((F.count("score") + 1) * (1 - quantile)))
    return percentile(quantile) + halvings * (percentile(0.9) - percentile(0.8))


def _assign_fold(folds: int) -> Column:
    return F.crc32(F.coalesce("text", F.lit(""))) % folds


def _score_documents(
    documents: DataFrame, models: Sequence[LanguageModel], waves: int
) -> DataFrame:
    scores = union_all(
        model.log_perplexity(documents.filter(_assign_fold(len(models)) == fold), waves)
        for fold, model in enumerate(models)
    )
    return documents.drop("text").join(scores, "doc_id")


def _deduplicate_documents(documents: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), "text", "lang")
    )
