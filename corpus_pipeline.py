"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return the retained documents with the ``documents`` schema; extra columns are dropped.
The two filter stages drop rows with a null ``doc_id`` and deduplicate by ``doc_id``, keeping the
greatest row. The other stages process rows as given. Every stage processes the full text without
truncation and treats null text as empty. Empty input produces empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.__main__ import main
from crossfoot.llm import queries
from crossfoot.llm.decontamination import decontaminate_documents
from crossfoot.llm.minhash import near_duplicate_groups
from crossfoot.llm.pii import redact
from crossfoot.llm.scratch import (
    StoredTable,
    deduplicate_by_id,
    store,
    store_with_cleanup,
)
from crossfoot.sources.tables import ParquetTables

logger = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model of trusted text.

    Documents in languages with no trusted text are kept unscored, and their count is logged.
    """

    def find_rejected_or_unscored() -> DataFrame:
        predictions = queries.fit_labelled_classifier(spark, sf_dir).judge(docs)
        return predictions.filter("NOT kept OR perplexity_limit IS NULL").select(
            "doc_id", "kept"
        )

    flagged = store_with_cleanup(find_rejected_or_unscored, unjudged=F.count_if("kept"))
    if unscored_count := flagged.figures["unjudged"]:
        logger.warning(
            "%d documents are in languages without trusted text, and all stay",
            unscored_count,
        )
    return _exclude_rejected(
        docs, store(flagged.frame.filter("NOT kept").select("doc_id"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate group. Documents with no words are all kept."""
    duplicates = store_with_cleanup(
        lambda: near_duplicate_groups(docs).filter("NOT kept").select("doc_id")
    )
    return _exclude_rejected(docs, duplicates)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    cleaned = decontaminate_documents(
        _select_document_columns(docs), ParquetTables(spark, sf_dir)["benchmark"]
    )
    return _replace_text(cleaned.filter("kept"), "clean_text")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No documents are dropped."""
    return _replace_text(
        redact(_select_document_columns(docs), queries.fit_corpus_detector(docs)),
        "redacted_text",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_fluent),
    ("near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back."""
    return _run_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``run``, but return the packed sequences as little-endian 32-bit token IDs."""
    return queries.token_sequences(_run_stages(STAGES[:-1], spark, sf_dir))


def _run_stages(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = ParquetTables(spark, sf_dir)["documents"]
    previous_output = None
    for _, stage in stages:
        stage_output = store(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.frame
        previous_output = stage_output
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


def _exclude_rejected(docs: DataFrame, rejected: StoredTable) -> DataFrame:
    return rejected.joined_to(
        deduplicate_by_id(_select_document_columns(docs)), ["doc_id"], "left_anti"
    )


def _replace_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    """Replace ``text`` with ``new_text_col`` and recompute ``n_chars`` for edited rows."""
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length(new_text_col)).otherwise(
            F.col("n_chars")
        )
        docs = docs.withColumn("n_chars", length)
    return _select_document_columns(docs.withColumn("text", F.col(new_text_col)))


if __name__ == "__main__":
    main(jobs={"run": run, "training_sequences": training_sequences})
