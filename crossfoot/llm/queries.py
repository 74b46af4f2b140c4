"""Jobs that run each operator on a data directory and summarize the output as counts and digests.

The directory contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.llm import chat, merkle, mixing, pii, quality_rules, warc
from crossfoot.llm.conversation_repair import repair_conversations
from crossfoot.llm.decontamination import (
    ContaminationThresholds,
    decontaminate_documents,
)
from crossfoot.llm.minhash import near_duplicate_groups
from crossfoot.llm.packing import fill_sequences, pack_best_fit
from crossfoot.llm.perplexity import (
    PerplexityClassifier,
    fit_classifier,
    trusted_documents,
)
from crossfoot.llm.pii_candidates import GENERATORS
from crossfoot.llm.pii_examples import (
    generate_synthetic_examples,
    sample_pii_free_passages,
)
from crossfoot.llm.repeats import remove_repeats
from crossfoot.llm.scratch import store
from crossfoot.llm.shingles import SimilarityConfig
from crossfoot.llm.token_matrices import write_token_matrices
from crossfoot.llm.tokens import TokenizationConfig, token_pieces
from crossfoot.llm.warc_records import read_records
from crossfoot.sources.tables import ParquetTables
from crossfoot.storage import resolve_output_folder, save_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
_REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 80 percent."""
    documents = ParquetTables(spark, data_dir)["documents"]
    return near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=4, percent=80)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all document pieces into as few training sequences as possible."""
    return pack_documents(ParquetTables(spark, data_dir)["documents"])


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training and include its loss spans."""
    return chat.format_conversations(ParquetTables(spark, data_dir)["conversations"])


def web_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back their metadata."""
    path = resolve_output_folder(spark, output_dir, "web_archive")
    warc.write_archives(
        ParquetTables(spark, data_dir)["pages"], path, min_revisit_bytes=0
    )
    return warc.parse_archived_pages(read_records(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that belong to passages matching benchmark items."""
    tables = ParquetTables(spark, data_dir)
    documents = tables["documents"].select("doc_id", "text")
    return decontaminate_documents(
        documents, tables["benchmark"], ContaminationThresholds(words=10)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with a count for each decisive (unambiguous) kind."""
    documents = ParquetTables(spark, data_dir)["documents"]
    decisive_kinds = [generator.kind for generator in GENERATORS if generator.decisive]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return pii.redact(documents, fit_corpus_detector(documents)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in decisive_kinds
        ),
        F.sha2(format_spans(filter_spans(*decisive_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed rows of token ids and positions, and return those rows."""
    return write_token_matrices(
        ParquetTables(spark, data_dir)["documents"],
        resolve_output_folder(spark, output_dir, "token_matrices"),
        TokenizationConfig.named(TOKENIZER, END_ID),
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by perplexity under a model fitted on those labelled high quality."""
    return fit_labelled_classifier(spark, data_dir).judge(
        ParquetTables(spark, data_dir)["documents"]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first, and hash the remaining text."""
    return remove_repeats(
        ParquetTables(spark, data_dir)["documents"], length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text measures for each document and flag whether it passes the quality rules."""
    documents = ParquetTables(spark, data_dir)["documents"].select("doc_id", "text")
    rules = quality_rules.plan_cascade(documents, report=_REPORTED_MEASURES)
    return quality_rules.apply_cascade(documents, rules, _REPORTED_MEASURES).selectExpr(
        "doc_id",
        *_REPORTED_MEASURES,
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "kept",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 3, 1 and 2, and count the words sampled per document."""
    with_counts = mixing.with_word_counts(ParquetTables(spark, data_dir)["documents"])
    documents = store(with_counts.select("doc_id", "source", "size")).frame
    weights = mixing.round_robin_weights([3, 1, 2])
    mixture = mixing.plan_mixture(documents, weights, volume=1.5, max_repeats=2)
    return (
        union_all([mixture.allot(documents), mixture.mix(documents)])
        .groupBy("doc_id", "size", "source_size", "target", "source")
        .agg(
            (F.count("copy") * F.col("size")).alias("taken"),
            F.count("copy").alias("copies"),
        )
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


def dataset_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the Merkle manifest of all documents, with one tree per language."""
    manifest = merkle.build_manifest(ParquetTables(spark, data_dir)["documents"])
    return save_table(manifest, resolve_output_folder(spark, output_dir, "manifest"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the role order of each conversation and remove blank or duplicate turns."""
    return repair_conversations(
        ParquetTables(spark, data_dir)["conversations"]
    ).repaired()


JOBS = (
    rule_verdicts,
    document_perplexity,
    near_duplicates,
    repeated_passages,
    benchmark_leaks,
    personal_data,
    repaired_conversations,
    formatted_chats,
    source_mixture,
    packed_sequences,
    token_matrices,
    web_archive,
    dataset_manifest,
)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Return each document piece with its token id checksum and position in a packed sequence."""
    tokenization = TokenizationConfig.named(TOKENIZER, END_ID)
    pieces = token_pieces(documents, tokenization).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_best_fit(
        pieces.drop("ids"), tokenization.sequence_length, ["doc_id", "piece"]
    )


def token_sequences(documents: DataFrame) -> DataFrame:
    """Build token id sequences using the same layout as ``pack_documents``."""
    tokenization = TokenizationConfig.named(TOKENIZER, END_ID)
    pieces = token_pieces(documents, tokenization)
    return fill_sequences(pieces, tokenization.sequence_length, ["doc_id", "piece"])


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse the turns and loss text back out, and count and hash both."""
    formatted = chat.format_conversations(conversations)
    text, newline = F.col("text"), F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    parsed_cols = {
        "turns": chat.parse_turns(text),
        "learned": chat.extract_loss_text(text, F.col("loss_spans")),
    }
    return formatted.withColumns(parsed_cols).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length(text).cast("long").alias("formatted_chars"),
    )


def fit_labelled_classifier(spark: SparkSession, data_dir: str) -> PerplexityClassifier:
    """Fit a perplexity classifier on the documents in ``data_dir`` labelled high quality."""
    tables = ParquetTables(spark, data_dir)
    return fit_classifier(trusted_documents(tables["documents"], tables["labels"]))


def fit_corpus_detector(documents: DataFrame) -> pii.Detector:
    """Fit a PII detector on synthetic values inserted into passages sampled from the documents."""
    examples = generate_synthetic_examples(
        documents.sparkSession, passages=sample_pii_free_passages(documents)
    )
    return pii.fit_detector(examples)
