"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) as sharded counts.

The model stores the count of every highest-order n-gram, sharded by pivot (see ``ngrams``), and a
few cross-shard statistics (see ``count_shards``). Lower orders are derived within each shard and
are never stored. Scoring is a single join: document n-gram counts are co-partitioned with the model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.llm import count_shards, ngrams, parcels
from crossfoot.llm.batches import (
    Batches,
    columns_to_numpy,
    split_batches,
    map_batches,
    run_bounds,
)
from crossfoot.llm.count_shards import (
    BIGRAM,
    CONTEXT,
    STAT_COLUMNS,
    FREQUENT,
    TALLY,
    UNIGRAM,
    SmoothingParams,
)
from crossfoot.llm.expressions import encode_utf8
from crossfoot.llm.key_index import KeyIndex
from crossfoot.llm.ngrams import Lexicon
from crossfoot.llm.parcels import ShardRouter
from crossfoot.llm.scratch import StoredTable, broadcast_value, store
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.rollups import totals

# Maximum number of words with a compact id, and of n-grams scored without the join.
COMMON_WORDS = 500_000
HEAD_GRAMS = 500_000
# Target maximum number of tokens counted per shard, and per grid cell.
SHARD_GRAMS = 500_000
# Minimum shards per core, so that even a small model keeps all cores busy in every wave.
SHARDS_PER_CORE = 3
BLOCK_BYTES = 2 << 20
# Blocks are tokenized in slices small enough for their arrays to fit in the CPU cache.
SLICE_BYTES = 256 << 10
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_FACTS, _MODEL, _COUNTS, _SUMS = range(4)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shards`` holds its packed records, and ``head`` caches frequent n-gram scores."""

    order: int
    post: ShardRouter
    shards: DataFrame
    lexicon: Broadcast
    smoothing: Broadcast
    head: Broadcast | None = None

    def log_perplexity(self, documents: DataFrame, waves: int = 1) -> DataFrame:
        """Return ``n_words`` and ``log_perplexity`` per ``doc_id``, scoring its words and end token.

        Frequent n-grams would be hot keys in the join, so they are scored with a map-side lookup.
        The rest are joined with the model shards. With multiple ``waves``, shard ranges are processed
        sequentially, so only one range's shuffle data is on disk at a time.

        Rows with the same id are scored together, and rows with a null id are dropped.
        """
        texts = documents.select(
            F.col("doc_id").cast("long"), encode_utf8("text")
        ).dropna()
        map_kwargs = {
            name: getattr(self, name) for name in ("order", "post", "lexicon", "head")
        }
        shard_group_size = self.post.district
        num_shards = self.post.shards
        wave_scores = []
        starts = {
            num_shards * wave // waves // shard_group_size * shard_group_size
            for wave in range(waves)
        }
        for start, end in pairwise([*sorted(starts), num_shards + shard_group_size]):
            counts = map_batches(
                texts,
                _partition_document_counts,
                parcels.SCHEMA,
                turn=(start, end),
                **map_kwargs,
            )
            wave_model = replace(
                self, shards=self.shards.filter(F.col("shard").between(start, end - 1))
            )
            wave_scores.append(store(wave_model.joined(counts)).frame)
        return totals(union_all(wave_scores), ["owner"], ["score", "tokens"]).select(
            F.col("owner").alias("doc_id"),
            (F.col("tokens") - 1).alias("n_words"),
            (-F.col("score") / count_shards.UNITS / F.col("tokens")).alias(
                "log_perplexity"
            ),
        )

    def joined(self, counts: DataFrame) -> DataFrame:
        """Join packed counts with the model shards and return ``score`` and ``tokens`` per ``owner``."""
        shuffled = self.post.deliver(counts.unionByName(self.shards))
        map_kwargs = {
            name: getattr(self, name) for name in ("order", "post", "smoothing")
        }
        partial_sums = self.post.deliver(
            map_batches(shuffled, _join_shards, parcels.SCHEMA, **map_kwargs)
        )
        return map_batches(
            partial_sums, _sum_document_scores, "owner long, score long, tokens long"
        )


def train_model(documents: DataFrame, order: int = 3) -> LanguageModel:
    """Train a model on every n-gram in the documents' ``text``, without pruning.

    The vocabulary is every training word plus one out-of-vocabulary entry. Null text is treated
    as empty.
    """
    if order < 3:
        raise ValueError("order must be at least 3")
    spark = documents.sparkSession
    texts = documents.select(encode_utf8("text"))
    token_columns = [*(f"token_{i}" for i in range(order - 2)), "pivot", "word"]
    lexicon, num_tokens = _build_lexicon(texts)
    min_shards = SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
    post = ShardRouter.with_shards(
        spark, max(num_tokens // SHARD_GRAMS + 1, min_shards)
    )
    map_kwargs = {"post": post, "lexicon": broadcast_value(spark, lexicon)}
    shuffled = post.deliver(
        map_batches(
            texts, _partition_model_counts, parcels.SCHEMA, order=order, **map_kwargs
        )
    )
    counts = store(
        map_batches(shuffled, _merge_model_counts, parcels.SCHEMA, **map_kwargs)
    ).frame

    names = ["role", *token_columns, *STAT_COLUMNS]
    schema = ", ".join(f"{name} long" for name in names)
    partial_stats = map_batches(
        counts, _compute_shard_stats, schema, names=names, lexicon=map_kwargs["lexicon"]
    )
    stats = store(
        partial_stats.groupBy("role", *token_columns).agg(
            *(F.sum(n).alias(n) for n in STAT_COLUMNS)
        )
    )
    unigrams = store(
        _filter_by_role(stats, UNIGRAM, BIGRAM)
        .groupBy("word")
        .agg(
            F.sum(F.when(F.col("role") == BIGRAM, 1).otherwise(F.col("first"))).alias(
                "count"
            )
        )
    )
    shard_stats = _select_shard_stats(stats, unigrams).select(
        *token_columns, *STAT_COLUMNS
    )
    packed_stats = store(
        map_batches(shard_stats, _partition_stats, parcels.SCHEMA, **map_kwargs)
    ).frame
    smoothing = broadcast_value(
        spark, _smoothing(stats, unigrams.frame, lexicon, order)
    )
    model = LanguageModel(
        order,
        shards=counts.unionByName(packed_stats),
        smoothing=smoothing,
        **map_kwargs,
    )

    frequent = _filter_by_role(stats, FREQUENT).withColumnRenamed("first", "raw")
    frequent = frequent.filter(
        F.col("raw") >= ngrams.compute_count_threshold(frequent, HEAD_GRAMS, 1)
    )
    queries = map_batches(
        frequent.select(*token_columns),
        _partition_frequent_ngrams,
        parcels.SCHEMA,
        **map_kwargs,
    )
    frequent_scores = store(model.joined(queries))
    keys, scores = columns_to_numpy(frequent_scores.frame.toArrow(), "owner", "score")
    for table in (stats, unigrams, frequent_scores):
        table.discard()
    return replace(
        model, head=broadcast_value(spark, (KeyIndex(keys), np.append(scores, 0)))
    )


def discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts for 1 to 4."""
    freq = counts_of_counts
    if not all(freq[count] for count in (1, 2, 3)):
        return FALLBACK_DISCOUNTS
    ratio = freq[1] / (freq[1] + 2 * freq[2])
    estimates = {n: n - (n + 1) * ratio * freq[n + 1] / freq[n] for n in (1, 2, 3)}
    return (
        tuple(estimates.values()) if min(estimates.values()) > 0 else FALLBACK_DISCOUNTS
    )


def _build_lexicon(texts: DataFrame) -> tuple[Lexicon, int]:
    """Build the lexicon and return it with the total token count."""
    partial_counts = map_batches(texts, _count_words, "word long, raw long")
    word_counts = store(partial_counts.groupBy("word").agg(F.sum("raw").alias("raw")))
    words = word_counts.frame.filter("word < 0")
    begin_count = F.when(F.col("word") > 0, F.col("raw"))
    num_tokens, num_docs = word_counts.frame.agg(
        *(F.zeroifnull(F.sum(c)) for c in ("raw", begin_count))
    ).first()
    common_words = words.filter(
        F.col("raw") >= ngrams.compute_count_threshold(words, COMMON_WORDS, 1)
    ).toArrow()
    word_counts.discard()
    hashes, raw_counts = columns_to_numpy(
        common_words.sort_by([("raw", "descending"), ("word", "ascending")]),
        "word",
        "raw",
    )
    pivot_counts = np.concatenate([[0, num_docs, 0], raw_counts])
    grid_widths = np.sqrt(pivot_counts / SHARD_GRAMS).astype(np.int64) + 1
    return Lexicon(KeyIndex(hashes), grid_widths), num_tokens


def _filter_by_role(stats: StoredTable, *roles: int) -> DataFrame:
    return stats.frame.filter(F.col("role").isin(*roles))


def _counts_of_counts(count: str) -> list[Column]:
    return [F.count_if(F.col(count) == n) for n in range(1, 5)]


def _select_shard_stats(stats: StoredTable, unigrams: StoredTable) -> DataFrame:
    """Select context and bigram stats for grid-partitioned pivots, plus bigrams ending in a rare word."""
    bigrams = _filter_by_role(stats, BIGRAM)
    count = F.col("first")
    aggs = (F.sum(count), *_counts_of_counts("first")[:2], F.count_if(count > 2))
    # Context rows identify the grid-partitioned pivots, whose bigrams are all present in the stats.
    grid_pivots = _filter_by_role(stats, CONTEXT).select("pivot").distinct()
    pivot_stats = bigrams.groupBy("pivot").agg(
        *(expr.alias(n) for expr, n in zip(aggs, STAT_COLUMNS))
    )
    rare_word_counts = unigrams.side.filter("word < 0").withColumnRenamed(
        "count", "second"
    )
    return union_all(
        [
            _filter_by_role(stats, CONTEXT, BIGRAM).filter("word >= 0"),
            lookup_join(
                bigrams.filter("word < 0").drop("second"), rare_word_counts, ["word"]
            ),
            lookup_join(pivot_stats, grid_pivots, ["pivot"], "left_semi"),
        ]
    ).fillna(ngrams.ANY)


def _smoothing(
    stats: StoredTable, unigrams: DataFrame, lexicon: Lexicon, order: int
) -> SmoothingParams:
    histograms = defaultdict(lambda: np.zeros(4, np.int64))
    bigram_histogram = _filter_by_role(stats, BIGRAM).agg(
        F.lit(2), *_counts_of_counts("first")
    )
    for n, *histogram in (
        _filter_by_role(stats, TALLY)
        .select("word", *STAT_COLUMNS)
        .union(bigram_histogram)
        .collect()
    ):
        histograms[n] += histogram
    aggs = (F.count("*"), F.zeroifnull(F.sum("count")), *_counts_of_counts("count"))
    vocab_size, total, *histograms[1] = unigrams.agg(*aggs).first()
    discounts_by_order = {
        n: discounts(dict(enumerate(histograms[n], 1))) for n in range(1, order + 1)
    }
    n1, n2 = histograms[1][:2]
    backoff = (
        np.dot(discounts_by_order[1], [n1, n2, vocab_size - n1 - n2]) / total
        if total
        else 1
    )

    tokens, counts = columns_to_numpy(
        unigrams.filter("word > 0").toArrow(), "word", "count"
    )
    common_counts = np.zeros_like(lexicon.lanes)
    common_counts[tokens] = counts
    return SmoothingParams(
        discounts_by_order, common_counts, total, backoff / (max(vocab_size, 1) + 1)
    )


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, 2 * BLOCK_BYTES):
        hashes = (
            ngrams.hash_words(chunk["text"])[0]
            for chunk in split_batches([block], SLICE_BYTES)
        )
        pivots = np.concatenate([*hashes, np.full(len(block), ngrams.BEGIN)])
        yield pa.record_batch(
            list(np.unique(pivots, return_counts=True)), ["word", "raw"]
        )


def _tokenize_block(block: pa.RecordBatch, order: int, lexicon: Lexicon) -> np.ndarray:
    chunks = split_batches([block], SLICE_BYTES)
    return np.concatenate([lexicon.tokens(chunk["text"], order) for chunk in chunks])


def _partition_model_counts(
    batches: Batches, order: int, post: ShardRouter, lexicon: Broadcast
) -> Batches:
    for block in split_batches(batches, BLOCK_BYTES):
        grams = ngrams.sliding_windows(
            _tokenize_block(block, order, lexicon.value), order
        )
        grams = grams.compress(grams[-1] != ngrams.BEGIN, axis=1)
        yield post.wrap(
            _MODEL, *lexicon.value.addressed(*ngrams.sum_by_ngram(grams, None))
        )


def _merge_model_counts(
    batches: Batches, post: ShardRouter, lexicon: Broadcast
) -> Batches:
    """Merge each shard's counts into a single packed row. Sorting them halves the stored size."""
    for grams, raw_counts in _load_shard_counts(batches):
        records = np.array(
            lexicon.value.addressed(*ngrams.sum_by_ngram(grams, raw_counts))
        )
        yield post.wrap(_MODEL, *records.take(np.lexsort(records[-2::-1]), axis=1))


def _load_shard_counts(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for shard in parcels.group_by_shard(batches):
        records = np.hstack([table for _, table in shard])
        grams, (raw_counts,) = ngrams.unpack_records(records, len(records) - 1)
        yield grams, raw_counts


def _compute_shard_stats(
    batches: Batches, names: list[str], lexicon: Broadcast
) -> Batches:
    for grams, raw_counts in _load_shard_counts(batches):
        for stats in count_shards.compute_partial_stats(
            grams, raw_counts, lexicon.value
        ):
            yield pa.record_batch(list(stats), names)


def _partition_stats(
    batches: Batches, post: ShardRouter, lexicon: Broadcast
) -> Batches:
    replicated = (
        count_shards.replicate_stats_to_cells(_batch_to_matrix(batch), lexicon.value)
        for batch in batches
    )
    return (
        post.wrap(_FACTS, *records) for records in parcels.rebatch_sorted(replicated)
    )


def _partition_frequent_ngrams(
    batches: Batches, post: ShardRouter, lexicon: Broadcast
) -> Batches:
    """Route each n-gram to its shard as a pseudo-document, using its hash as the document id."""
    for grams in parcels.rebatch_sorted(map(_batch_to_matrix, batches)):
        keys = ngrams.hash_ngrams(grams)
        yield post.wrap(
            _COUNTS, *lexicon.value.addressed(grams, keys, np.ones_like(keys))
        )


def _partition_document_counts(
    batches: Batches,
    turn: tuple,
    order: int,
    post: ShardRouter,
    lexicon: Broadcast,
    head: Broadcast,
) -> Batches:
    """For shard range ``turn``, sum frequent n-gram scores per document and emit counts for the rest."""
    frequent_index, scores = head.value

    def aggregate_chunk(
        grams: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shard_ids = post.shard_of(lexicon.value.cells(*grams[-3:]))
        in_range = np.flatnonzero(
            (shard_ids >= turn[0]) & (shard_ids < turn[1]) & (grams[-1] != ngrams.BEGIN)
        )
        records = np.array([values.take(in_range) for values in (*grams, doc_ids)])
        keys = ngrams.hash_ngrams(records[:-1])
        score_indices = frequent_index.find(keys)
        sums = _sum_by_key(
            np.array(
                [records[-1], scores.take(score_indices), np.ones_like(score_indices)]
            )
        )
        misses = np.flatnonzero(score_indices < 0)
        unique_indices, counts = ngrams.sum_by_key(
            ngrams.extended(keys, records[-1]).take(misses), None
        )
        return sums, np.vstack([records.take(misses[unique_indices], axis=1), counts])

    for block in split_batches(batches, BLOCK_BYTES):
        tokens = _tokenize_block(block, order, lexicon.value)
        lengths = np.diff(np.flatnonzero(tokens == ngrams.END), prepend=-1)
        doc_ids = np.repeat(block["doc_id"].to_numpy(), lengths)[order - 1 :]
        grams = ngrams.sliding_windows(tokens, order)
        partials = (
            aggregate_chunk(grams[:, chunk], doc_ids[chunk])
            for chunk in ngrams.chunk_slices(len(doc_ids))
        )
        sums, counts = map(np.hstack, zip(*partials))
        yield post.wrap(_SUMS, *sums)
        yield post.wrap(
            _COUNTS, *lexicon.value.addressed(counts[:order], *counts[order:])
        )


def _join_shards(
    batches: Batches, order: int, post: ShardRouter, smoothing: Broadcast
) -> Batches:
    """Load each model shard, score the streamed counts against it and emit per-document sums."""
    scored = (
        _score_shard(shard, order, smoothing.value)
        for shard in parcels.group_by_shard(batches)
    )
    for records in parcels.rebatch_sorted(
        table for tables in scored for table in tables
    ):
        yield post.wrap(_SUMS, *_sum_by_key(records))


def _score_shard(
    shard: Iterator[tuple[int, np.ndarray]], order: int, smoothing: SmoothingParams
) -> Iterator[np.ndarray]:
    """Yield tables of document id, partial score and token count for one shard."""
    widths = {_FACTS: 1 + order + len(STAT_COLUMNS), _MODEL: order + 1}
    buffered = {kind: np.zeros((width, 0), np.int64) for kind, width in widths.items()}
    for kind, group in groupby(shard, itemgetter(0)):
        tables = (table for _, table in group)
        if kind in buffered:
            buffered[kind] = np.hstack(list(tables))
        elif kind == _COUNTS:
            grams, (raw_counts,) = ngrams.unpack_records(buffered.pop(_MODEL), order)
            model = count_shards.Shard(
                grams, raw_counts, buffered.pop(_FACTS)[1:], smoothing
            )
            for records in parcels.rebatch(tables, ngrams.NGRAMS_PER_SLICE):
                grams, (doc_ids, counts) = ngrams.unpack_records(records, order)
                unique_indices, scores = ngrams.sum_by_key(
                    doc_ids, counts * model.scores(grams)
                )
                yield np.array([doc_ids[unique_indices], scores, np.zeros_like(scores)])
        else:
            yield from tables


def _sum_document_scores(batches: Batches) -> Iterator[pa.RecordBatch]:
    for shard in parcels.group_by_shard(batches):
        sums = np.zeros((3, 0), np.int64)
        for records in parcels.rebatch_sorted(table for _, table in shard):
            combined = np.hstack([sums, _sum_by_key(records)])
            sums = _sum_by_key(combined.take(np.argsort(combined[0]), axis=1))
        yield pa.record_batch(list(sums), ["owner", "score", "tokens"])


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    """Sum records grouped by their first field. The input must be sorted by that field."""
    group_starts = run_bounds(records[0])[:-1]
    return np.vstack(
        [records[0, group_starts], np.add.reduceat(records[1:], group_starts, axis=1)]
    )


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(columns_to_numpy(batch, *batch.schema.names))
