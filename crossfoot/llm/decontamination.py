"""Remove benchmark passages from training text by streaming it through a suffix automaton."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from crossfoot.frames import union_all, with_computed_once
from crossfoot.llm.automaton import SuffixAutomaton
from crossfoot.llm.batches import (
    TokenizedTexts,
    split_batches,
    limit_arrow_batch_size,
    trim_memory,
    build_translation_table,
)
from crossfoot.llm.expressions import (
    coalesce_to_empty,
    substrings_outside_spans,
    encode_utf8,
)
from crossfoot.llm.scratch import store
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.ordering import running_sum, with_position
from crossfoot.session import ship_package

# An automaton built from this much benchmark text uses about 200 MB per Python worker.
AUTOMATON_BYTES = 2 << 20
_BLOCK_BYTES = 4 << 20
_WORD_TRANSLATION_TABLE = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)
_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("start", "end", "first_word", "end_word")}
)
_MATCH_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for detecting benchmark leaks and rejecting contaminated documents.

    A word sequence is a leak if it also appears in a benchmark item and is at least ``words`` long
    or covers ``item_percent`` of that item. A document is rejected if leaks cover more than
    ``document_percent`` of its words.
    """

    words: int = 10
    item_percent: int = 100
    document_percent: int = 50

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.item_percent <= 100:
            raise ValueError("words must be positive, and item_percent from 1 to 100")


def decontaminate_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans``, ``clean_text`` and ``kept``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``n_hit``
    counts the words in leaks, and ``item_ids`` lists the leaked item ids as sorted strings.
    ``spans`` holds the leaks' UTF-8 byte and word offsets, and ``clean_text`` omits those spans.

    The automaton is broadcast, so it is capped at ``automaton_bytes`` of items plus one extra item.
    Larger benchmarks are split into chunks, with one pass over the documents per chunk. Chunking
    does not affect the result.

    Null and empty texts have no words and are left unchanged. Null and empty items match nothing.
    Leaks from an item with a null id are removed but not listed. Texts are never truncated. Each
    row is evaluated on its text alone, and items are deduplicated. Other columns are preserved
    unless they share a name with an output column. Empty input returns an empty result, and an
    empty benchmark produces no leaks.
    """
    *earlier_chunks, last_chunk = _parts(benchmark, automaton_bytes)
    docs_df = documents.select(
        F.struct("*").alias("row"), encode_utf8("text").alias("bytes")
    )
    prior_matches = F.lit(None).cast(from_arrow_type(pa.list_(_MATCH_TYPE)))
    if earlier_chunks:
        leaks = union_all(
            _find_leaks_by_text(docs_df, _match_items(chunk, limits, prior_matches))
            for chunk in earlier_chunks
        )
        leaks = store(
            leaks.groupBy("digest").agg(F.collect_list("match").alias("known"))
        )
        docs_df, prior_matches = lookup_join(
            docs_df, leaks.frame, {"digest": F.sha2("bytes", 256)}
        ), F.col("known")
    matched_df = with_computed_once(
        docs_df, "match", _match_items(last_chunk, limits, prior_matches)
    )

    spans = F.col("match.spans")
    n_words = F.col("match.n_words")
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    clean_text = F.array_join(
        substrings_outside_spans(F.col("bytes"), spans).cast("array<string>"), ""
    )
    output_cols = {
        "n_words": n_words,
        "n_hit": n_hit,
        "item_ids": F.col("match.item_ids"),
        "spans": spans,
        "clean_text": F.when(F.size(spans) > 0, clean_text).otherwise(
            F.col("row.text")
        ),
        "kept": 100 * n_hit <= limits.document_percent * n_words,
    }
    passthrough_cols = (
        F.col("row")[name].alias(name) for name in documents.drop(*output_cols).columns
    )
    return matched_df.withColumns(output_cols).select(*passthrough_cols, *output_cols)


def _parts(benchmark: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    """Split the distinct items into chunks of at most ``chunk_bytes`` plus one final item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8("text")
    ).distinct()
    item_bytes = F.length("text") + F.octet_length(coalesce_to_empty("item_id")) + 1
    stored_items = store(items.withColumn("size", item_bytes), total=F.sum("size"))
    if (stored_items.figures["total"] or 0) <= chunk_bytes:
        return [stored_items.frame]
    ordered_df = with_position(stored_items.frame, [], ["item_id", "text"])
    cumulative_df = running_sum(ordered_df, [], "position", {"so_far": "size"})
    chunked_df = store(
        cumulative_df.withColumn("part", F.expr(f"(so_far - size) div {chunk_bytes}"))
    ).frame
    chunk_ids = chunked_df.select("part").distinct().collect()
    return [chunked_df.where(F.col("part") == chunk_id) for (chunk_id,) in chunk_ids]


def _find_leaks_by_text(docs_df: DataFrame, match: Column) -> DataFrame:
    contaminated_df = with_computed_once(docs_df, "match", match).where(
        "size(match.spans) > 0"
    )
    return store(
        contaminated_df.select(F.sha2("bytes", 256).alias("digest"), "match").distinct()
    ).frame


def _match_items(
    items: DataFrame, limits: ContaminationThresholds, prior_matches: Column
) -> Column:
    """Match the ``bytes`` column against ``items`` and merge the result with ``prior_matches``."""
    spark = items.sparkSession
    ship_package(spark)
    limit_arrow_batch_size(spark)
    items_table = items.select("item_id", "text").toArrow()
    broadcast_matcher = spark.sparkContext.broadcast(_LeakMatcher(items_table, limits))

    @F.arrow_udf(from_arrow_type(_MATCH_TYPE))
    def match(texts: pa.Array, prior: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts, "known": prior})], _BLOCK_BYTES
        )
        matches = pa.concat_arrays(
            [broadcast_matcher.value.match(batch) for batch in batches]
        )
        trim_memory()
        return matches

    return match("bytes", prior_matches)


class _LeakMatcher:
    """Suffix automaton over benchmark items, with the vocabulary used to encode its input."""

    def __init__(self, items: pa.Table, limits: ContaminationThresholds) -> None:
        tokens = TokenizedTexts.of(
            items["text"].combine_chunks(), _WORD_TRANSLATION_TABLE
        )
        encoded = pc.dictionary_encode(tokens.spellings())
        token_ids = encoded.indices.to_numpy().astype(np.int64)
        window_sizes = np.minimum(
            limits.words, (tokens.counts * limits.item_percent + 99) // 100
        )
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = encoded.dictionary
        self.neighbours = pc.unique(pa.array((token_ids[:-1] << 32) | token_ids[1:]))
        self.shortest = window_sizes.min(initial=limits.words, where=window_sizes > 0)
        self.automaton = SuffixAutomaton(
            [token_ids[start:end].tolist() for start, end in pairwise(tokens.bounds)],
            window_sizes.tolist(),
        )

    def match(self, batch: pa.RecordBatch) -> pa.Array:
        """Return one match struct for each text in the batch."""
        tokens = TokenizedTexts.of(batch["text"], _WORD_TRANSLATION_TABLE)
        token_ids = pc.index_in(tokens.spellings(), self.vocabulary).fill_null(-1)
        token_ids = token_ids.to_numpy().astype(np.int64)
        leaks = defaultdict(list)
        windows = defaultdict(set)
        matched_ids = defaultdict(set)
        for text_index, start, end in self._stretches(token_ids, tokens.bounds):
            offset = start - int(tokens.bounds[text_index])
            for stop, window in self.automaton.windows_in(
                token_ids[start:end].tolist()
            ):
                leaks[text_index].append((offset + stop - window[1], offset + stop))
                windows[text_index].add(window)
        for text_index, matched_windows in windows.items():
            item_indices = set().union(
                *(self.automaton.items[window] for window in matched_windows)
            )
            matched_ids[text_index] = {
                self.item_ids[index] for index in item_indices
            } - {None}
        for text_index in np.flatnonzero(batch["known"].is_valid()).tolist():
            for prior_match in batch["known"][text_index].as_py():
                leaks[text_index] += [
                    (span["first_word"], span["end_word"])
                    for span in prior_match["spans"]
                ]
                matched_ids[text_index].update(prior_match["item_ids"])
        return pa.array(
            [
                (
                    n_words,
                    sorted(matched_ids.get(text_index, ())),
                    _to_byte_spans(tokens, text_index, leaks.get(text_index, ())),
                )
                for text_index, n_words in enumerate(tokens.counts.tolist())
            ],
            _MATCH_TYPE,
        )

    def _stretches(
        self, token_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return ``(text index, start, end)`` for each token range that could contain a match.

        A match cannot span a bigram that appears in no benchmark item.
        """
        continues_run = np.zeros(len(token_ids) + 1, bool)
        continues_run[1:-1] = pc.is_in(
            pa.array((token_ids[:-1] << 32) | token_ids[1:]), self.neighbours
        )
        continues_run[bounds] = False
        run_bounds = np.flatnonzero(~continues_run)
        candidates = np.flatnonzero(
            (np.diff(run_bounds) >= self.shortest) & (token_ids[run_bounds[:-1]] >= 0)
        )
        text_indices = np.searchsorted(bounds, run_bounds[candidates], side="right") - 1
        return zip(
            text_indices.tolist(),
            run_bounds[candidates].tolist(),
            run_bounds[candidates + 1].tolist(),
        )


def _to_byte_spans(
    tokens: TokenizedTexts, text_index: int, word_spans: list[tuple[int, int]]
) -> list[tuple[int, ...]]:
    """Merge a text's overlapping or adjacent word spans and add their byte offsets."""
    merged: list[list[int]] = []
    for start, end in sorted(word_spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    token_offset = tokens.bounds[text_index]
    byte_offset = tokens.origins[text_index]
    return [
        (
            tokens.starts[token_offset + start] - byte_offset,
            tokens.ends[token_offset + end - 1] - byte_offset,
            start,
            end,
        )
        for start, end in merged
    ]
