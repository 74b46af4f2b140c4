"""Per-row array and string column expressions that scale to very long texts.

A *span* is a struct with a zero-based ``start`` (inclusive) and ``end`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_to_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def encode_utf8(col_name: str) -> Column:
    """Encode a string column as UTF-8, keeping its name. Null becomes empty bytes."""
    return coalesce_to_empty(col_name).cast("binary").alias(col_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array()
    )


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of a numeric array using ``combine``, starting from 0."""
    zero = F.lit(0).cast("long")

    def scan_array(array: Column, initial: Column) -> Column:
        return F.aggregate(
            array,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
            lambda acc: F.slice(acc, 1, F.size(acc) - 1),
        )

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, zero, combine)
        )
        return F.flatten(F.zip_with(chunks, scan_array(chunk_totals, zero), scan_array))

    return let(_split_into_chunks(values), scan_chunks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which must be sorted by ``start``.

    Any extra fields are taken from the first span in each merged group.
    """

    def merge_sorted(sorted_spans: Column) -> Column:
        prior_max_ends = exclusive_scan(
            sorted_spans["end"], lambda left, right: F.greatest(left, right)
        )
        pairs = F.zip_with(
            sorted_spans,
            prior_max_ends,
            lambda span, max_end: F.struct(span.alias("span"), max_end.alias("reach")),
        )
        group_starts = F.filter(
            pairs, lambda pair, i: (i == 0) | (pair.span.start > pair.reach)
        )
        return let(
            group_starts,
            lambda starts: F.transform(
                starts,
                lambda pair, i: pair.span.withField(
                    "end",
                    F.coalesce(
                        F.get(starts, i + 1).reach, F.array_max(sorted_spans["end"])
                    ),
                ),
            ),
        )

    return let(spans, merge_sorted)


def substrings(text: Column, spans: Column) -> Column:
    """Extract sorted, non-overlapping spans from a string or binary column."""

    def slice_text(source: Column, start: Column, end: Column) -> Column:
        return F.substring(source, (start + 1).cast("int"), (end - start).cast("int"))

    def extract_chunk(full_text: Column, chunk: Column) -> Column:
        offset = chunk[0].start
        return let(
            slice_text(full_text, offset, F.element_at(chunk, -1).end),
            lambda chunk_text: F.transform(
                chunk,
                lambda span: slice_text(
                    chunk_text, span.start - offset, span.end - offset
                ),
            ),
        )

    return let(
        text,
        lambda full_text: F.flatten(
            F.transform(
                _split_into_chunks(spans), lambda chunk: extract_chunk(full_text, chunk)
            )
        ),
    )


def substrings_outside_spans(text: Column, spans: Column) -> Column:
    """Extract the substrings before, between and after sorted, non-overlapping spans."""

    def find_gaps(excluded_spans: Column) -> Column:
        return F.zip_with(
            F.array_prepend(excluded_spans["end"], F.lit(0).cast("long")),
            F.array_append(excluded_spans["start"], F.length(text).cast("long")),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        spans,
        lambda excluded_spans: F.when(
            F.size(excluded_spans) > 0, substrings(text, find_gaps(excluded_spans))
        ).otherwise(F.array(text)),
    )


def _split_into_chunks(values: Column) -> Column:
    """Split an array of n elements into about sqrt(n) chunks of about sqrt(n) elements each.

    Appending to an array and seeking in a string both take linear time. Chunking keeps loops over
    these operations well below quadratic time.
    """

    def split_array(array: Column) -> Column:
        chunk_size = F.sqrt(F.size(array)).cast("int") + 1
        n_chunks = F.ceil(F.size(array) / chunk_size)
        return F.transform(
            indices(n_chunks), lambda i: F.slice(array, i * chunk_size + 1, chunk_size)
        )

    return let(values, split_array)
