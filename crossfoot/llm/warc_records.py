"""Read WARC files in parallel, regardless of file size or payload content.

A task that starts mid-file cannot reliably detect record boundaries, since a payload may itself
contain ``WARC/1.1`` or whole records. Files are therefore split into *fragments* at every such
line. Each is a candidate record whose header gives the offset of its successor. The real records
are those reachable from the start of the file, which pointer jumping finds in O(log n) iterations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossfoot.llm.scratch import StoredTable, store
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.ordering import forward_fill

BLANK_LINE = "\r\n\r\n"
_MAGIC = "WARC/1."
_RECORD_DELIMITER = "\n" + _MAGIC
_FILL_BYTES = 16 << 20


class BrokenArchiveError(ValueError):
    """Raised when a file's record chain does not span the whole file."""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the WARC files in a directory.

    Returns ``file``, ``record_type``, ``record_id``, ``target_uri``, the full ``header`` and the
    binary ``block``. Only records that contain the magic line need a shuffle to be reassembled.
    A ``.gz`` file is not splittable and is streamed by one task. An empty file yields no records.
    A truncated file, an incorrect length or a non-WARC file raises ``BrokenArchiveError``.
    """
    fragments = _read_fragments(spark, path)
    index = _verify_record_chain(fragments)
    # Identify fragments by content hash, since input splits may differ between scans.
    join_keys = ["file", "digest"]
    reassembly_keys = store(
        index.filter("NOT (is_record AND complete)").select(*join_keys).distinct()
    )
    records = fragments
    if reassembly_keys.rows:
        contents = reassembly_keys.joined_to(fragments, join_keys, "left_semi").select(
            *join_keys, "fragment"
        )
        parts = lookup_join(
            index, contents.dropDuplicates(join_keys), join_keys, "inner"
        )
        complete_records = reassembly_keys.joined_to(fragments, join_keys, "left_anti")
        records = complete_records.select("file", "fragment").unionByName(
            _reassemble_records(parts)
        )

    header = F.col("head")
    length = _content_length(F.col("head")).cast("int")
    block_start = F.octet_length(header) + len(BLANK_LINE) + 1
    return records.withColumn("head", _extract_header(F.col("fragment"))).select(
        "file",
        header_field(header, "WARC-Type").alias("record_type"),
        header_field(header, "WARC-Record-ID").alias("record_id"),
        header_field(header, "WARC-Target-URI").alias("target_uri"),
        F.regexp_replace(header, f"^({re.escape(_MAGIC)})?", _MAGIC).alias("header"),
        F.substring(F.col("fragment").cast("binary"), block_start, length).alias(
            "block"
        ),
    )


def record_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``file``, plus its ``offset`` and ``length`` in uncompressed bytes."""
    offset = F.greatest(F.col("position") - len(_MAGIC), F.lit(0))
    length = F.col("successor") - len(_MAGIC) - offset
    records = _verify_record_chain(_read_fragments(spark, path)).filter("is_record")
    return records.select("file", offset.alias("offset"), length.alias("length"))


def header_field(header: Column, name: str) -> Column:
    """Return the first value of a field in a WARC or HTTP header, or null."""
    value = F.regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep=_RECORD_DELIMITER).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "xxhash64(value) AS digest",
        "value AS fragment",
    )


def _extract_header(fragment: Column) -> Column:
    """Extract a fragment's header. Splitting may consume the trailing blank line's last byte."""
    return F.substring_index(fragment, BLANK_LINE[:-1], 1)


def _content_length(header: Column) -> Column:
    pattern = r"(?i)\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*(?:\r|\z)"
    return F.regexp_extract(header, pattern, 1).try_cast("long")


def _find_record_candidates(fragments: DataFrame) -> DataFrame:
    """Compute each fragment's byte ``position`` and, if it has a header, that of its ``successor``.

    A candidate is ``complete`` if its successor is the next fragment. Consecutive complete
    candidates in one input split form a ``run``, identified by the position of its last fragment.
    """
    header = F.col("head")
    stride = (
        F.octet_length(header)
        + _content_length(header)
        + 2 * len(BLANK_LINE)
        + len(_MAGIC)
    )
    is_header = header.rlike(rf"^({re.escape(_MAGIC)})?[01]\r\n")
    fragment_sizes = store(
        fragments.withColumn("head", _extract_header(F.col("fragment"))).select(
            *fragments.drop("fragment").columns,
            F.monotonically_increasing_id().alias("row"),
            (F.octet_length("fragment").cast("long") + len(_RECORD_DELIMITER)).alias(
                "size"
            ),
            F.when(is_header, stride).alias("stride"),
        )
    ).frame
    file_window = Window.partitionBy("file")
    total_bytes = F.sum("bytes")
    splits = (
        fragment_sizes.groupBy("file", "split")
        .agg(F.sum("size").alias("bytes"), F.max("row").alias("last_row"))
        .withColumn(
            "origin", total_bytes.over(file_window.orderBy("split")) - F.col("bytes")
        )
        .withColumn("file_size", total_bytes.over(file_window) - len(_RECORD_DELIMITER))
    )
    split_window = Window.partitionBy("file", "split")
    is_run_end = ~F.col("complete") | (F.col("row") == F.col("last_row"))
    return store(
        lookup_join(fragment_sizes, splits, ["file", "split"])
        .withColumn(
            "position",
            F.col("origin")
            + F.sum("size").over(split_window.orderBy("row"))
            - F.col("size"),
        )
        .withColumn("successor", F.col("position") + F.col("stride"))
        .withColumn(
            "is_last", F.col("successor").eqNullSafe(F.col("file_size") + len(_MAGIC))
        )
        .withColumn("complete", F.expr("if(is_last, stride < size, stride <=> size)"))
        .withColumn(
            "run",
            F.min(F.when(is_run_end, F.col("position"))).over(
                split_window.orderBy(F.desc("row"))
            ),
        )
        .select("file", "digest", "position", "successor", "is_last", "complete", "run")
    ).frame


def _verify_record_chain(fragments: DataFrame) -> DataFrame:
    """Validate the record chain and set ``is_record`` on candidates reachable from the start."""
    candidates = _find_record_candidates(fragments)
    targets = candidates.selectExpr("file", "position AS successor", "run AS next_run")
    run_ends = candidates.filter("position = run").select(
        "file", "run", "successor", "is_last"
    )
    starts = candidates.filter("position = 0").selectExpr(
        "file", "run", "position AS entry"
    )
    linked_runs = lookup_join(
        lookup_join(run_ends, targets, ["file", "successor"]), starts, ["file", "run"]
    )
    linked_runs = linked_runs.withColumn(
        "next_run", F.when(~F.col("is_last"), F.col("next_run"))
    )
    reachable_runs = _mark_reachable(linked_runs).frame.filter("reached")

    broken_link = reachable_runs.filter("next_run IS NULL AND NOT is_last").first()
    if broken_link:
        offset = max(0, broken_link.run - len(_MAGIC))
        raise BrokenArchiveError(
            f"The records of {broken_link.file} break off at byte {offset}"
        )
    successor_entries = reachable_runs.filter("NOT is_last").select(
        "file", "next_run", "successor"
    )
    entry_points = store(starts.union(successor_entries))
    return lookup_join(candidates, entry_points.side, ["file", "run"]).withColumn(
        "is_record", F.coalesce(F.col("position") >= F.col("entry"), F.lit(False))
    )


def _mark_reachable(runs: DataFrame) -> StoredTable:
    """Set ``reached`` on every run that is reachable from a run with an ``entry``.

    Uses pointer jumping: in each iteration, reached runs mark their targets and every pointer is
    replaced by its target's pointer. This doubles the marked length of each chain.
    """
    active_pointer_count = F.count_if(F.expr("reached AND pointer IS NOT NULL"))
    initial = runs.withColumns(
        {"reached": F.isnotnull("entry"), "pointer": F.col("next_run")}
    )
    state = store(initial, pointing=active_pointer_count)
    while state.figures["pointing"]:
        marked = state.frame.filter("reached").selectExpr(
            "file", "pointer AS run", "true AS marked"
        )
        next_hops = state.frame.selectExpr(
            "file", "run AS pointer", "pointer AS onward"
        )
        joined = lookup_join(
            lookup_join(state.frame, marked, ["file", "run"]),
            next_hops,
            ["file", "pointer"],
        )
        updated = joined.withColumns(
            {
                "reached": F.expr("reached OR marked IS NOT NULL"),
                "pointer": F.col("onward"),
            }
        )
        previous = state
        state = store(updated.drop("marked", "onward"), pointing=active_pointer_count)
        previous.discard()
    return state


def _reassemble_records(parts: DataFrame) -> DataFrame:
    """Concatenate each record's first fragment with the continuation fragments that follow it."""
    with_record_start = parts.withColumn(
        "owner", F.when(F.col("is_record"), F.col("position"))
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("position", "fragment")))[
        "fragment"
    ]
    return (
        forward_fill(with_record_start, ["file"], "position", ["owner"], _FILL_BYTES)
        .groupBy("file", "owner")
        .agg(F.array_join(sorted_fragments, _RECORD_DELIMITER).alias("fragment"))
        .drop("owner")
    )
