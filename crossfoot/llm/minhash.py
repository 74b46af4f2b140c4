"""MinHash near-duplicate detection: LSH, signature filtering, verification, connected components.

Buckets are never truncated or expanded into all of their pairs:

1. Documents with identical word sequences are deduplicated first.
2. Every member of a bucket is compared with the bucket's most central member, its *pivot*. This
   connects a near-duplicate cluster of any size in linear time.
3. Members left outside their pivot's component are compared with the rest of their bucket, in
   tiles of bounded size. A tile only returns edges that merge two components.
4. When there are many such members, e.g. templated documents just below the threshold, prefix
   filtering limits comparisons to pairs that share one of their rarest shingles. Every similar
   pair passes this filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.llm.batches import (
    Batches,
    columns_to_numpy,
    binary_rows,
    split_batches,
    flatten_binary,
    map_batches,
    concat_ranges,
    run_bounds,
    rebatch_by_key,
)
from crossfoot.llm.components import find_connected_components
from crossfoot.llm.expressions import encode_utf8
from crossfoot.llm.scratch import StoredTable, deduplicate_by_id, store
from crossfoot.llm.shingles import (
    SimilarityConfig,
    shingle_sets,
    signatures,
    exact_shingles,
    words_of,
)
from crossfoot.operators.joins import lookup_join

# Target number of documents per tile side. Every LONG_SHINGLES shingles count as one more document.
TILE_DOCUMENTS = 256
LONG_SHINGLES = 4_096
# Text per block, sized so that its shingles stay in the CPU cache while signatures are computed.
_BLOCK_BYTES = 256 << 10
# Approximate amount of text whose shingle sets are in memory at once, unless one tile is larger.
_COMPARED_BYTES = 4 << 20


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    forms a single shingle. ``component_id`` is the smallest id in the document's connected
    component of near-duplicates, and the document with that id is marked ``kept``. Every edge is
    verified on the full shingle sets, using the actual words rather than hashes.

    A null or empty text has no shingles and forms its own component. Long texts are not truncated.
    Rows with a null ``doc_id`` are dropped, and duplicate ids are deduplicated by keeping the
    maximum text. Other columns are ignored. Empty input produces empty output.
    """
    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), encode_utf8("text"))
    )
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    sketches = store(
        map_batches(texts, _compute_signatures, schema, similarity=similarity)
    ).frame
    exact_duplicates = store(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    resolved = lookup_join(sketches, exact_duplicates.side, ["digest"])
    resolved = resolved.withColumn("original", F.coalesce("original", "doc_id"))
    members, candidates = _bucket_members(
        resolved.filter("n_shingles > 0 AND doc_id = original"), similarity
    )
    comparator = _CandidateComparator(texts, sketches, candidates, similarity)
    pivot_components = find_connected_components(
        comparator.links(_group_by_pivot(members.frame))
    )
    unmatched = comparator.uncrowded(
        _group_unmatched_members(members.frame, pivot_components)
    )
    merged_components = find_connected_components(comparator.links(unmatched))
    for table in (members, candidates, comparator.texts, comparator.signatures):
        table.discard()

    labelled = _with_root(resolved, pivot_components, "original", "label")
    return _with_root(labelled, merged_components, "label", "component_id").select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc_id = component_id").alias("kept"),
    )


def _compute_signatures(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, _BLOCK_BYTES):
        shingles, bounds = shingle_sets(block["text"], similarity.shingle_words)
        nonempty = np.flatnonzero(np.diff(bounds))
        sizes, digests = np.diff(bounds), []
        for row, words in enumerate(map(words_of, block["text"].to_pylist())):
            digests.append(sha256(b" ".join(words)).digest())
            if sizes[row] <= len(words) - similarity.shingle_words:
                # Duplicate hashes may be collisions, so count the distinct shingles exactly.
                sizes[row] = len(exact_shingles(words, similarity.shingle_words))
        signature = np.zeros((len(block), similarity.hashes), "<u2")
        signature[nonempty] = signatures(shingles, bounds[nonempty], similarity.hashes)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "signature": binary_rows(signature),
            }
        )


def _bucket_members(
    sketches: DataFrame, similarity: SimilarityConfig
) -> tuple[StoredTable, StoredTable]:
    """Return the members of shared LSH buckets with their ``pivot``, and all candidate documents.

    Candidates include both members and pivots. A document's centrality is the total size of the
    shared buckets it belongs to.
    """
    band_bytes = 2 * similarity.band_rows
    bucket_keys = ", ".join(
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(similarity.bands)
    )
    bands = sketches.selectExpr(
        "doc_id", "n_shingles", f"posexplode(array({bucket_keys})) AS (band, bucket)"
    )
    bucket_sizes = bands.groupBy("bucket").count().filter("count > 1")
    shared_buckets = store(lookup_join(bands, bucket_sizes, ["bucket"], "inner"))
    candidates = store(
        shared_buckets.frame.groupBy("doc_id", "n_shingles").agg(
            F.sum("count").alias("centrality")
        )
    )
    members = shared_buckets.frame.select("doc_id", "band", "bucket")
    pivots = (
        lookup_join(members, candidates.side, ["doc_id"])
        .groupBy("bucket")
        .agg(
            F.min_by("doc_id", F.struct(-F.col("centrality"), "doc_id")).alias("pivot")
        )
    )
    members_with_pivot = store(
        lookup_join(members, pivots, ["bucket"]).filter("doc_id != pivot")
    )
    shared_buckets.discard()
    return members_with_pivot, candidates


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, in which it probes all members of its buckets."""
    pairs = members.select(
        "pivot", F.explode(F.array("pivot", "doc_id")).alias("doc_id")
    )
    exprs = ("doc_id", "doc_id AS label", "doc_id = pivot AS probes")
    return pairs.distinct().selectExpr(
        "pivot AS group", "0 AS band", "false AS across", *exprs
    )


def _group_unmatched_members(members: DataFrame, components: StoredTable) -> DataFrame:
    """Build comparison groups whose probes are the members outside their pivot's component.

    Unmatched members are compared with each other per bucket. Near-duplicates share most of their
    buckets, so a component's members are compared with its unmatched members in a single group
    instead of once per band.
    """
    labelled = _with_root(members, components, "doc_id", "label")
    labelled = _with_root(labelled, components, "pivot", "home")
    unmatched = store(labelled.filter("label != home")).frame
    affected = lookup_join(
        labelled, unmatched.select("bucket").distinct(), ["bucket"], "left_semi"
    )
    exprs = ("doc_id", "label", "label != home AS probes")
    within = unmatched.selectExpr("bucket AS group", "band", "false AS across", *exprs)
    across = affected.selectExpr(
        "xxhash64(home) AS group", "0 AS band", "true AS across", *exprs
    )
    return store(within.unionByName(across.distinct())).frame


def _with_root(
    df: DataFrame, components: StoredTable, node: str, name: str
) -> DataFrame:
    joined = lookup_join(df, components.side.select("node", "root"), {"node": node})
    return joined.withColumn(name, F.coalesce("root", node)).drop("root")


class _CandidateComparator:
    """Compares candidate documents, materializing their texts and signatures once for reuse."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        candidates: StoredTable,
        similarity: SimilarityConfig,
    ) -> None:
        def store_candidate_rows(df: DataFrame) -> StoredTable:
            return store(candidates.joined_to(df, ["doc_id"], "left_semi"))

        self.texts = store_candidate_rows(texts)
        self.signatures = store_candidate_rows(sketches.select("doc_id", "signature"))
        self.candidates = candidates
        self.similarity = similarity

    def uncrowded(self, groups: DataFrame) -> DataFrame:
        """Split groups with more probes than fit in a tile, using ``_group_by_prefix_shingle``."""
        probe_counts = groups.filter("probes").groupBy("group").count()
        oversized = store(
            probe_counts.filter(F.col("count") > TILE_DOCUMENTS).select("group")
        )
        if not oversized.rows:
            return groups
        members = lookup_join(groups, oversized.side, ["group"], "left_semi")
        regrouped = _group_by_prefix_shingle(self._prefixes(members))
        return lookup_join(groups, oversized.side, ["group"], "left_anti").unionByName(
            regrouped
        )

    def links(self, groups: DataFrame) -> DataFrame:
        """Return edges between labels, enough to connect the near-duplicates in each group.

        A member with ``probes`` set is compared with every member of its group that has a different
        label. If the group has ``across`` set, probes are only compared with non-probes.
        """
        tiles = _tiles(lookup_join(groups, self.candidates.side, ["doc_id"]))
        schema = "tile long, doc_id long, label long, partners array<long>"
        likely_matches = self._per_tile(
            tiles, self.signatures, _compare_signatures, schema
        )
        return self._per_tile(
            likely_matches, self.texts, _compare_sets, "one long, other long"
        )

    def _prefixes(self, members: DataFrame) -> DataFrame:
        """Apply ``_select_prefix_shingles``, using exact shingle counts across all members.

        Members are sorted by group, so a shingle they share takes just one row per block of
        documents. A large group spans multiple blocks and tasks.
        """
        doc_groups = store(
            members.groupBy("doc_id", "label").agg(F.min("group").alias("family"))
        )
        texts = doc_groups.joined_to(self.texts.frame, ["doc_id"], "inner")
        ordered = texts.orderBy("family", "doc_id")
        schema = "block long, shingle long, holders array<long>"
        postings = store(
            map_batches(ordered, _list_shingles, schema, similarity=self.similarity)
        )
        counts = postings.frame.groupBy("shingle").agg(
            F.sum(F.size("holders")).alias("count")
        )
        with_counts = lookup_join(postings.frame, counts, ["shingle"])
        by_block = with_counts.repartition("block").sortWithinPartitions("block")
        schema = "doc_id long, shingle long, early boolean"
        prefix_shingles = map_batches(
            by_block, _select_prefix_shingles, schema, percent=self.similarity.percent
        )
        prefixes = store(
            lookup_join(prefix_shingles, doc_groups.side.drop("family"), ["doc_id"])
        )
        postings.discard()
        return prefixes.frame

    def _per_tile(
        self,
        tiles: DataFrame,
        doc_data: StoredTable,
        func: Callable[..., Batches],
        schema: str,
    ) -> DataFrame:
        joined = lookup_join(tiles, doc_data.frame, ["doc_id"], "inner")
        by_tile = joined.repartition("tile").sortWithinPartitions("tile")
        return map_batches(by_tile, func, schema, similarity=self.similarity)


def _list_shingles(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield an inverted index per block, mapping each distinct shingle to its document ids."""
    for block in split_batches(batches, _BLOCK_BYTES):
        shingles, bounds = shingle_sets(block["text"], similarity.shingle_words)
        ids = block["doc_id"].to_numpy()
        order = np.argsort(shingles)
        shingles = shingles[order]
        postings = np.repeat(ids, np.diff(bounds))[order]
        runs = run_bounds(shingles)
        yield pa.record_batch(
            {
                "block": np.full(len(runs) - 1, ids[0]),
                "shingle": shingles[runs[:-1]].view(np.int64),
                "holders": pa.ListArray.from_arrays(
                    pa.array(runs, pa.int32()), postings
                ),
            }
        )


def _select_prefix_shingles(batches: Batches, percent: int) -> Iterator[pa.RecordBatch]:
    """Select each document's rarest shingles for the prefix filter of Xiao et al.

    Sort each set's shingles by ascending frequency. If two sets have similarity t, their first
    shared shingle is within the first 1 - t of the larger set, and within the first
    (1 - t) / (1 + t) of the smaller. Shingles in this shorter prefix are flagged ``early``.
    """
    for batch in rebatch_by_key(batches, "block"):
        ids, lengths = (
            batch["holders"].flatten().to_numpy(),
            batch["holders"].value_lengths(),
        )
        counts, shingles = (
            np.repeat(col, lengths)
            for col in columns_to_numpy(batch, "count", "shingle")
        )
        order = np.lexsort((shingles, counts, ids))
        sizes = np.diff(run_bounds(ids[order]))
        ranks = concat_ranges(np.zeros_like(sizes), sizes)
        slack = np.repeat(sizes, sizes) * (100 - percent)
        early = ranks <= slack // (100 + percent)
        ranked = pa.record_batch(
            {"doc_id": ids[order], "shingle": shingles[order], "early": early}
        )
        yield ranked.filter((ranks <= slack // 100) & (counts[order] > 1))


def _group_by_prefix_shingle(prefixes: DataFrame) -> DataFrame:
    """Build comparison groups covering all similar pairs from ``_select_prefix_shingles`` rows."""
    # The ``early`` members of a group's largest component need no comparison with each other.
    largest_components = (
        prefixes.filter("early")
        .groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
    )
    members = store(
        lookup_join(prefixes, largest_components, ["shingle"], "inner")
    ).frame

    def build_groups(df: DataFrame, probe_expr: str, across: bool) -> DataFrame:
        group_exprs = (
            f"xxhash64(shingle, {across}) AS group",
            "0 AS band",
            f"{across} AS across",
        )
        return df.selectExpr(*group_exprs, "doc_id", "label", f"{probe_expr} AS probes")

    return union_all(
        [
            build_groups(members, "early AND label != largest", across=False),
            build_groups(
                members.filter("early = (label = largest)"), "early", across=True
            ),
        ]
    )


def _tiles(groups: DataFrame) -> DataFrame:
    """Split groups into slices, probes first; pair each probe slice with itself and later ones."""
    probes = F.col("probes")
    weight = (1 + F.col("n_shingles") / LONG_SHINGLES) / TILE_DOCUMENTS
    slice_counts = (
        groups.groupBy("group")
        .agg(
            F.ceil(F.sum(F.when(probes, weight))).alias("probing"),
            F.ceil(F.sum(F.when(probes, 0).otherwise(weight))).alias("resting"),
            (F.min("label") != F.max("label")).alias("mixed"),
        )
        .filter("mixed AND probing > 0")
    )
    n_probe = F.col("probing")
    n_other = F.col("resting")
    doc_hash = F.xxhash64("doc_id")
    slice_id = F.when(probes, F.pmod(doc_hash, n_probe)).otherwise(
        n_probe + F.pmod(doc_hash, n_other)
    )
    start = F.when(probes & F.col("across"), n_probe).otherwise(0)
    paired_slices = F.sequence(
        start, F.when(probes, n_probe + n_other).otherwise(n_probe) - 1
    )
    return (
        lookup_join(groups, slice_counts, ["group"], "inner")
        .withColumn("own", slice_id)
        .withColumn("met", F.explode(paired_slices))
        .selectExpr(
            "xxhash64(`group`, least(own, met), greatest(own, met)) AS tile",
            "band",
            "doc_id",
            "label",
            "own <= met AS is_left",
            "own >= met AS is_right",
        )
    )


def _compare_signatures(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Filter each tile to members with a signature match; left members list their ``partners``."""
    min_equal = similarity.least_agreement
    band_shape = (-1, similarity.bands, similarity.band_rows)
    for batch in rebatch_by_key(batches, "tile"):
        tile, band, ids, labels, is_left, is_right = columns_to_numpy(
            batch, "tile", "band", "doc_id", "label", "is_left", "is_right"
        )
        raw, _ = flatten_binary(batch["signature"])
        minhashes = np.frombuffer(raw, "<u2", len(batch) * similarity.hashes).reshape(
            len(batch), -1
        )
        partners = [None] * len(batch)
        has_match = np.zeros(len(batch), bool)
        for start, end in pairwise(run_bounds(tile)):
            right = start + np.flatnonzero(is_right[start:end])
            for left in start + np.flatnonzero(is_left[start:end]):
                compare_labels = np.greater if is_right[left] else np.not_equal
                candidates = right[compare_labels(labels[right], labels[left])]
                equal = minhashes[candidates] == minhashes[left]
                likely_matches = np.flatnonzero(
                    equal.sum(axis=1, dtype=np.int32) >= min_equal
                )
                if len(likely_matches):
                    # Only emit a pair in the first band that it shares.
                    earlier_bands = equal[likely_matches].reshape(band_shape)[
                        :, : band[left]
                    ]
                    matches = candidates[
                        likely_matches[~earlier_bands.all(axis=2).any(axis=1)]
                    ]
                    partners[left] = ids[matches]
                    has_match[matches] = True
                    has_match[left] |= len(matches) > 0
        result = batch.select(["tile", "doc_id", "label"])
        result = result.append_column(
            "partners", pa.array(partners, pa.list_(pa.int64()))
        )
        yield result.filter(has_match)


def _compare_sets(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs on their full shingle sets, skipping pairs already connected."""
    for batch in rebatch_by_key(split_batches(batches, _COMPARED_BYTES), "tile"):
        ids, hashes = batch["doc_id"].to_pylist(), {}
        for block in split_batches([batch], _BLOCK_BYTES):
            shingles, bounds = shingle_sets(block["text"], similarity.shingle_words)
            hashes.update(
                zip(block["doc_id"].to_pylist(), np.split(shingles, bounds[1:-1]))
            )
        load_shingles = _make_shingle_loader(
            dict(zip(ids, batch["text"])), similarity.shingle_words
        )
        labels, parents = dict(zip(ids, batch["label"].to_pylist())), {}
        for left, partners in zip(ids, batch["partners"].to_pylist()):
            for right in partners or ():
                low, high = sorted(
                    _root(parents, labels[doc_id]) for doc_id in (left, right)
                )
                is_candidate = low != high and similarity.holds(
                    hashes[left], hashes[right]
                )
                if is_candidate and similarity.confirmed(
                    load_shingles(left), load_shingles(right)
                ):
                    parents[high] = low
        edges = np.array(list(parents.items()), np.int64).reshape(-1, 2)
        yield pa.record_batch({"one": edges[:, 0], "other": edges[:, 1]})


def _make_shingle_loader(
    texts: dict[int, pa.Scalar], width: int
) -> Callable[[int], set]:
    """Return an ``exact_shingles`` loader by id. The sets are large, so the LRU cache is small."""
    return lru_cache(4)(
        lambda doc_id: exact_shingles(words_of(texts[doc_id].as_py()), width)
    )


def _root(parents: dict[int, int], label: int) -> int:
    while label in parents:
        parents[label] = parents.get(parents[label], parents[label])
        label = parents[label]
    return label
