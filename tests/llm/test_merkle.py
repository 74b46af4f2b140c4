"""Test block-wise Merkle trees and proofs against an in-memory, level-by-level reference."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crossfoot.llm import queries
from crossfoot.llm.merkle import (
    ManifestLayout,
    build_manifest,
    find_key_count_mismatches,
    verify_rows,
)
from crossfoot.llm.scratch import store
from tests.support import sort_rows, plan_text, rows, read_table_rows

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes, arity):
    """Return the Merkle root of ``nodes`` and an inclusion proof for each node."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for position, proof in enumerate(proofs):
            group_index, offset = divmod(position // leaves_per_node, arity)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_manifest(documents, arity=2):
    groups = defaultdict(list)
    for row in sorted(
        documents, key=lambda row: (row[0] is not None, row[0], leaf_hash(row))
    ):
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [
        reference_tree([leaf_hash(row) for row in groups[name]], arity)
        for name in names
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    return sort_rows(
        (
            row[0],
            name,
            position,
            leaf_hash(row),
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for name, (subroot, proofs), subroot_proof in zip(names, trees, subroot_proofs)
        for position, row in enumerate(groups[name])
    )


def collect_entries(manifest_df):
    return sort_rows(
        (*row[:-1], [tuple(step) for step in row.proof])
        for row in manifest_df.collect()
    )


def test_sample_manifest_matches_reference(spark, data_dir):
    sample_rows = read_table_rows(data_dir, "documents")
    documents = [
        tuple(row[name] for name in ManifestLayout().fields) for row in sample_rows
    ]

    assert collect_entries(
        queries.dataset_manifest(spark, data_dir)
    ) == reference_manifest(documents)


@pytest.mark.parametrize(("arity", "block_levels"), [(2, 2), (3, 1), (4, 3)])
def test_manifest_matches_reference_across_tree_widths_and_block_sizes(
    frame, arity, block_levels
):
    widths = [1, 2, 3, 4, 5, 8, 9, 16, 17, 27, 28]
    documents = [
        (99 * width - n, "s", f"g{width}", n, "t")
        for width in widths
        for n in range(width)
    ]
    layout = ManifestLayout(arity=arity, block_levels=block_levels)
    manifest_df = build_manifest(frame(DOCUMENT_SCHEMA, *documents), layout)

    assert collect_entries(manifest_df) == reference_manifest(documents, arity)
    assert "Python" not in plan_text(manifest_df)


def test_each_edge_case_row_has_a_verifiable_leaf(frame, no_broadcasts):
    documents = [
        (None, None, None, None, None),
        (None, "s", None, 0, ""),
        *[(1, "s", "", 1, "é")] * 3,
        (1, "s", "", 1, "other"),
        (1, "s", "\U0001f600", -1, "-"),
        (2, "s", "￿", 5, "long " * 400_000),
    ]
    conflicting_columns = dict.fromkeys(
        ["key", "tree", "leaf", "digest", "place", "root"], F.lit(1)
    )
    documents_df = frame(DOCUMENT_SCHEMA, *documents).withColumns(conflicting_columns)
    manifest_df = store(build_manifest(documents_df)).frame

    assert collect_entries(manifest_df) == reference_manifest(documents)
    assert rows(
        verify_rows(documents_df, manifest_df), "leaf", "verified"
    ) == sort_rows((leaf_hash(row), True) for row in documents)


def test_modified_rows_fail_verification(frame):
    original_rows = [(key, "ab", "en", 2, "cd") for key in range(6)]
    modified_rows = [
        (0, "ab", "en", 2, "cd"),
        (1, "ab", "en", 3, "cd"),
        (2, "ab", "de", 2, "cd"),
        (3, "abe", "n", 2, "cd"),
        (4, "ab", "en", 2, None),
        (9, "ab", "en", 2, "cd"),
    ]
    manifest_df = store(build_manifest(frame(DOCUMENT_SCHEMA, *original_rows))).frame
    result_df = verify_rows(frame(DOCUMENT_SCHEMA, *modified_rows), manifest_df)

    assert rows(result_df, "key", "verified") == [
        (row[0], row[0] == 0) for row in modified_rows
    ]


def test_counts_missing_duplicate_and_unexpected_rows(frame):
    def create_documents(*keys):
        return frame(DOCUMENT_SCHEMA, *((key, "s", "en", 1, "t") for key in keys))

    manifest_df = store(build_manifest(create_documents(None, 1, 2, 3, 4, 4))).frame
    received_df = create_documents(1, 3, 3, 4, 9).withColumn("key", F.lit(0))

    assert rows(find_key_count_mismatches(received_df, manifest_df)) == [
        (None, 1, 0),
        (2, 1, 0),
        (3, 1, 2),
        (4, 2, 1),
        (9, 0, 1),
    ]
    assert (
        rows(
            find_key_count_mismatches(
                create_documents(4, 3, 2, 1, None, 4), manifest_df
            )
        )
        == []
    )
    assert find_key_count_mismatches(create_documents(), manifest_df).count() == 5


def test_single_leaf_is_root_and_empty_input_returns_no_rows(frame):
    row = (7, "s", "en", 1, "a")
    leaf = digest("1:7", "1:s", "2:en", "1:1", "1:a")

    assert collect_entries(build_manifest(frame(DOCUMENT_SCHEMA, row))) == [
        (7, "en", 0, leaf, leaf, leaf, [])
    ]
    assert not collect_entries(build_manifest(frame(DOCUMENT_SCHEMA)))
