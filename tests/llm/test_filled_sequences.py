"""Test that sequence packing preserves every chunk's token IDs."""

from crossfoot.llm.packing import fill_sequences
from tests.support import sort_rows, rows

CHUNK_SCHEMA = "doc_id long, length long, ids binary"


def test_chunks_round_trip_through_packed_sequences(frame):
    lengths = [(1, 8), (2, 5), (3, 3), (None, 4), (4, 2), (4, 2)]
    chunks = [
        (doc_id, size, bytes([doc_id or 0, 0, 0, 255]) * size)
        for doc_id, size in lengths
    ]
    chunks_df = frame(CHUNK_SCHEMA, *chunks).selectExpr(
        "*", "0 AS offset", "0 AS pieces"
    )
    sequences = fill_sequences(chunks_df, 8, ["doc_id"]).collect()

    assert [len(sequence.ids) for sequence in sequences] == [32] * 3
    assert sort_rows(chunks) == sort_rows(
        (doc_id, length, bytes(sequence.ids[4 * offset : 4 * (offset + length)]))
        for sequence in sequences
        for offset, length, doc_id in sequence.pieces
    )


def test_empty_input_returns_no_sequences(frame):
    assert rows(fill_sequences(frame(CHUNK_SCHEMA), 8, ["doc_id"])) == []
