"""Test MinHash near-duplicate detection against a brute-force pairwise reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crossfoot.llm import minhash, queries
from crossfoot.llm.batches import mix
from crossfoot.llm.components import find_connected_components
from crossfoot.llm.minhash import near_duplicate_groups
from crossfoot.llm.shingles import SimilarityConfig, signatures
from tests.llm import plain
from tests.support import sort_rows, rows


def mutate_words(rng, words, num_changes):
    positions = set(rng.sample(range(len(words)), num_changes))
    return [
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def test_sample_groups_match_pairwise_reference(spark, data_dir, sample_texts):
    expected = plain.near_duplicates(sample_texts, 4)

    assert rows(queries.near_duplicates(spark, data_dir)) == sort_rows(expected)


def test_finds_all_near_duplicates_in_skewed_buckets(
    corpus, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(minhash, "TILE_DOCUMENTS", 8)
    rng = random.Random(1)
    template = plain.prose(rng, 120)
    chain_words = plain.prose(rng, 120)
    # These share buckets with the template but miss the threshold. Each gets a near-duplicate.
    variants = [mutate_words(rng, template, 3) for _ in range(40)]
    texts = [*variants, *(mutate_words(rng, words, 1) for words in variants)]
    texts += [mutate_words(rng, template, rng.randrange(3)) for _ in range(60)]
    for _ in range(25):
        chain_words = mutate_words(rng, chain_words, 2)
        texts.append(chain_words)
    documents = dict(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts))
    )
    expected = plain.near_duplicates(documents, 5)

    assert 20 < sum(kept for *_, kept in expected) < 60
    assert rows(near_duplicate_groups(corpus(documents))) == sort_rows(expected)


def test_hash_collisions_do_not_cause_false_matches(corpus):
    # These two words were constructed to have the same 64-bit hash.
    word_a, word_b = "0{!0!", "y!{d|td*"
    result_df = near_duplicate_groups(
        corpus([word_a, word_b, f"{word_a} {word_b}"]),
        SimilarityConfig(shingle_words=1),
    )

    assert rows(result_df) == [(0, 1, 0, True), (1, 1, 1, True), (2, 2, 2, True)]


def test_large_cluster_below_threshold_avoids_all_pairs_comparison(corpus, monkeypatch):
    # Any two texts share 34 of 46 shingles (Jaccard similarity 0.74). 1% have a near-duplicate.
    template = " ".join(f"t{i}" for i in range(38))
    texts = [template + "".join(f" {n}.{i}" for i in range(6)) for n in range(20_000)]
    texts += [f"{text} more" for text in texts[::100]]
    original_tiles, pair_counts = minhash._tiles, []

    def spy_tiles(groups):
        pairs = F.expr("count_if(is_left) * count_if(is_right) AS pairs")
        pair_counts.append(
            original_tiles(groups)
            .groupBy("tile")
            .agg(pairs)
            .agg(F.sum("pairs"))
            .first()[0]
        )
        return original_tiles(groups)

    monkeypatch.setattr(minhash, "_tiles", spy_tiles)
    duplicates_df = near_duplicate_groups(corpus(texts)).filter("NOT kept")

    assert rows(duplicates_df, "doc_id", "component_id") == [
        (20_000 + n, 100 * n) for n in range(200)
    ]
    assert sum(pair_counts) < 50 * len(texts)


def test_index_deduplicates_shingles_and_prefixes_use_rarest_shared_shingles():
    template = " ".join(f"t{i}" for i in range(18))
    texts = [f"{template} own{n} pair{n // 2}".encode() for n in range(100)]
    batch = pa.record_batch({"doc_id": range(100), "text": texts})
    (index,) = minhash._list_shingles([batch], SimilarityConfig(shingle_words=1))
    index_with_counts = index.append_column("count", index["holders"].value_lengths())
    postings = dict(zip(index["shingle"].to_pylist(), index["holders"].to_pylist()))
    prefixes = pa.concat_batches(
        list(minhash._select_prefix_shingles([index_with_counts], 80))
    ).to_pylist()

    assert len(index) == 18 + 100 + 50
    # Of 20 shingles, five form the prefix and three are `early`. The rarest is unique, so omitted.
    assert [
        (row["doc_id"], len(postings[row["shingle"]]), row["early"]) for row in prefixes
    ] == [
        (n, *shingle)
        for n in range(100)
        for shingle in [(2, True), (100, True), (100, False), (100, False)]
    ]


def test_groups_edge_case_rows(frame):
    words = [f"w{n}" for n in range(30)]
    long_text = " ".join(map(str, range(200_000)))
    documents_df = frame(
        "doc_id long, text string, kept string, signature int",
        *(
            (doc_id, text, "clashes", 1)
            for doc_id, text in enumerate([None, "", " \n", None])
        ),
        (10, "Two  WORDS", None, None),
        (11, "two\twords", None, None),
        (12, "two words É", None, None),
        (13, "two words é", None, None),
        (20, " ".join(words[:14]), None, None),
        (21, " ".join(words[:12]), None, None),
        (22, " ".join(words[15:29]), None, None),
        (23, " ".join(words[15:26]), None, None),
        (30, long_text, None, None),
        (31, long_text + " more", None, None),
        (31, long_text + " more", None, None),
        (None, "two words", None, None),
    )

    assert sorted(rows(near_duplicate_groups(documents_df))) == [
        *((doc_id, 0, doc_id, True) for doc_id in range(4)),
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 1, 12, True),
        (13, 1, 13, True),
        (20, 10, 20, True),
        (21, 8, 20, False),
        (22, 10, 22, True),
        (23, 7, 23, True),
        (30, 199_996, 30, True),
        (31, 199_997, 30, False),
    ]


def test_empty_input_returns_no_groups(corpus):
    assert rows(near_duplicate_groups(corpus([]))) == []


def test_signature_agreement_approximates_jaccard_similarity():
    shingles = mix(np.r_[0:900, 100:1000])
    signature_a, signature_b = signatures(shingles, np.array([0, 900]), 4_000)

    assert np.mean(signature_a == signature_b) == pytest.approx(0.8, abs=0.02)


def test_band_count_is_derived_from_false_negative_rate():
    config = SimilarityConfig()

    assert (1 - 0.8**5) ** config.bands <= 1e-7 < (1 - 0.8**5) ** (config.bands - 1)
    assert 0.6 < config.least_agreement / config.hashes < 0.7
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_finds_connected_components_of_chains_hubs_and_cycles(frame, no_broadcasts):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    edges += [(rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(70)]
    roots = plain.connected_components({node for edge in edges for node in edge}, edges)
    result_df = find_connected_components(
        frame("a long, b long", *edges, *edges[:5], (None, 3))
    ).frame

    assert rows(result_df, "node", "root") == sort_rows(
        p for p in roots.items() if p[0] != p[1]
    )
