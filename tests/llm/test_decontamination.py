"""Test benchmark decontamination against a brute-force n-gram lookup."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot.llm import queries
from crossfoot.llm.automaton import SuffixAutomaton
from crossfoot.llm.decontamination import (
    ContaminationThresholds,
    decontaminate_documents,
)
from tests.llm import plain
from tests.support import final_plan, sort_rows, rows, read_table_rows

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")
WORD_IDS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


@settings(deadline=None)
@given(
    st.lists(st.tuples(WORD_IDS, st.integers(1, 6)), max_size=6),
    st.lists(st.integers(0, 3)),
)
def test_automaton_finds_all_matching_ngrams(items, text):
    automaton = SuffixAutomaton(
        [words for words, _ in items], [width for _, width in items]
    )
    matches = [
        (end, n)
        for end, match in automaton.windows_in(text)
        for n in automaton.items[match]
    ]

    assert sorted(matches) == sorted(
        (start + width, item_index)
        for item_index, (words, width) in enumerate(items)
        for start, ngram in enumerate(plain.windows(text, width))
        if ngram in plain.windows(words, width)
    )


def test_sample_document_leaks_match_reference(spark, data_dir, sample_texts):
    items = [
        (row["item_id"], row["text"]) for row in read_table_rows(data_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            word_count,
            hit_count,
            len(ids),
            plain.sha256(",".join(ids)),
            hit_count > 0,
        )
        for doc_id, word_count, hit_count, ids in plain.find_leaks(sample_texts, items)
    ]
    result_df = queries.benchmark_leaks(spark, data_dir)

    assert any(contaminated for *_, contaminated in expected)
    assert rows(result_df) == sort_rows(expected)
    assert "Exchange" not in final_plan(result_df)


def test_sharded_benchmark_matches_reference(corpus, frame):
    rng = random.Random(3)
    items = [(n % 25, " ".join(plain.prose(rng, 3 + n % 12, 4))) for n in range(30)]
    texts = {n: "-".join(plain.prose(rng, n, 5)).upper() for n in range(60)}
    thresholds = ContaminationThresholds(words=6, item_percent=80)
    result_df = decontaminate_documents(
        corpus(texts), frame(ITEM_SCHEMA, *items), thresholds, automaton_bytes=300
    )

    assert rows(result_df, *RESULT_COLUMNS) == sort_rows(
        plain.find_leaks(texts, items, 6, 80)
    )


def test_removes_leaked_spans_and_rejects_mostly_contaminated_documents(corpus, frame):
    item = "one two three four five six seven eight nine ten eleven"
    leaked_text = "One, TWO three four\nfive six seven eight-nine ten"
    texts = [
        f"Été {'x ' * 9}({leaked_text}) end",
        f"{leaked_text} more",
        item[:44],
        f"{'y ' * 10}{leaked_text}",
    ]
    result_df = decontaminate_documents(corpus(texts), frame(ITEM_SCHEMA, (7, item)))

    assert rows(result_df, "doc_id", "n_hit", "clean_text", "kept") == [
        (0, 10, f"Été {'x ' * 9}() end", True),
        (1, 10, " more", False),
        (2, 0, item[:44], True),
        (3, 10, "y " * 10, True),
    ]


def test_handles_edge_case_documents_and_benchmark_items(frame):
    items = [
        (1, None),
        (2, " ?"),
        (None, "nameless"),
        (9, "Né"),
        (10, "né"),
        (10, "né"),
    ]
    texts = [(1, None), (2, ""), (3, "NÉ né"), (3, "NÉ né"), (None, "nameless")]
    texts.append((4, "né x " * 30_000))
    documents_df = frame(
        "doc_id long, text string, row int, kept int", *((*t, 5, 6) for t in texts)
    )
    result_df = decontaminate_documents(documents_df, frame(ITEM_SCHEMA, *items))

    assert rows(result_df, *RESULT_COLUMNS, "row", "kept", "length(clean_text)") == [
        (None, 1, 1, [], 5, False, 0),
        (1, 0, 0, [], 5, True, None),
        (2, 0, 0, [], 5, True, 0),
        (3, 2, 1, ["10", "9"], 5, True, 3),
        (3, 2, 1, ["10", "9"], 5, True, 3),
        (4, 60_000, 30_000, ["10", "9"], 5, True, 90_000),
    ]


def test_empty_tables_have_no_leaks(corpus, frame):
    assert (
        rows(decontaminate_documents(corpus([]), frame(ITEM_SCHEMA, (1, "word")))) == []
    )
    assert rows(
        decontaminate_documents(corpus(["a b", ""]), frame(ITEM_SCHEMA)),
        *RESULT_COLUMNS,
    ) == [
        (0, 2, 0, []),
        (1, 0, 0, []),
    ]
