"""Test the Kneser-Ney model against a reference, and the classifier on held-out labels."""

import math
import random
import statistics
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import pytest

from crossfoot.llm import kneser_ney, ngrams, parcels, queries
from crossfoot.llm.kneser_ney import discounts, train_model
from crossfoot.llm.perplexity import fit_classifier, trusted_documents
from crossfoot.llm.scratch import store
from crossfoot.sources.tables import ParquetTables
from tests.llm import plain
from tests.support import rows, read_table_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


class ReferenceModel:
    def __init__(self, texts, order):
        self.known = {word for text in texts for word in text.split()}
        self.order, self.context = order, cache(self.total_and_backoff)
        self.raw = Counter()
        predecessors = defaultdict(set)
        for ngram in (ngram for text in texts for ngram in self.grams(text.split())):
            for start in range(order):
                self.raw[ngram[start:]] += 1
                predecessors[ngram[start + 1 :]].add(ngram[start])
        self.counts = {
            ngram: (
                raw_count
                if len(ngram) == order or ngram[0] == "<s>"
                else len(predecessors[ngram])
            )
            for ngram, raw_count in self.raw.items()
        }
        self.following = defaultdict(list)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in self.counts.items():
            self.following[ngram[:-1]].append(ngram)
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = {
            size: discounts(counts) for size, counts in counts_of_counts.items()
        }

    def grams(self, tokens):
        return plain.windows(["<s>"] * (self.order - 1) + tokens + ["</s>"], self.order)

    def discounted(self, ngram):
        if not self.raw[ngram]:
            return 0
        return (
            self.counts[ngram]
            - self.discounts[len(ngram)][min(self.counts[ngram], 3) - 1]
        )

    def total_and_backoff(self, context):
        context_ngrams = self.following[context]
        total = sum(self.counts[ngram] for ngram in context_ngrams) or 1
        return total, 1 - sum(map(self.discounted, context_ngrams)) / total

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        total, backoff = self.context(ngram[:-1])
        return self.discounted(ngram) / total + backoff * self.probability(ngram[1:])

    def log_perplexity(self, text):
        text_ngrams = self.grams(text.split())
        return -sum(math.log(self.probability(ngram)) for ngram in text_ngrams) / len(
            text_ngrams
        )


def zipf_texts(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def classifier(spark, data_dir):
    """Return a classifier fitted on the labels with an even doc_id."""
    tables = ParquetTables(spark, data_dir)
    labels_df = tables["labels"].filter("doc_id % 2 = 0")
    return fit_classifier(trusted_documents(tables["documents"], labels_df))


def test_discounts_follow_chen_and_goodman():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts({1: 5, 2: 0, 3: 0, 4: 0}) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize(("order", "head_grams"), [(3, None), (3, 5), (4, 0)])
def test_perplexities_match_reference(corpus, monkeypatch, order, head_grams):
    if head_grams is not None:
        # Simulate a large corpus: mostly rare words, grid-sharded pivots and multi-hop shuffles.
        monkeypatch.setattr(kneser_ney, "HEAD_GRAMS", head_grams)
        monkeypatch.setattr(kneser_ney, "COMMON_WORDS", 20)
        monkeypatch.setattr(kneser_ney, "SHARD_GRAMS", 200)
        monkeypatch.setattr(parcels, "MAX_FAN_OUT", 2)
    train_texts = zipf_texts(10, 300)
    texts = [*zipf_texts(11, 40), *train_texts[:5], "", "w1 w1 w1 w1", "never seen"]
    reference = ReferenceModel(train_texts, order)
    model = train_model(corpus(train_texts), order)
    actual = sorted(rows(model.log_perplexity(corpus(texts), waves=2)))

    for context in (("<s>",) * 3, ("w2", "w1", "w1"), ("w1", "</s>", "w2")):
        outcomes = (
            (*context, word)[-order:] for word in (*reference.known, "<unk>", "</s>")
        )
        assert sum(map(reference.probability, outcomes)) == pytest.approx(1)
    assert actual == [
        (
            doc_id,
            len(text.split()),
            pytest.approx(reference.log_perplexity(text), abs=1e-4),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_multi_slice_text_score_matches_reference(corpus):
    train_texts = zipf_texts(10, 100)
    texts = ["w1 w2", " ".join(zipf_texts(12, 4_000)), "", "w2 w1"]
    reference = ReferenceModel(train_texts, order=3)
    actual = rows(
        train_model(corpus(train_texts)).log_perplexity(corpus(texts), waves=2)
    )

    assert len(texts[1].split()) > 2 * ngrams.NGRAMS_PER_SLICE
    assert actual == [
        (
            doc_id,
            len(text.split()),
            pytest.approx(reference.log_perplexity(text), abs=1e-4),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_default_model_retains_singleton_ngrams(corpus):
    train_texts = ["a b c d", "c a d b"]
    reference = ReferenceModel(train_texts, order=3)
    scores_df = train_model(corpus(train_texts)).log_perplexity(corpus(train_texts[:1]))

    assert rows(scores_df) == [
        (0, 4, pytest.approx(reference.log_perplexity(train_texts[0]), abs=1e-4))
    ]


def test_large_vocabulary_retains_rare_words(corpus):
    frequent_text = " ".join(f"w{i}" for i in range(50_000))
    model = train_model(corpus([frequent_text] * 3 + ["ein seltener Satz"] * 2))
    # The last text is synthetic gibberish.
    scores_df = model.log_perplexity(
        corpus(["ein seltener Satz", "Satz seltener ein", "qq zz xx"])
    )
    fluent, shuffled, gibberish = (score for _, _, score in sorted(rows(scores_df)))

    assert fluent < min(shuffled, gibberish) - 1


def test_classifier_separates_high_and_low_quality_on_held_out_labels(
    spark, data_dir, classifier
):
    tables = ParquetTables(spark, data_dir)
    predictions_df = classifier.judge(tables["documents"]).join(
        tables["labels"], "doc_id"
    )
    confusion = Counter(
        rows(predictions_df.filter("doc_id % 2 = 1"), "quality", "kept")
    )

    assert confusion[1, True] > 0.97 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] > 0.75 * (confusion[0, True] + confusion[0, False])


def test_sample_predictions_match_reference_scores_and_thresholds(spark, data_dir):
    documents = read_table_rows(data_dir, "documents")
    labels = read_table_rows(data_dir, "labels")
    trusted_ids = {
        row["doc_id"] for row in labels if row["quality"] == 1 and row["toxic"] != 1
    }
    folds = {row["text"]: zlib.crc32(row["text"].encode()) % 2 for row in documents}
    trusted_rows = [row for row in documents if row["doc_id"] in trusted_ids]
    train_splits = (
        [row["text"] for row in trusted_rows if folds[row["text"]] != fold]
        for fold in (0, 1)
    )
    models = [ReferenceModel(texts, 3) for texts in train_splits]
    scores = {text: models[fold].log_perplexity(text) for text, fold in folds.items()}
    thresholds = {}
    for lang in {row["lang"] for row in trusted_rows}:
        lang_scores = sorted(
            {scores[row["text"]] for row in trusted_rows if row["lang"] == lang}
        )
        percentiles = {
            n: math.ceil(lang_scores[(n * len(lang_scores) - 1) // 100] * 1000) / 1000
            for n in (80, 90, 99)
        }
        thresholds[lang] = percentiles[99] + max(
            0, math.log2(100 / (len(lang_scores) + 1))
        ) * (percentiles[90] - percentiles[80])
    actual = {
        row.doc_id: row
        for row in queries.document_perplexity(spark, data_dir).collect()
    }

    assert len(actual) == len(documents)
    for row in documents:
        log_values = (scores[row["text"]], thresholds[row["lang"]])
        assert actual[row["doc_id"]][3:5] == pytest.approx(
            tuple(map(math.exp, log_values)), rel=1e-4
        )
        assert actual[row["doc_id"]].kept == (log_values[0] <= log_values[1])
    english_rows = [row for row in actual.values() if row.lang == "en" and row.kept]
    trusted_median, untrusted_median = (
        statistics.median(
            row.perplexity
            for row in english_rows
            if (row.doc_id in trusted_ids) == is_trusted
        )
        for is_trusted in (True, False)
    )
    assert trusted_median == pytest.approx(untrusted_median, rel=0.1)


def test_perplexity_threshold_is_inclusive(frame, classifier):
    documents_df = frame(
        DOCUMENT_SCHEMA, (1, "the of and", "at"), (2, "the of and", "below")
    )
    perplexity = classifier.judge(documents_df, waves=1).first().perplexity
    thresholds = [("at", perplexity), ("below", math.nextafter(perplexity, 0))]
    strict_classifier = replace(
        classifier,
        limits=store(frame("lang string, perplexity_limit double", *thresholds)),
    )

    assert rows(strict_classifier.judge(documents_df, waves=1), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]


def test_low_resource_languages_get_separate_thresholds(frame):
    # Synthetic languages: one is predictable, and two share no words with any other text.
    input_rows = [(i, f"a b c d e f g h w{i}", "aa") for i in range(60)]
    input_rows += [
        (60, "i j k l", "bb"),
        (61, "m n o p", "bb"),
        (62, "q r s t u v", "cc"),
    ]
    input_rows += [(63, " ", "cc"), (64, None, "dd")]
    thresholds = dict(
        rows(fit_classifier(frame(DOCUMENT_SCHEMA, *input_rows)).limits.frame)
    )

    assert min(thresholds["bb"], thresholds["cc"]) > 2 * thresholds["aa"]
    assert thresholds.keys() == {"aa", "bb", "cc", None}


def test_classifies_edge_case_rows(frame, classifier):
    gibberish, fluent = "qq### zz&&& " * 100_000, "the of and to the in"
    input_rows = [
        (1, None, "en"),
        (2, " ", "en"),
        (3, gibberish, "en"),
        (4, gibberish, None),
        (5, gibberish, "xx"),
    ]
    input_rows += [
        (6, fluent, "en"),
        (6, fluent, "en"),
        (7, fluent, None),
        (None, fluent, "en"),
    ]
    documents_df = frame(DOCUMENT_SCHEMA, *input_rows).selectExpr(
        "*", "0 AS kept", "0 AS log_perplexity"
    )
    predictions_df = classifier.judge(documents_df, waves=1)

    assert rows(
        predictions_df,
        "doc_id",
        "n_words",
        "perplexity > 0",
        "perplexity_limit > 0",
        "kept",
    ) == [
        (1, 0, None, True, False),
        (2, 0, None, True, False),
        (3, 200_000, True, True, False),
        (4, 200_000, True, True, False),
        (5, 200_000, True, None, True),
        (6, 6, True, True, True),
        (7, 6, True, True, True),
    ]


def test_handles_empty_input_and_empty_training_set(frame, classifier):
    untrained_classifier = fit_classifier(frame(DOCUMENT_SCHEMA))

    assert rows(classifier.judge(frame(DOCUMENT_SCHEMA), waves=1)) == []
    assert rows(
        untrained_classifier.judge(frame(DOCUMENT_SCHEMA, (1, "a b", "en")), waves=1),
        "kept",
    ) == [(True,)]
