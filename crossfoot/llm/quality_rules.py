"""Filter low-quality documents with a short-circuiting cascade of heuristic rules.

Rule order affects evaluation cost but never whether a document is kept. The order is chosen by
profiling the rules on a sample and ranking them by rejections per unit of time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import column, with_computed_once
from crossfoot.llm.expressions import let, coalesce_to_empty
from crossfoot.llm.text_measures import MEASURES, split_into_words

SAMPLE_DOCUMENTS = 2_000


@dataclass(frozen=True)
class Document:
    """Input to a rule: the ``text``, its ``words``, and lookup of any of ``MEASURES`` by name."""

    text: Column
    words: Column
    measured: Mapping[str, Column]

    def __getitem__(self, name: str) -> Column:
        if name in self.measured:
            return self.measured[name]
        return MEASURES[name](self.text, self.words).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true for documents to reject."""

    name: str
    rejects: Callable[[Document], Column]


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for one rule: the sample documents it rejected and its total runtime."""

    rule: Rule
    rejected: frozenset[int]
    nanoseconds: int


def max_ratio_rule(name: str, numerator: str, percent: int, denominator: str) -> Rule:
    """Build a rule that rejects documents where the ratio of two measures exceeds ``percent``."""
    return Rule(name, lambda doc: 100 * doc[numerator] > percent * doc[denominator])


# Based on the published Gopher and C4 quality filters, excluding the language-specific ones.
RULES = (
    Rule("too_short", lambda doc: doc["n_words"] < 50),
    max_ratio_rule("repeated_phrases", "n_repeat_words", 50, "n_words"),
    max_ratio_rule("repeated_lines", "n_dup_lines", 50, "n_lines"),
    max_ratio_rule("symbols", "n_symbols", 10, "n_words"),
    max_ratio_rule("shouting", "n_capitals", 40, "word_chars"),
    max_ratio_rule("few_letters", "n_letterless_words", 20, "n_words"),
    max_ratio_rule("short_words", "n_words", 50, "word_chars"),
    max_ratio_rule("long_words", "word_chars", 1_500, "n_words"),
    max_ratio_rule("bullet_list", "n_bullet_lines", 90, "n_lines"),
    max_ratio_rule("teasers", "n_ellipsis_lines", 30, "n_lines"),
    Rule("placeholder", lambda doc: doc["n_placeholders"] > 0),
)


def apply_cascade(
    documents: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by`` (the first rule that rejects the document) and a ``kept`` flag.

    Each rule is evaluated only for documents that passed all earlier rules. The measures named in
    ``report`` are computed once for every document and added as columns.

    Null text is treated as empty, and long texts are not truncated. Each row is evaluated on its
    text alone, and a ratio exactly at its threshold passes. Input columns are preserved unless
    they share a name with an output column. Empty input produces empty output.
    """
    text = coalesce_to_empty("text")

    def evaluate_rules(words: Column, values: Column) -> Column:
        document = Document(
            text, words, {name: values[i] for i, name in enumerate(report)}
        )
        reasons = [F.when(rule.rejects(document), rule.name) for rule in rules]
        first_reason = F.coalesce(*reasons, F.lit(None).cast("string"))
        return F.struct(values.alias("values"), first_reason.alias("rejected_by"))

    evaluation = let(
        split_into_words(text),
        lambda words: let(
            _compute_measures(text, words, report),
            lambda values: evaluate_rules(words, values),
        ),
    )
    passthrough_df = documents.drop(*report, "rejected_by", "kept")
    return with_computed_once(passthrough_df, "kept", evaluation).select(
        *map(column, passthrough_df.columns),
        *(F.col("kept.values")[i].alias(name) for i, name in enumerate(report)),
        "kept.rejected_by",
        F.isnull("kept.rejected_by").alias("kept"),
    )


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_DOCUMENTS,
) -> list[Rule]:
    """Profile the rules on about ``sample_size`` documents and order them for ``apply_cascade``.

    The order depends on measured runtimes, so rules with similar scores may swap between runs.
    """
    fraction = min(1.0, sample_size / max(1, documents.count()))
    sample = documents.select(coalesce_to_empty("text").alias("text")).sample(
        fraction, seed=0
    )
    sample = with_computed_once(sample, "words", split_into_words(F.col("text")))
    text = F.col("text")
    words = F.col("words")
    values = F.col("values")
    sample = with_computed_once(
        sample, "values", _compute_measures(text, words, report)
    )
    document = Document(text, words, {name: values[i] for i, name in enumerate(report)})
    nano_time = F.expr("bigint(java_method('java.lang.System', 'nanoTime'))")
    timed_rules = (
        F.struct(nano_time, rule.rejects(document), nano_time) for rule in rules
    )
    rows = sample.select(*timed_rules).collect()
    return order_by_rejection_rate(
        [
            RuleProfile(
                rule,
                frozenset(
                    row_idx for row_idx, row in enumerate(rows) if row[rule_idx][1]
                ),
                sum(row[rule_idx][2] - row[rule_idx][0] for row in rows),
            )
            for rule_idx, rule in enumerate(rules)
        ]
    )


def order_by_rejection_rate(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Greedily order rules by how many remaining documents they reject per unit of time.

    Ties are broken by lower runtime, then by input order.
    """
    remaining, already_rejected, ordered = list(profiles), frozenset(), []
    while remaining:
        best = min(
            remaining,
            key=lambda profile: (
                -len(profile.rejected - already_rejected) / max(1, profile.nanoseconds),
                profile.nanoseconds,
            ),
        )
        remaining.remove(best)
        already_rejected |= best.rejected
        ordered.append(best.rule)
    return ordered


def _compute_measures(text: Column, words: Column, names: Sequence[str]) -> Column:
    return F.array(*(Document(text, words, {})[name] for name in names)).cast(
        "array<long>"
    )
