"""Per-text count metrics, built as column expressions over a text and its words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossfoot.llm.expressions import indices, let

Measure = Callable[[Column, Column], Column]

WHITESPACE_CHARS = r"\x20\x09-\x0D"
_REPEAT_WORDS = 3
# An n-gram's hash and position are packed into one long; texts have fewer than 2**30 words.
_POSITION_BITS = 30


def split_into_words(text: Column) -> Column:
    """Split a text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def match_count(pattern: str) -> Measure:
    """Return a measure that counts the matches of a regex pattern."""
    return lambda text, words: F.regexp_count(text, F.lit(pattern))


def character_count(char_class: str) -> Measure:
    """Return a measure that counts the characters matching a regex character class."""
    return lambda text, words: F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )


def _count_duplicate_lines(text: Column, words: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _count_repeated_words(text: Column, words: Column) -> Column:
    """Count the words covered by word trigrams that occur more than once.

    Sorting the trigram hashes yields a small set of candidates, which are then compared by their
    words to rule out hash collisions.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_REPEAT_WORDS)]

    def resolve_ngram(entry: Column) -> Column:
        pos = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("at")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda pos, index: pos - F.get(starts, index - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_REPEAT_WORDS))
        )

    hashed_ngrams = F.transform(
        indices(F.size(words) - _REPEAT_WORDS + 1),
        lambda pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), _POSITION_BITS).bitwiseOR(
            pos.cast("long")
        ),
    )
    candidates = _filter_duplicate_keys(
        hashed_ngrams, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, resolve_ngram), lambda entry: entry.words
    )
    return let(F.sort_array(duplicates["at"]), count_covered_words)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose key occurs more than once. Entries must sort by that key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: (key(entry) == key(F.get(sorted_entries, index - 1)))
            | (key(entry) == key(F.get(sorted_entries, index + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)


MEASURES: dict[str, Measure] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": character_count("#*$%&|<>"),
    "n_capitals": character_count(r"\p{Lu}"),
    "n_letterless_words": lambda text, words: F.size(
        F.filter(
            words, lambda word: ~F.ascii(word).between(97, 122) & ~word.rlike(r"\p{L}")
        )
    ),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_bullet_lines": lambda text, words: F.size(
        F.filter(_non_blank_lines(text), lambda line: line.rlike(r"\A[ \t]*[-*•] "))
    ),
    "n_ellipsis_lines": lambda text, words: F.size(
        F.filter(
            F.split(text, "\n"), lambda line: line.endswith("...") | line.endswith("…")
        )
    ),
    "n_placeholders": match_count("(?i)lorem ipsum"),
    "n_repeat_words": _count_repeated_words,
}
