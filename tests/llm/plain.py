"""Naive reference implementations of the corpus operators, used to compute expected results."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def prose(rng, word_count, vocab_size=5_000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(word_count)]


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicates(texts, shingle_size, threshold_percent=80):
    shingles = {}
    for doc_id, text in texts.items():
        words = WORD.findall(ascii_lower(text))
        shingles[doc_id] = (
            set(windows(words, min(shingle_size, len(words)))) if words else set()
        )

    def meets_jaccard_threshold(left, right):
        if not left or 100 * min(len(left), len(right)) < threshold_percent * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)

    edges = (
        pair
        for pair in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[pair[0]], shingles[pair[1]])
    )
    roots = connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def repeated_passages(texts, min_length):
    """Return each document's ID, byte count, removed spans and remaining bytes."""
    seen, result = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if data[offset : offset + min_length] in seen:
                removal_mask[offset : offset + min_length] = b"x" * min_length
            seen.add(data[offset : offset + min_length])
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(data),
                [m.span() for m in re.finditer(b"x+", removal_mask)],
                remaining,
            )
        )
    return result


def find_leaks(texts, items, ngram_size=10, item_percent=100):
    """Return each document's ID, word count, matched word count and leaked benchmark item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := LEAK_WORD.findall(ascii_lower(text)):
            for ngram in windows(
                words, min(ngram_size, -(-len(words) * item_percent // 100))
            ):
                items_by_ngram[ngram].add(item_id)
    result = []
    sizes = {len(ngram) for ngram in items_by_ngram}
    for doc_id, text in texts.items():
        words = LEAK_WORD.findall(ascii_lower(text))
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in items_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= items_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def certain_personal_data(text):
    """Return the type, start and end of each rule-based PII match."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        luhn_checksum = sum(sum(divmod(number, 10)) for number in weighted)
        return 12 <= len(extract_digits(value)) <= 19 and luhn_checksum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def text_metrics(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigram_counts = Counter(windows(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def best_fit_remaining_capacity(lengths, capacity):
    """Return each bin's remaining capacity after best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return sorted(remaining_capacities)
