"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from crossfoot.llm.batches import (
    WHITE_SPACE,
    Batches,
    TokenizedTexts,
    binary_array,
    split_batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    step_cache,
    build_translation_table,
)
from crossfoot.llm.expressions import encode_utf8

MAX_REMEMBERED_WORDS = 1_000_000
_BLOCK_BYTES = 4 << 20
_WORDS_PER_CALL = 4_096
_WORD_TABLE = build_translation_table(WHITE_SPACE, lower=False)
# Preprocessing used by lowercase end-of-word BPE tokenizers. With it, words tokenize independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Words that this preprocessing neither modifies nor splits.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
_IS_LOWER, _IS_UPPER, _IS_STOP = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (ascii_lowercase, ascii_uppercase, ".,;:!?")
)


@dataclass(frozen=True)
class TokenizationConfig:
    """Tokenization settings: a ``tokenizers`` file readable by every executor, the end-of-document
    token id, and the training sequence length in tokens."""

    tokenizer_file: str
    end_id: int
    sequence_length: int = 4_096

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or self.end_id < 0:
            raise ValueError(
                "sequence_length must be positive, and end_id not negative"
            )

    @classmethod
    def named(
        cls, name: str, end_id: int, directory: str | None = None
    ) -> TokenizationConfig:
        """Create a config for a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
        return cls(os.path.join(directory or os.environ["TOKENIZER_DIR"], name), end_id)

    @property
    def largest_id(self) -> int:
        """The largest possible token id."""
        return max(
            self.end_id,
            *_load_encoder(self.tokenizer_file).tokenizer.get_vocab().values(),
        )


def token_pieces(documents: DataFrame, tokenization: TokenizationConfig) -> DataFrame:
    """Tokenize documents and return one row per piece.

    The columns are ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, which
    holds little-endian unsigned 32-bit integers.

    Each document is encoded without adding special tokens, then the end-of-document id is appended.
    Only documents longer than a sequence are split, into full sequences plus a remainder.

    Null or empty text produces only the end-of-document id. Every row is treated as a document,
    even if its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        tokenizer_input(documents), cut_pieces, schema, tokenization=tokenization
    )


def tokenizer_input(documents: DataFrame) -> DataFrame:
    """Select the columns that ``cut_pieces`` reads."""
    return documents.select(F.col("doc_id").cast("long"), encode_utf8("text"))


def cut_pieces(
    batches: Batches, tokenization: TokenizationConfig
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split the documents of a single partition; see ``token_pieces``."""
    encoder = _load_encoder(tokenization.tokenizer_file)
    seq_len = tokenization.sequence_length
    for block in split_batches(batches, _BLOCK_BYTES):
        ids, offsets = encoder.encode(block["text"])
        ids = np.insert(ids, offsets[1:], tokenization.end_id)
        doc_lengths = np.diff(offsets) + 1
        counts = (doc_lengths + seq_len - 1) // seq_len
        doc_idx = np.repeat(np.arange(len(block)), counts)
        piece_idx = concat_ranges(0 * counts, counts)
        lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * seq_len, seq_len)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * seq_len,
                "length": lengths,
                "ids": binary_array(ids, lengths_to_offsets(lengths)),
            }
        )


class _TextEncoder:
    """Encoder that tokenizes whole texts and works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        encoded = [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            for text in _decode_utf8(texts)
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            np.array([len(ids) for ids in encoded])
        )


class _WordEncoder(_TextEncoder):
    """Encoder for end-of-word BPE that caches ids per word and tokenizes only cache misses.

    Produces the same ids as encoding whole texts, in about a tenth of the time.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self.merges_only = Tokenizer(tokenizer.model)
        self.merges_only.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self.words = pa.array([], pa.binary())
        self.ids = np.zeros(0, "<u4")
        self.bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _normalize_sentence_marks(TokenizedTexts.of(texts, _WORD_TABLE))
        dict_encoded = pc.dictionary_encode(words.spellings())
        cache_idx = self._entries(dict_encoded.dictionary)
        starts = self.bounds[cache_idx]
        counts = self.bounds[cache_idx + 1] - self.bounds[cache_idx]
        dict_idx = dict_encoded.indices.to_numpy()
        starts = starts[dict_idx]
        counts = counts[dict_idx]
        return (
            self.ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.bounds],
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any missing words.

        The most recently added words tend to be the rarest, so they are evicted first.
        """
        self.words = self.words[:MAX_REMEMBERED_WORDS]
        self.bounds = self.bounds[: len(self.words) + 1]
        self.ids = self.ids[: self.bounds[-1]]
        positions = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(positions >= 0)
        cache_idx[positions[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        new_words = np.array(_decode_utf8(distinct_words.take(misses)), object)
        is_plain = np.array(
            [_PLAIN_WORD.fullmatch(word) is not None for word in new_words], bool
        )
        words = [self.words]
        ids = [self.ids]
        counts = [np.diff(self.bounds)]
        for tokenizer, mask in (
            (self.merges_only, is_plain),
            (self.tokenizer, ~is_plain),
        ):
            cache_idx[misses[mask]] = sum(map(len, words)) + np.arange(mask.sum())
            words.append(distinct_words.take(misses[mask]))
            for chunk in np.array_split(
                new_words[mask], len(misses) // _WORDS_PER_CALL + 1
            ):
                encoding = tokenizer.encode(
                    list(chunk), is_pretokenized=True, add_special_tokens=False
                )
                ids.append(np.array(encoding.ids, "<u4"))
                counts.append(
                    np.bincount(np.array(encoding.word_ids, int), minlength=len(chunk))
                )
        self.words, self.ids = pa.concat_arrays(words), np.concatenate(ids)
        self.bounds = lengths_to_offsets(np.concatenate(counts))
        return cache_idx


def _normalize_sentence_marks(words: TokenizedTexts) -> TokenizedTexts:
    """Lowercase initial capitals and split off trailing punctuation, as the tokenizer would.

    A capital followed by a non-ASCII byte is left as is, since that may start a combining accent.
    """
    data = words.data.copy()
    starts = words.starts
    ends = words.ends
    capitals = starts[_IS_UPPER[data[starts]]]
    data[capitals[data[capitals + 1] < 128]] += ord("a") - ord("A")
    punctuated = np.flatnonzero(_IS_STOP[data[ends - 1]])
    punctuated = punctuated[_IS_LOWER[data[ends[punctuated] - 2]]]
    return replace(
        words,
        data=data,
        starts=np.insert(starts, punctuated + 1, ends[punctuated] - 1),
        ends=np.insert(ends, punctuated, ends[punctuated] - 1),
        bounds=words.bounds + np.searchsorted(punctuated, words.bounds),
    )


def _decode_utf8(values: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in values.to_numpy(zero_copy_only=False)
    ]


@step_cache
def _load_encoder(path: str) -> _TextEncoder:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    supports_word_cache = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
    return _WordEncoder(tokenizer) if supports_word_cache else _TextEncoder(tokenizer)
