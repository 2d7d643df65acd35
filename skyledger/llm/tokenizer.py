"""Serializable wrapper around a ``tokenizers`` vocabulary file for use in Spark tasks.

Token IDs are stored as binary values of little-endian unsigned 32-bit integers, the format that
training jobs memory-map. Read them with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

ID_TYPE = np.dtype("<u4")

# Pre-tokenizer pattern for vocabularies with end-of-word markers.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Splits only at boundaries shared by the end-of-word and byte-level patterns: between a non-whitespace character
# and a space or line feed, and between a lowercase letter and a full stop or comma.
_WORD_PATTERN = re.compile(
    r"\s*+[^\s.,]++(?:(?=[ \n])|(?<=[a-z])(?=[.,]))|\s*+\S++(?:[^\S \n]\s*+\S*+)*+|\s++"
)
# Matches UTF-8 encoded non-ASCII whitespace.
_MULTIBYTE_SPACE_PATTERN = re.compile(
    b"|".join(char.encode() for char in map(chr, range(0x80, 0x3001)) if char.isspace())
)
# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "\u0120"

_MEMO_BYTES = 100_000_000
_MEMO_ENTRY_BYTES = 150


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer built from ``tokenizer.json`` contents. It is serialized with each task, so executors need no file.

    Encoding adds no special tokens and applies no truncation or padding. Decoding preserves special tokens.
    """

    definition: str = field(repr=False)

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> Tokenizer:
        """Load a tokenizer file from any directory Spark can read, defaulting to the local ``TOKENIZER_DIR``."""
        if folder is None:
            with open(
                os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
            ) as file:
                return cls(file.read())
        return cls(spark.read.text(f"{folder}/{name}", wholetext=True).first().value)

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.definition,)

    @cached_property
    def _engine(self) -> _CachingEncoder:
        return _get_encoder(self.definition)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs."""
        encoder = self._engine
        return np.frombuffer(
            b"".join(map(encoder.ids.__getitem__, encoder.split(text))), ID_TYPE
        )

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Encode a batch of texts, returning each text's token IDs as a binary value.

        Much faster than encoding texts individually because each distinct word is looked up once.
        """
        encoder = self._engine
        if not encoder.by_word:
            return [encoder.ids[text] for text in texts]
        words = _split_words_batch(texts)
        dict_encoded = words.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            list(map(encoder.ids.__getitem__, distinct_words)), pa.large_binary()
        ).take(dict_encoded.indices)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)
        ).to_pylist()

    def spans(self, text: str) -> np.ndarray:
        """Return one row per token with its start and end offsets in code points. Tokens may share a character."""
        words = self._engine.split(text)
        packed_spans = list(map(self._engine.spans.__getitem__, words))
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        token_counts = np.fromiter(map(len, packed_spans), np.int64, len(words)) // (
            2 * ID_TYPE.itemsize
        )
        relative_spans = np.frombuffer(b"".join(packed_spans), ID_TYPE).reshape(-1, 2)
        return (
            relative_spans
            + np.repeat(word_lengths.cumsum() - word_lengths, token_counts)[:, None]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text."""
        return self._engine.library.decode(ids.tolist(), skip_special_tokens=False)


def _split_words_batch(texts: list[str]) -> pa.LargeListArray:
    """Split texts at the same kinds of boundaries as ``_WORD_PATTERN``, without allocating a Python string per word."""
    _, offsets_buffer, data_buffer = pa.array(texts, pa.large_string()).buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    utf8 = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    prev_byte, next_byte = utf8[:-1], utf8[1:]
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:-1] = (prev_byte > ord(" ")) & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= (
        (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
        & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    is_boundary[[match.end() for match in _MULTIBYTE_SPACE_PATTERN.finditer(utf8)]] = (
        False
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), words
    )


class _BoundedCache(dict):
    """Cache that stops adding entries once full. Frequent words appear early, so no eviction is needed."""

    def __init__(self, compute: Callable[[str], list[int]]) -> None:
        self._compute, self._room = compute, _MEMO_BYTES

    def __missing__(self, word: str) -> bytes:
        values = self._compute(word)
        packed = struct.pack(f"<{len(values)}I", *values)
        if self._room > 0 and len(word) < _MEMO_ENTRY_BYTES:
            self[word] = packed
            self._room -= _MEMO_ENTRY_BYTES + len(word) + len(packed)
        return packed


class _LetterTranslationTable(dict):
    """A ``str.translate`` table that maps letters to their byte-level representation and other characters to a space."""

    def __init__(self, pre_tokenizer: tokenizers.pre_tokenizers.ByteLevel) -> None:
        self._pre_tokenizer = pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        (encoded, _), *extra_splits = self._pre_tokenizer.pre_tokenize_str(
            "a" + chr(code_point)
        )
        self[code_point] = " " if extra_splits else encoded[1:]
        return self[code_point]


class _CachingEncoder:
    """Wrapper around ``tokenizers.Tokenizer`` that caches results per word when words can be encoded independently."""

    def __init__(self, definition: str) -> None:
        self.library = tokenizers.Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(definition)
        self.by_word = _can_encode_words_independently(config)
        self.split = _WORD_PATTERN.findall if self.by_word else lambda text: [text]
        if self.by_word and _preserves_letter_runs(config):
            self._model, self._letters = self.library.model, _LetterTranslationTable(
                self.library.pre_tokenizer
            )
            self.ids = _BoundedCache(self._byte_level_ids)
        else:
            self.ids = _BoundedCache(lambda word: self._encode(word).ids)
        self.spans = _BoundedCache(
            lambda word: [
                offset for span in self._encode(word).offsets for offset in span
            ]
        )

    def _encode(self, text: str) -> tokenizers.Encoding:
        return self.library.encode(text, add_special_tokens=False)

    def _byte_level_ids(self, word: str) -> list[int]:
        """Encode a word, passing letter-only words directly to the model at a third of the cost of a full encoding."""
        stripped_word = word.removeprefix(" ")
        translated = stripped_word.translate(self._letters)
        if " " in translated:
            return self._encode(word).ids
        return [
            token.id
            for token in self._model.tokenize(
                translated if stripped_word == word else _BYTE_LEVEL_SPACE + translated
            )
        ]


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _can_encode_words_independently(config: dict) -> bool:
    """Return whether the config guarantees that tokenization never depends on text across a ``_WORD_PATTERN`` boundary."""
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer")
    if (
        not pre_tokenizer
        or config.get("post_processor")
        or config["model"].get("dropout")
    ):
        return False
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    word_end_step = {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        (
            steps[0] == word_end_step
            or steps[0]["type"] == "ByteLevel"
            and steps[0].get("use_regex", True)
        )
        and all(
            step == word_end_step
            or step["type"] == "ByteLevel"
            and not step["add_prefix_space"]
            for step in steps
        )
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _preserves_letter_runs(config: dict) -> bool:
    """Return whether letter runs reach the model intact: no normalizer applies and no added token can match within them."""
    return (
        not config.get("normalizer")
        and config["pre_tokenizer"]["type"] == "ByteLevel"
        and all(
            re.search(r"[!-@\[-`{-~]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )
