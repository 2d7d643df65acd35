"""Tests that word-level caching produces the same output as the tokenizers library."""

from __future__ import annotations

import json
import os
import pickle
import random
import sys
from unittest import mock

import numpy as np
import pytest
import tokenizers

from skyledger.llm import tokenizer as tokenizer_module
from skyledger.llm.tokenizer import ID_TYPE, Tokenizer
from tests.llm.support import BYTE_LEVEL, EDGE_CASE_ROWS, WORD_ENDS, library_encoding

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r..,,'!_aeszZ19",
    *"\x1c\x85\xa0\u2000\u180e\u0301\u0958İΣ½漢😀",
    "'ll",
    "<|endoftext|>",
    "<|",
]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS])
def test_ids_and_spans_match_library(spark, name):
    tokenizer = Tokenizer.load(spark, name)
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(5000)
    ]
    for text in [text or "" for _, text in EDGE_CASE_ROWS] + fuzzed_texts:
        expected = library_encoding(name, text)
        assert tokenizer.encode(text).tolist() == expected.ids, repr(text)
        assert (
            list(map(tuple, tokenizer.spans(text).tolist())) == expected.offsets
        ), repr(text)


def test_context_dependent_tokenizer_encodes_full_text(byte_level):
    config = json.loads(byte_level.definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    config["truncation"] = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    ids = Tokenizer(json.dumps(config)).encode("one.\ntwo, three")
    assert ids.tolist() == library_encoding(BYTE_LEVEL, " one.\ntwo, three").ids


def encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [np.frombuffer(ids, ID_TYPE).tolist() for ids in tokenizer.encode_all(texts)]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS])
def test_batch_encoding_matches_library(spark, name):
    # Synthetic texts, deliberately garbled.
    tokenizer = Tokenizer.load(spark, name)
    rng = random.Random(2)
    fuzzed_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(20_000)
    ]
    whitespace_chars = filter(str.isspace, map(chr, range(sys.maxunicode)))
    whitespace_texts = [
        f"a{space * 2} \n{space} {space} à {space}\n\nb {space} "
        for space in whitespace_chars
    ]
    for texts in (
        [text or "" for _, text in EDGE_CASE_ROWS] + fuzzed_texts + whitespace_texts,
        [],
        [""],
        ["", "a", ""],
    ):
        assert encode_batch(tokenizer, texts) == [
            library_encoding(name, text).ids for text in texts
        ]


def test_word_is_encoded_once_per_block_even_when_cache_is_full(
    byte_level, monkeypatch
):
    monkeypatch.setattr(tokenizer_module, "_MEMO_BYTES", 0)
    mock_encode = mock.Mock(side_effect=lambda word: [len(word)])
    monkeypatch.setattr(
        byte_level._engine, "ids", tokenizer_module._BoundedCache(mock_encode)
    )
    assert encode_batch(byte_level, ["a bc bc, bc"] * 50) == [[1, 3, 3, 1, 3]] * 50
    assert mock_encode.call_count == 3


def test_uncached_alphabetic_words_skip_full_encoding(byte_level):
    encoder = tokenizer_module._CachingEncoder(byte_level.definition)
    with mock.patch.object(
        encoder, "_encode", side_effect=AssertionError("A full encoding was made")
    ):
        for word in ["Badefi", " gohuka", " ülñe", " ΟΔΟΣ", " 漢字"]:
            assert (
                np.frombuffer(encoder.ids[word], ID_TYPE).tolist()
                == library_encoding(BYTE_LEVEL, word).ids
            )


@pytest.mark.parametrize(
    "change",
    [
        lambda reference: reference.add_tokens(["defi"]),
        lambda reference: setattr(
            reference, "normalizer", tokenizers.normalizers.Lowercase()
        ),
        lambda reference: setattr(
            reference,
            "pre_tokenizer",
            tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=True),
        ),
    ],
    ids=["added word", "normalizer", "prefix space"],
)
def test_custom_tokenizer_applies_all_pipeline_steps(byte_level, change):
    reference = tokenizers.Tokenizer.from_str(byte_level.definition)
    text = "Badefigo Two.\nthree, badefi"
    change(reference)
    assert encode_batch(Tokenizer(reference.to_str()), [text]) == [
        reference.encode(text, add_special_tokens=False).ids
    ]


def test_full_cache_returns_correct_values(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_MEMO_BYTES", 1000)
    cache = tokenizer_module._BoundedCache(lambda word: [int(word)])
    assert [cache[str(number)] for number in range(100)] == [
        number.to_bytes(4, "little") for number in range(100)
    ]
    assert len(cache) < 10


def test_loads_via_spark_and_is_picklable_after_use(spark, byte_level):
    loaded = Tokenizer.load(spark, BYTE_LEVEL, f"file://{os.environ['TOKENIZER_DIR']}")
    ids = loaded.encode("a few words")
    assert loaded == byte_level
    assert pickle.loads(pickle.dumps(loaded)).decode(ids) == "a few words"
