from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from unittest import mock

import numpy as np
import pytest

from skyledger.llm import bpe
from skyledger.llm.corpus import read_documents
from skyledger.llm.tokenizer import ID_TYPE, Tokenizer
from tests.llm.support import (
    BYTE_LEVEL,
    EDGE_CASE_ROWS,
    WORD_ENDS,
    bag,
    make_corpus,
    library_encoding,
    library_tokenizer,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)

# Patterns where merging segments changes tokens far from the boundary: periodic runs, dropped whitespace,
# and combining marks that Unicode normalisation reorders.
RUNS = [
    "a",
    "ab",
    "=",
    "'s",
    "'",
    " ",
    "\n",
    "1",
    "\u0323",
    "\u0302",
    "e",
    "\u1100\u1161\u11a8",
]
RUNS += ["漢字", "😀", "<|endoftext|>"]


def reference_token_bytes(name: str, text: str | None) -> bytes:
    return np.array(library_encoding(name, text).ids, ID_TYPE).tobytes()


def encode_by_tree_merge(tokenizer: Tokenizer, text: str, leaf_chars: int) -> bytes:
    leaves = [
        bpe.EncodedSegment(leaf, tokenizer.encode(leaf))
        for leaf in bpe.split_into_leaves(text, leaf_chars)
    ]
    return bpe.merge_encodings(leaves, tokenizer).ids.tobytes()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS])
def test_tree_merge_matches_full_text_encoding(spark, name):
    tokenizer = Tokenizer.load(spark, name)
    rng = random.Random(3)
    for trial in range(150):
        parts = [
            rng.choice(RUNS) * rng.choice([1, 2, 7, 150, 400]) for _ in range(6)
        ] + [generate_text(80, trial)]
        text = "".join(rng.sample(parts, len(parts)))
        assert encode_by_tree_merge(
            tokenizer, text, rng.choice([90, 300, 700])
        ) == reference_token_bytes(name, text), repr(text)
    assert encode_by_tree_merge(
        tokenizer, "it's a <|endoftext|>", 1
    ) == reference_token_bytes(name, "it's a <|endoftext|>")


def test_merge_reencodes_only_small_window_for_text_without_whitespace(byte_level):
    text = "".join(
        generate_text(3000, "unbroken").replace(".", "").replace(",", "").split()
    )
    leaves = [
        bpe.EncodedSegment(leaf, byte_level.encode(leaf))
        for leaf in bpe.split_into_leaves(text, 4000)
    ]
    tokenizer_spy = mock.Mock(wraps=byte_level)
    assert bpe.merge_encodings(
        leaves, tokenizer_spy
    ).ids.tobytes() == reference_token_bytes(BYTE_LEVEL, text)
    assert max(len(call.args[0]) for call in tokenizer_spy.encode.call_args_list) <= 512


def test_round_trip_preserves_edge_case_rows(spark, byte_level):
    encoded = bpe.encode(edge_case_corpus(spark), byte_level, leaf_chars=200)
    expected = Counter(
        (doc_id, reference_token_bytes(BYTE_LEVEL, text), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert bag(bpe.decode(encoded, byte_level), "doc_id", "ids", "decoded") == expected


def test_handles_null_token_ids_and_empty_input(spark, byte_level):
    assert bag(bpe.decode(make_corpus(spark, [(None,)], "ids binary"), byte_level)) == {
        (None, None): 1
    }
    assert bpe.round_trip(corpus_from_texts(spark, []), byte_level).collect() == []


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample_root):
    expected = Counter()
    for row in read_documents(spark, sample_root).collect():
        ids = library_encoding(WORD_ENDS, row.text).ids
        decoded = library_tokenizer(WORD_ENDS).decode(ids, skip_special_tokens=False)
        digests = (
            sha256(np.array(ids, ID_TYPE).tobytes()).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        expected[row.doc_id, len(ids), *digests] += 1
    assert bag(bpe.query_bpe_round_trip(spark, sample_root)) == expected


def test_invalid_utf8_bytes_become_replacement_characters(spark, byte_level):
    malformed_docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.round_trip(malformed_docs, byte_level).first().decoded
        == "a\N{REPLACEMENT CHARACTER}b"
    )
