"""Byte-pair encoding (BPE) and decoding for texts of any length.

Long texts are split in half recursively, ignoring word boundaries, and the leaves are distributed across
the cluster and encoded in parallel. Their token ids are then merged pairwise up the same tree. Tokens near
a split boundary can be wrong, so a window around it is re-encoded, doubling in size until it shares a run
of tokens with both sides. A byte-pair encoding is the only sequence in which all adjacent token pairs are
compatible, so overlapping sequences can be spliced and the result matches encoding the whole text at once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
)

from skyledger.llm.corpus import read_documents, row_key, text_or_empty
from skyledger.llm.tokenizer import ID_TYPE, Tokenizer
from skyledger.llm.workers import apply_row_udf

LEAF_CHARS = 32_768

_INITIAL_RADIUS = 128
# Exceeds the context a pre-tokenizer needs to resynchronise, such as a contraction or a special token.
_MIN_MATCHING_TOKENS = 32


class EncodedSegment(NamedTuple):
    """A text segment and the exact token ids produced by encoding it in isolation."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame, tokenizer: Tokenizer, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and the binary ``ids``.

    Only texts longer than ``leaf_chars`` are shuffled. Null or empty text produces no tokens. Duplicate
    rows and rows that share an id each produce an output row. Extra columns are ignored.
    """
    return _encode(
        docs,
        tokenizer,
        leaf_chars,
        lambda ids: (len(ids), ids.tobytes()),
        "n_tokens bigint, ids binary",
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the binary ``ids`` into a ``decoded`` text column. Null ids decode to null."""

    def decode_ids(ids: bytes | None) -> str | None:
        return None if ids is None else tokenizer.decode(np.frombuffer(ids, ID_TYPE))

    return encoded_df.withColumn("decoded", apply_row_udf(decode_ids, "string", "ids"))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Run the equivalent of :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""

    def build_round_trip_result(ids: np.ndarray) -> tuple:
        return len(ids), ids.tobytes(), tokenizer.decode(ids)

    return _encode(
        docs,
        tokenizer,
        leaf_chars,
        build_round_trip_result,
        "n_tokens bigint, ids binary, decoded string",
    )


def _encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    leaf_chars: int,
    build_result: Callable[[np.ndarray], tuple],
    schema: str,
) -> DataFrame:
    if leaf_chars < 1:
        raise ValueError("A leaf must hold at least one character")
    texts_df = docs.select("doc_id", text_or_empty())
    is_long = F.length("text") > leaf_chars

    def merge_leaves(leaves: list[dict]) -> tuple:
        segments = [
            EncodedSegment(leaf["text"], np.frombuffer(leaf["ids"], ID_TYPE))
            for leaf in leaves
        ]
        return build_result(merge_encodings(segments, tokenizer).ids)

    short_docs_df = texts_df.filter(~is_long).select(
        "doc_id",
        apply_row_udf(
            lambda text: build_result(tokenizer.encode(text)), schema, "text"
        ).alias("result"),
    )
    # Deduplicate only within each input partition, so that no single task has to explode all copies of a row.
    key = row_key().withField("partition", spark_partition_id()).alias("row_key")
    long_docs_df = (
        texts_df.filter(is_long)
        .select(
            key,
            apply_row_udf(
                lambda text: split_into_leaves(text, leaf_chars),
                "array<string>",
                "text",
            ).alias("leaves"),
        )
        .select("row_key", posexplode("leaves").alias("leaf", "text"))
        # This shuffle distributes each text's leaves across tasks.
        .groupBy("row_key", "leaf", "text")
        .count()
        .withColumn(
            "ids",
            apply_row_udf(
                lambda text: tokenizer.encode(text).tobytes(), "binary", "text"
            ),
        )
        .groupBy("row_key", "count")
        .agg(sort_array(collect_list(struct("leaf", "text", "ids"))).alias("leaves"))
        .select(
            "row_key.doc_id",
            "count",
            apply_row_udf(merge_leaves, schema, "leaves").alias("result"),
        )
        .select("doc_id", "result", explode(sequence(lit(1), "count")))
    )
    return short_docs_df.union(long_docs_df.select("doc_id", "result")).select(
        "doc_id", "result.*"
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split text into leaves. Combining marks stay with their base character, as normalisation may compose them."""
    if len(text) <= leaf_chars:
        return [text]
    split_points = (
        pos
        for pos in range(len(text) // 2, len(text))
        if unicodedata.category(text[pos])[0] != "M"
    )
    middle = next(split_points, None)
    return (
        [text]
        if middle is None
        else split_into_leaves(text[:middle], leaf_chars)
        + split_into_leaves(text[middle:], leaf_chars)
    )


def merge_encodings(
    leaves: list[EncodedSegment], tokenizer: Tokenizer
) -> EncodedSegment:
    """Merge consecutive encoded segments into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encodings(leaves[:middle], tokenizer)
    right = merge_encodings(leaves[middle:], tokenizer)
    radius = _INITIAL_RADIUS
    while (ids := _splice(left, right, radius, tokenizer)) is None:
        radius *= 2
    return EncodedSegment(left.text + right.text, ids)


def _splice(
    left: EncodedSegment, right: EncodedSegment, radius: int, tokenizer: Tokenizer
) -> np.ndarray | None:
    """Return the merged token ids, or None if ``radius`` characters on each side are too few to align them."""
    left_context = left.text[-radius:]
    right_context = right.text[:radius]
    window_ids = tokenizer.encode(left_context + right_context)
    # A segment that fits entirely inside the window is replaced in full.
    left_alignment = (0, len(left.ids))
    right_alignment = (0, len(right.ids))
    if len(left_context) < len(left.text):
        left_alignment = _align_with_window(
            left.ids, tokenizer.encode(left_context), window_ids
        )
    if len(right_context) < len(right.text):
        right_alignment = _align_with_window(
            right.ids[::-1], tokenizer.encode(right_context)[::-1], window_ids[::-1]
        )
    if left_alignment is None or right_alignment is None:
        return None
    (n_shared_left, n_stale_left), (n_shared_right, n_stale_right) = (
        left_alignment,
        right_alignment,
    )
    boundary_ids = window_ids[n_shared_left : len(window_ids) - n_shared_right]
    return np.concatenate(
        [
            left.ids[: len(left.ids) - n_stale_left],
            boundary_ids,
            right.ids[n_stale_right:],
        ]
    )


def _align_with_window(
    segment_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Count the leading window tokens the segment already covers and the trailing segment tokens to discard.

    ``overlap_ids`` encodes the text common to the segment and the window. It starts with the window and ends with
    the segment, which aligns the two without character offsets. Returns None unless all three share a run of at
    least ``_MIN_MATCHING_TOKENS`` tokens.
    """
    n_shared = _common_prefix_length(overlap_ids, window_ids)
    n_stale = len(overlap_ids) - n_shared
    return (
        (n_shared, n_stale)
        if _common_prefix_length(overlap_ids[::-1], segment_ids[::-1]) - n_stale
        >= _MIN_MATCHING_TOKENS
        else None
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def query_bpe_round_trip(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = Tokenizer.load(spark, "word_bpe_49k.json", tokenizer_dir)
    return round_trip(read_documents(spark, root), tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
