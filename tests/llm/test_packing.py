from __future__ import annotations

import bisect
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyledger.llm import packing
from skyledger.llm.corpus import read_documents
from skyledger.llm.packing_plan import plan_sequences
from skyledger.llm.tokenizer import ID_TYPE
from tests.llm.support import (
    BYTE_LEVEL,
    EDGE_CASE_ROWS,
    bag,
    make_corpus,
    library_encoding,
    corpus_from_texts,
    edge_case_corpus,
)
from tests.support import settings


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def planned_sequences(histogram: dict[int, int], capacity: int) -> int:
    plan = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for lengths, num_sequences in plan:
        assert 0 < sum(lengths) <= capacity and num_sequences > 0
        for length in lengths:
            packed_counts[length] += num_sequences
    assert packed_counts == Counter(histogram)
    return sum(pattern.sequences for pattern in plan)


def expected_pieces(docs, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in docs:
        ids = np.array([*library_encoding(BYTE_LEVEL, text).ids, 2], ID_TYPE)
        starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
        for piece_index, chunk in enumerate(np.split(ids, starts[1:])):
            pieces[
                doc_id,
                piece_index,
                starts[piece_index],
                len(chunk),
                zlib.crc32(chunk.tobytes()),
            ] += 1
    return pieces


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_exact_complements_outperform_best_fit_decreasing():
    # The classic hard case: 9 sequences suffice, and best-fit decreasing takes 11.
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert best_fit_decreasing(list(Counter(histogram).elements()), 100) == 11
    assert planned_sequences(histogram, 100) == 9
    assert (
        planned_sequences(
            {length: count * 10**12 for length, count in histogram.items()}, 100
        )
        == 9 * 10**12
    )


def test_complements_are_limited_to_available_counts():
    assert planned_sequences({4: 1, 3: 1}, 10) == 1
    assert planned_sequences({5: 3}, 10) == 2
    assert planned_sequences({4: 3, 2: 1}, 10) == 2
    assert planned_sequences({}, 10) == 0


def test_plans_pack_every_piece_and_are_no_worse_than_best_fit():
    rng = random.Random(5)
    for _ in range(400):
        capacity = rng.choice([1, 7, 30, 128])
        candidate_lengths = rng.choices(range(1, capacity + 1), k=rng.randint(1, 30))
        lengths = rng.choices(candidate_lengths, k=rng.randint(1, 200))
        assert planned_sequences(Counter(lengths), capacity) <= best_fit_decreasing(
            lengths, capacity
        )


def test_sample_corpus_packing_is_lossless_and_no_worse_than_best_fit(
    spark, sample_root
):
    packed_rows = packing.query_packing_manifest(spark, sample_root).collect()
    docs = read_documents(spark, sample_root).select("doc_id", "text").collect()
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(docs, 1024)
    assert validate_and_count_sequences(packed_rows, 1024) <= best_fit_decreasing(
        [row.length for row in packed_rows], 1024
    )


def test_handles_edge_cases_and_empty_input(spark, byte_level):
    packed_rows = packing.packing_manifest(
        edge_case_corpus(spark), byte_level, capacity=128
    ).collect()
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(
        EDGE_CASE_ROWS, 128
    )
    validate_and_count_sequences(packed_rows, 128)
    assert (
        packing.packing_manifest(corpus_from_texts(spark, []), byte_level).collect()
        == []
    )


def test_assembled_sequences_decode_to_document_text(spark, byte_level):
    pieces_df = packing.tokenize_and_split(
        corpus_from_texts(spark, ["a b c", "d e f g", "h i"]),
        byte_level,
        capacity=4,
        end_id=50256,
    )
    sequences = packing.assemble_sequences(
        packing.pack(pieces_df, capacity=4)
    ).collect()
    decoded = [
        (byte_level.decode(np.frombuffer(row.ids, ID_TYPE)), row.doc_ids, row.offsets)
        for row in sequences
    ]
    assert sorted(decoded) == [
        (" e f g<|endoftext|>", [1], [0]),
        ("a b c<|endoftext|>", [0], [0]),
        ("h i<|endoftext|>d", [2, 1], [0, 3]),
    ]


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    extra_columns_df = pieces_df.withColumns(
        {name: lit(name) for name in ("rank", "seat", "seats", "given", "offset")}
    )
    expected = bag(packing.pack(pieces_df, 64), "doc_id", "sequence_id", "offset")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        packed_df = packing.pack(extra_columns_df.repartition(5), 64)
        assert (
            bag(
                packed_df.filter("rank = 'rank' AND seat = 'seat'"),
                "doc_id",
                "sequence_id",
                "offset",
            )
            == expected
        )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack(
            make_corpus(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )
