from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyledger.llm import golay, simhash
from skyledger.llm.corpus import read_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    bag,
    make_corpus,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)
from tests.support import values


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def all_near_pairs(fingerprints, max_distance: int):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def brute_force_duplicates(docs) -> Counter:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    distinct_fingerprints = {value for _, value in doc_fingerprints}
    expected = Counter()
    for component in reference_components(
        distinct_fingerprints, all_near_pairs(distinct_fingerprints, 3)
    ):
        members = [
            (doc_id, value) for doc_id, value in doc_fingerprints if value in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{value:016x}", min_doc_id, len(members))
            for doc_id, value in members
        )
    return expected


def test_golay_code_is_perfect():
    segments = np.random.default_rng(6).integers(0, 2**23, 2000)
    nearby_indices = golay.nearby_codewords(segments)
    codewords = np.arange(2**12) << 11 | golay._syndromes(np.arange(2**12) << 11)
    assert np.bitwise_count(codewords[1:]).min() == 7
    for segment, indices in zip(segments, nearby_indices, strict=True):
        distances = np.bitwise_count(codewords ^ segment)
        assert indices[0] == distances.argmin() and set(indices) == set(
            np.flatnonzero(distances <= 4)
        )


def test_fingerprints_within_hamming_distance_three_share_a_key():
    bit_masks = [1 << bit for bit in range(64)]
    error_masks = np.array(
        [
            sum(flipped)
            for weight in range(4)
            for flipped in combinations(bit_masks, weight)
        ],
        np.uint64,
    )
    for value in [0, -1, *np.random.default_rng(7).integers(-(2**63), 2**63 - 1, 25)]:
        keys = golay.fuzzy_keys(error_masks.view(np.int64) ^ value)
        assert np.isin(keys, keys[0]).any(axis=1).all()


def test_unrelated_fingerprints_rarely_share_a_key():
    count = 20_000
    keys = golay.fuzzy_keys(
        np.random.default_rng(8).integers(-(2**63), 2**63 - 1, count)
    )
    bucket_sizes = Counter(key for row in keys.tolist() for key in set(row)).values()
    assert sum(size * (size - 1) for size in bucket_sizes) / count**2 < 2e-6


@pytest.mark.parametrize(("max_distance", "block_size"), [(3, 1024), (3, 4), (1, 4)])
def test_connected_components_match_brute_force_even_with_split_buckets(
    spark, max_distance, block_size
):
    rng, fingerprints = random.Random(9), set()
    for _ in range(8):
        cluster = [rng.getrandbits(64)]
        for _ in range(70):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            cluster.append(rng.choice(cluster) ^ flip_mask)
        fingerprints |= {value - 2**63 for value in cluster}
    fingerprints_df = make_corpus(spark, zip(fingerprints), "fingerprint bigint")
    edges = simhash.link_fingerprints(
        fingerprints_df, max_distance, block_size
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, all_near_pairs(fingerprints, max_distance)
    )


def test_dense_cluster_has_bounded_group_size_and_edge_count(spark):
    cluster_df = spark.range(2048).selectExpr("id AS fingerprint")
    candidate_groups_df = simhash._build_candidate_groups(
        cluster_df.withColumn("key", lit(1)), block_size=100
    )
    assert candidate_groups_df.agg(F.max(F.size("members"))).first()[0] < 300
    # Each fingerprint has 231 near neighbors and at most 14 keys.
    assert simhash.link_fingerprints(cluster_df).count() < 14 * 2048


def test_sample_corpus_matches_brute_force(spark, data_dir):
    root = str(data_dir / "sf0.001")
    docs = read_documents(spark, root).select("doc_id", "text").collect()
    assert bag(simhash.query_near_copies(spark, root)) == brute_force_duplicates(docs)


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs_df = edge_case_corpus(spark)
    assert bag(simhash.find_near_duplicates(docs_df)) == brute_force_duplicates(
        EDGE_CASE_ROWS
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and bag(deduplicated_df) <= bag(
        docs_df
    )
    assert values(deduplicated_df, "doc_id") == [
        None,
        -9,
        1,
        4,
        6,
        7,
        8,
        8,
        10,
        11,
        2**62,
    ]


def test_drops_near_duplicate_with_minor_edit(spark):
    text = generate_text(3000, "original")
    deduplicated_df = simhash.drop_near_duplicates(
        corpus_from_texts(
            spark,
            [generate_text(3000, "other"), text + " appended", text.upper().lower()],
        )
    )
    assert values(deduplicated_df, "doc_id") == [0, 1]


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert simhash.find_near_duplicates(corpus_from_texts(spark, [])).collect() == []
    with pytest.raises(ValueError, match="0 to 3 bits"):
        simhash.link_fingerprints(make_corpus(spark, [], "fingerprint bigint"), 4)
