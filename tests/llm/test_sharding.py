from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from skyledger.llm import sharding
from skyledger.llm.sharding import ShardLocation, build_uniform_layout, locate_shard
from tests.llm.support import EDGE_CASE_ROWS, bag, corpus_from_texts, edge_case_corpus
from tests.support import settings

pytestmark = pytest.mark.usefixtures("no_python_on_executors")

KEYS = 30_000


def assign_shards(spark, *layouts) -> list[tuple]:
    return (
        spark.range(KEYS)
        .select(*(locate_shard("id", layout)["shard"] for layout in layouts))
        .collect()
    )


def assert_shard_distribution(shards, layout) -> None:
    weights = {loc.shard: loc.weight for loc in layout if loc.shard is not None}
    counts = Counter(shards)
    assert counts.keys() == weights.keys()
    for shard, weight in weights.items():
        expected = KEYS * weight / sum(weights.values())
        assert abs(counts[shard] - expected) < 4.5 * expected**0.5


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("count", [1, 3, 4, 7, 24, 25, 28])
def test_adding_shard_rebalances_keys_only_to_new_shard(spark, count):
    assignments = assign_shards(
        spark, build_uniform_layout(count), build_uniform_layout(count + 1)
    )
    assert all(after in (before, count) for before, after in assignments)
    assert_shard_distribution(
        [after for _, after in assignments], build_uniform_layout(count + 1)
    )


def test_weight_change_rebalances_keys_only_into_affected_subtrees(spark):
    layout = [
        loc._replace(weight=1.0 + loc.shard % 3) for loc in build_uniform_layout(24)
    ]
    reweighted_layout = [layout[0]._replace(weight=6.0), *layout[1:]]
    assignments = assign_shards(spark, layout, reweighted_layout)
    assert_shard_distribution([after for _, after in assignments], reweighted_layout)
    # Shard 0's rack contains shards 0 to 3, and its region contains shards 0 to 7.
    for before, after in assignments:
        assert before == after or after < (1 if before < 4 else 4 if before < 8 else 8)


def test_retiring_shard_reassigns_only_its_rows(spark):
    reduced_layout = [
        loc._replace(shard=None) if loc.shard == 9 else loc
        for loc in build_uniform_layout(24)
    ]
    assignments = assign_shards(spark, build_uniform_layout(24), reduced_layout[::-1])
    assert all((before == after) == (before != 9) for before, after in assignments)
    assert_shard_distribution([after for _, after in assignments], reduced_layout)


def test_slots_are_contiguous_and_deterministic_with_hot_key(spark):
    docs_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "string(id) AS text"
    )
    assigned_df = sharding.assign_shards(
        docs_df, build_uniform_layout(5), ties=["text"]
    )
    assert_contiguous_slots(assigned_df.collect())
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert bag(
            sharding.assign_shards(
                docs_df.repartition(7), build_uniform_layout(5), ties=["text"]
            )
        ) == bag(assigned_df)


def test_manifest_handles_edge_cases(spark, tmp_path):
    edge_case_corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    manifest = sharding.query_shard_manifest(spark, str(tmp_path)).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(content) + 8, zlib.crc32(content), "key")
        for doc_id, content in contents
    )
    assert Counter(row[:4] for row in manifest) == expected
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in manifest
    )
    assert len({(row.doc_id, row.shard) for row in manifest}) == len(
        dict(EDGE_CASE_ROWS)
    )
    assert_contiguous_slots(manifest)


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs_df = edge_case_corpus(spark)
    sharding.write_shards(docs_df, build_uniform_layout(3), str(tmp_path / "shards"))
    assert bag(
        spark.read.parquet(str(tmp_path / "shards")).drop(
            "region", "rack", "shard", "slot"
        )
    ) == bag(docs_df)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_handles_empty_input_and_rejects_invalid_layouts(spark):
    assert (
        sharding.assign_shards(
            corpus_from_texts(spark, []), build_uniform_layout(2)
        ).collect()
        == []
    )
    for layout in (
        [],
        build_uniform_layout(2) * 2,
        [ShardLocation("r", "k", "p", 0, weight=0.0)],
    ):
        with pytest.raises(ValueError):
            locate_shard("doc_id", layout)
