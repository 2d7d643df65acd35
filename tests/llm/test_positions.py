"""Tests for contiguous row numbering within groups that span multiple tasks."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql.functions import row_number, xxhash64

from skyledger.llm.positions import with_positions
from tests.llm.support import bag
from tests.support import settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_positions_match_row_number_regardless_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "least(id % 10, 3) AS kind")
    window_position = (
        row_number().over(Window.partitionBy("kind").orderBy(xxhash64("id"))) - 1
    )
    expected = bag(df.withColumn("place", window_position))
    assert bag(with_positions(df, "kind", ["id"], "place")) == expected
    with settings(spark, NO_PARTITION_COALESCING):
        assert (
            bag(with_positions(df.repartition(5), "kind", ["id"], "place")) == expected
        )


def test_duplicate_keys_are_numbered_across_multiple_tasks(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=32).selectExpr(
        "0 AS kind", "'same' AS key"
    )
    with settings(spark, NO_PARTITION_COALESCING):
        numbered_df = with_positions(duplicates_df, "kind", ["key"], "place")
    assert sorted(row.place for row in numbered_df.collect()) == list(range(8000))
    assert max(
        pq.read_metadata(urlparse(file).path).num_rows
        for file in numbered_df.inputFiles()
    ) in range(1000, 2001)
