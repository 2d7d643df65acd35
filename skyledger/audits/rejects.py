"""Quarantine table audits: ledger reconciliation, rejection reasons and recoverable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    every,
    explode,
    expr,
    get,
    some,
    split,
)

from skyledger.operators.airport_feed import listed_codes
from skyledger.operators.keys import (
    IDENTITY,
    keep_first,
    with_identity,
    with_membership,
)
from skyledger.operators.ledger import latest_runs
from skyledger.operators.screening import (
    FLIGHTS_SOURCE,
    REASON_SEPARATOR,
    UNKNOWN_DEST,
    UNKNOWN_ORIGIN,
    VALUE_SEPARATOR,
)
from skyledger.schemas import REJECT_KEY
from skyledger.sources.warehouse import read_table, read_tables


def distinct_rejects(rejects: DataFrame) -> DataFrame:
    """Deduplicate rejects, keeping the first logged. Entries with no row number cannot be matched and are all kept."""
    return keep_first(
        with_identity(rejects, REJECT_KEY, ["reject_id"]), IDENTITY, ["reject_id"]
    ).drop(*IDENTITY)


def _explode_rejection_reasons(rejects: DataFrame) -> DataFrame:
    """Explode ``rejection_reason`` into one row per reason, parsed into ``reason`` and ``bad_value``."""
    exploded = rejects.withColumn(
        "piece", explode(split("rejection_reason", REASON_SEPARATOR))
    )
    reason_parts = split("piece", VALUE_SEPARATOR, 2)
    return exploded.withColumns(
        {"reason": get(reason_parts, 0), "bad_value": get(reason_parts, 1)}
    )


def ledger_reconciliation(runs: DataFrame, rejects: DataFrame) -> DataFrame:
    """Check that the ledger's counts add up and match the quarantined rows, for each file in either table."""
    join_keys = ["source", "file_name"]
    reject_counts = rejects.groupBy(*join_keys).agg(
        count("*").alias("logged_rejects"),
        expr("count(DISTINCT row_num) + count_if(row_num IS NULL) AS distinct_rejects"),
    )
    joined = (
        latest_runs(runs)
        .join(reject_counts, join_keys, "full_outer")
        .fillna(0, ["logged_rejects", "distinct_rejects"])
    )
    return joined.selectExpr(
        *join_keys,
        "status",
        "rows_rejected",
        "logged_rejects",
        "distinct_rejects",
        "rows_rejected = distinct_rejects AS rejects_agree",
        "rows_processed = rows_loaded + rows_rejected AS counts_add_up",
    )


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Return row counts, file counts and first and last rejection times per reason and invalid value."""
    group_keys = ["reason", "bad_value"]
    reasons = (
        _explode_rejection_reasons(distinct_rejects(rejects))
        .filter("piece != ''")
        .fillna({"bad_value": ""})
    )
    return (
        reasons.select("reject_id", "file_name", "rejected_at", *group_keys)
        .distinct()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("rejected_rows"),
            count_distinct("file_name").alias("file_count"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
    )


def recoverable_rejects(
    rejects: DataFrame, airports: DataFrame, airport_feed: DataFrame
) -> DataFrame:
    """Count each flight file's rejects by whether a newer airport list resolves all, some or none of their reasons."""
    known_codes = (
        airports.select("airport_code").union(listed_codes(airport_feed)).distinct()
    )
    reasons = _explode_rejection_reasons(
        distinct_rejects(rejects.filter(col("source") == FLIGHTS_SOURCE))
    )
    reasons = with_membership(reasons, "now_known", col("bad_value"), known_codes)
    is_resolved = col("now_known") & col("reason").isin(UNKNOWN_ORIGIN, UNKNOWN_DEST)
    resolution_status = reasons.groupBy("file_name", "reject_id").agg(
        every(is_resolved).alias("wholly"), some(is_resolved).alias("partly")
    )
    return resolution_status.groupBy("file_name").agg(
        count("*").alias("rejected_rows"),
        expr("count_if(wholly) AS recoverable"),
        expr("count_if(partly AND NOT wholly) AS partly_resolved"),
        expr("count_if(NOT partly) AS unresolved"),
    )


def query_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the run ledger with the quarantine table for each file."""
    return ledger_reconciliation(
        *read_tables(spark, root, "load_runs", "rejected_records")
    )


def query_reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the unknown airports, carriers and dates that caused rows to be quarantined."""
    return reject_reason_summary(read_table(spark, root, "rejected_records"))


def query_recoverable_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Count the quarantined rows per file that a reload with the staged airport list would recover."""
    return recoverable_rejects(
        *read_tables(spark, root, "rejected_records", "airports", "airport_feed")
    )
