"""Consistency and key conflict audits for stored flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    when,
    xxhash64,
)

from skyledger.functions.clocks import four_digit_clock
from skyledger.operators.keys import prefilter_by_key_hash
from skyledger.operators.tallies import CANCELLATION_CODES, LATE_MINUTES
from skyledger.schemas import DELAY_CAUSES, FLIGHT_KEY
from skyledger.sources.warehouse import read_table

# Delay causes are reported in whole minutes, so their sum may differ from the arrival delay by this much.
CAUSE_TOLERANCE_MINUTES = 0.5


def _consistency_rules() -> dict[str, Column]:
    """Map each rule name to its violation predicate. A null result does not count as a violation."""
    rules = {}
    for prefix in ("dep", "arr"):
        rules[f"{prefix}_flag"] = (
            f"{prefix}_delay_15 != ({prefix}_delay >= {LATE_MINUTES})"
        )
        rules[f"{prefix}_floor"] = (
            f"{prefix}_delay IS NOT NULL AND {prefix}_delay_minutes != greatest({prefix}_delay, 0)"
        )
    cause_minutes = " + ".join(
        f"coalesce({cause}, 0)" for cause in DELAY_CAUSES.values()
    )
    codes = ", ".join(f"'{code}'" for code in CANCELLATION_CODES.values())
    rules |= {
        "cause_sum": f"arr_delay_15 AND abs({cause_minutes} - arr_delay) > {CAUSE_TOLERANCE_MINUTES}",
        "cancel_code": f"if(cancelled, coalesce(cancellation_code, '') NOT IN ({codes}), cancellation_code != '')",
        "missing_arrival": "NOT cancelled AND NOT diverted AND arr_delay IS NULL",
    }
    return {name: expr(predicate) for name, predicate in rules.items()}


def flight_consistency_audit(flights: DataFrame) -> DataFrame:
    """Return one row per flight and violated rule. Flags, codes and causes are loaded as is, so they can conflict."""
    rule_names = array(
        *(when(predicate, name) for name, predicate in _consistency_rules().items())
    )
    rule_results = flights.select(
        "flight_id",
        explode(rule_names).alias("rule_name"),
        "flight_date",
        "carrier_code",
    )
    return rule_results.filter("rule_name IS NOT NULL")


def flight_key_conflicts(flights: DataFrame) -> DataFrame:
    """Find groups of flights whose keys collide when the scheduled departure time is excluded.

    ``distinct_times`` above one indicates separate legs; exactly one indicates duplicates. ``lost_legs`` counts
    the rows a unique constraint on the partial key would reject, which is zero for a null flight number.
    """
    partial_key = [name for name in FLIGHT_KEY if name != "scheduled_dep"]
    # Nearly every key is unique, so prefilter to duplicate key hashes before computing distinct counts.
    key_hash = xxhash64(*partial_key)
    duplicate_hashes = (
        flights.groupBy(key_hash).count().filter("count > 1").drop("count")
    )
    key_groups = (
        prefilter_by_key_hash(flights, key_hash, duplicate_hashes)
        .groupBy(*partial_key)
        .agg(
            F.min("flight_id").alias("first_flight_id"),
            count("*").alias("legs"),
            count_distinct(four_digit_clock(col("scheduled_dep"))).alias(
                "distinct_times"
            ),
            count_distinct("dest_airport").alias("distinct_dests"),
        )
    )
    return key_groups.filter("legs > 1").selectExpr(
        "first_flight_id",
        "* EXCEPT (first_flight_id)",
        "if(flight_number IS NULL, 0, legs - 1) AS lost_legs",
    )


def query_flight_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Find stored flights with inconsistent delays, flags, cancellation codes or cause minutes."""
    return flight_consistency_audit(read_table(spark, root, "flights"))


def query_flight_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Find stored flights that share a date, carrier, flight number and origin (separate legs or duplicates)."""
    return flight_key_conflicts(read_table(spark, root, "flights"))
