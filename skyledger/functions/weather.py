"""Weather unit conversions, condition labels and report bands (Fahrenheit, mph, miles, inches)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

MPH_PER_KNOT = 1.15078

# Thresholds for classifying weather conditions.
FREEZING_F = 32
LOW_VISIBILITY_MILES = 3
LIGHT_RAIN_INCHES = 0.1


@dataclass(frozen=True)
class Bands:
    """Labelled intervals defined by ascending edges. Lower bounds are inclusive."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def label(self, value: Column) -> Column:
        """Return the label of the band containing the value, or null if the value is null."""
        case_expr = when(value.isNull(), None)
        for edge, label in zip(self.edges, self.labels[:-1], strict=True):
            case_expr = case_expr.when(value < edge, label)
        return case_expr.otherwise(self.labels[-1])


# Edges and labels of the report bands, in ascending order.
TEMPERATURE_BANDS = Bands(
    (32, 50, 70, 85),
    (
        "Below Freezing (<32F)",
        "Cold (32-50F)",
        "Moderate (50-70F)",
        "Warm (70-85F)",
        "Hot (>85F)",
    ),
)
VISIBILITY_BANDS = Bands(
    (1, 3, 5, 10),
    (
        "Very Low (<1 mi)",
        "Low (1-3 mi)",
        "Moderate (3-5 mi)",
        "Good (5-10 mi)",
        "Excellent (10+ mi)",
    ),
)
WIND_BANDS = Bands(
    (5, 15, 25, 35),
    (
        "Calm (<5 mph)",
        "Light (5-15 mph)",
        "Moderate (15-25 mph)",
        "Strong (25-35 mph)",
        "Severe (35+ mph)",
    ),
)


def knots_to_mph(knots: Column) -> Column:
    """Convert knots to mph, rounded to one decimal. Multiplying by an integer first keeps rounding ties exact."""
    return F.round(knots * round(MPH_PER_KNOT * 100_000) / 100_000, 1)


def conditions(
    temperature: Column,
    visibility: Column,
    precipitation: Column,
    *,
    trust_zero_visibility: bool = False,
) -> Column:
    """Return the weather condition label for a reading or an hour. Rules on a null measurement never match.

    A visibility of exactly zero is treated as missing unless ``trust_zero_visibility`` is set.
    """
    has_precipitation = precipitation > 0
    is_freezing = temperature < FREEZING_F
    is_low_visibility = visibility < LOW_VISIBILITY_MILES
    if not trust_zero_visibility:
        is_low_visibility &= visibility != 0
    return (
        when(has_precipitation & is_freezing, "Snow")
        .when(precipitation > LIGHT_RAIN_INCHES, "Rain")
        .when(has_precipitation, "Light Rain")
        .when(is_low_visibility, "Fog/Low Visibility")
        .when(is_freezing, "Cold/Clear")
        .otherwise("Clear")
    )


def classify_reading_conditions(*, trust_zero_visibility: bool = False) -> Column:
    """Apply :func:`conditions` to the columns of a single reading."""
    measurement_cols = map(col, ("avg_temperature", "avg_visibility", "precipitation"))
    return conditions(*measurement_cols, trust_zero_visibility=trust_zero_visibility)
