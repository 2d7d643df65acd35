"""Optional filters for reports and extracts."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class FlightFilter:
    """Equality filters on flights. ``None`` or empty values are ignored; ``airport`` filters on the origin."""

    carrier: str | None = None
    origin: str | None = None
    dest: str | None = None
    airport: str | None = None
    event_date: date | None = None

    def matches(self) -> Column:
        """Build a predicate that ANDs all filters. Filter codes are upper-cased; stored values are compared as is."""
        code_filters = (
            ("carrier_code", self.carrier),
            ("origin_airport", self.origin),
            ("dest_airport", self.dest),
            ("origin_airport", self.airport),
        )
        predicates = [
            col(column) == code.upper() for column, code in code_filters if code
        ]
        if self.event_date:
            predicates.append(col("flight_date") == self.event_date)
        return reduce(operator.and_, predicates, lit(True))
