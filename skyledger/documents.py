"""The nine standard reports, each returned as one JSON document.

Filtering and aggregation run in Spark. Results collected to the driver are small regardless of input size:
a top-N list, monthly or weekday aggregates, the carriers on one route, or the hours of one day.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from skyledger.analytics import (
    airports,
    carriers,
    delays,
    routes,
    storms,
    weather_impact,
)
from skyledger.analytics.filters import FlightFilter
from skyledger.audits import inventory
from skyledger.operators.hourly_weather import current_hourly_weather
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.warehouse import Warehouse

Record = dict[str, Any]


def carrier_performance(warehouse: Warehouse, sort_by: str = "flights") -> str:
    """Report the top 20 carriers by 'flights', 'delay', 'cancel_rate' or 'on_time'."""
    performance = carriers.carrier_performance(
        warehouse.read("flights"), warehouse.read("carriers")
    )
    return _json(
        _collect_ranked_records(
            carriers.rank_carriers(performance, sort_by).drop("sort_by")
        )
    )


def carrier_details(warehouse: Warehouse, carrier_code: str) -> str:
    """Report a carrier's delay minutes by cause and its monthly trend."""
    matched_carrier = carriers.lookup_carrier(warehouse.read("carriers"), carrier_code)
    if not (carrier := _first_record(matched_carrier)):
        return _json({"error": f"Carrier '{carrier_code.upper()}' not found"})
    flights = warehouse.read("flights").filter(
        col("carrier_code") == carrier["carrier_code"]
    )
    return _json(
        {
            "carrier": carrier,
            "delay_breakdown": _first_record(
                carriers.carrier_delay_breakdown(flights, matched_carrier)
            ),
            "monthly_trend": _collect_records(
                carriers.carrier_monthly_trend(flights).drop("carrier_code"), "month"
            ),
        }
    )


def delay_patterns(
    warehouse: Warehouse, carrier: str | None = None, origin: str | None = None
) -> str:
    """Report delays by weekday, month and cause, optionally filtered by carrier or origin."""
    flights = _read_flights(warehouse, FlightFilter(carrier=carrier, origin=origin))
    causes = delays.delay_type_breakdown(flights)
    return _json(
        {
            "by_day_of_week": _collect_records(
                delays.delays_by_weekday(flights), "day_of_week"
            ),
            "by_month": _collect_records(delays.delays_by_month(flights), "month"),
            "delay_type_breakdown": _collect_records(
                causes, desc("flights_affected"), "delay_type"
            ),
        }
    )


def route_info(
    warehouse: Warehouse, origin: str | None = None, dest: str | None = None
) -> str:
    """Report a route and its carriers given both airports; otherwise the busiest routes, overall or from the origin."""
    if not (origin and dest):
        return _json(
            _collect_ranked_records(
                routes.busiest_routes(
                    warehouse.read("flights"), warehouse.read("airports"), origin
                )
            )
        )
    flights = _read_flights(warehouse, FlightFilter(origin=origin, dest=dest))
    summary = routes.route_summary(flights).drop(*routes.ROUTE_KEY)
    route_carriers = routes.route_carriers(flights, warehouse.read("carriers")).drop(
        *routes.ROUTE_KEY
    )
    return _json(
        {
            "origin": origin.upper(),
            "destination": dest.upper(),
            "summary": _first_record(summary)
            or dict.fromkeys(summary.columns) | {"total_flights": 0},
            "carriers": _collect_records(
                route_carriers, desc("flights"), "carrier_code"
            ),
        }
    )


def weather_effects(
    warehouse: Warehouse, condition: str | None = None, airport: str | None = None
) -> str:
    """Report delays and cancellations by condition, temperature, visibility and wind, optionally at one airport."""
    flights = _read_flights(warehouse, FlightFilter(airport=airport))
    hourly_weather = current_hourly_weather(warehouse)
    report = weather_impact.weather_impact_report(
        flights, hourly_weather, condition, per_airport=False
    )
    rows = _collect_records(report, desc_nulls_last("avg_delay"), "label")
    return _json(
        {
            name: [
                {
                    section.label_name: row["label"],
                    **_select_fields(row, section.measures),
                }
                for row in rows
                if row["section"] == name
            ]
            for name, section in weather_impact.sections().items()
        }
    )


def weather_origin_vs_dest(warehouse: Warehouse) -> str:
    """Compare flights with poor visibility at the origin, the destination, both or neither."""
    visibility_impact = weather_impact.impact_origin_vs_dest(
        warehouse.read("flights"), current_hourly_weather(warehouse)
    )
    return _json(
        _collect_records(visibility_impact, desc_nulls_last("avg_delay"), "situation")
    )


def cascade_events(warehouse: Warehouse, event_date: str | None = None) -> str:
    """Report affected airports and their hourly weather on a date (yyyy-MM-dd), or the worst days if none is given."""
    if not event_date:
        return _json(
            _collect_ranked_records(
                storms.worst_weather_days(warehouse.read("flights"))
            )
        )
    day = date.fromisoformat(event_date)
    flights = warehouse.table("flights").read_dates([day])
    affected_airports = _collect_ranked_records(
        storms.cascade_airports(flights).drop("flight_date")
    )
    with scratch_scope(warehouse.spark):
        weather = storms.cascade_hourly_weather(
            flights, warehouse.table("weather_observations").read_dates([day])
        )
        hourly_records = _collect_records(
            weather.drop("observation_date"), "airport_code", "hour"
        )
    return _json(
        {
            "flight_date": day,
            "airports": affected_airports,
            "hourly_weather": hourly_records,
        }
    )


def airport_info(
    warehouse: Warehouse, airport_code: str | None = None, search: str | None = None
) -> str:
    """Report an airport's profile given its code; otherwise the busiest airports, optionally filtered by a search."""
    flights = warehouse.read("flights")
    all_airports = warehouse.read("airports")
    if not airport_code:
        if search:
            return _json(
                _collect_ranked_records(
                    airports.search_airports(flights, all_airports, [search]).drop(
                        "search_term"
                    )
                )
            )
        return _json(
            _collect_ranked_records(airports.airport_ranking(flights, all_airports))
        )

    code = airport_code.upper()
    if not (airport := _first_record(airports.lookup_airport(all_airports, code))):
        return _json({"error": f"Airport '{code}' not found"})
    is_departure = col("origin_airport") == code
    is_arrival = col("dest_airport") == code
    stats = airports.lookup_airport(
        airports.airport_stats(flights.filter(is_departure | is_arrival)), code
    ).drop("airport_code")
    top_carriers = airports.airport_top_carriers(
        flights.filter(is_departure), warehouse.read("carriers")
    ).drop("airport_code")
    return _json(
        {
            "airport": airport,
            "stats": _first_record(stats) or dict.fromkeys(stats.columns),
            "top_carriers": _collect_ranked_records(top_carriers),
        }
    )


def system_health(warehouse: Warehouse) -> str:
    """Report each table's row count and the flight date range."""
    report = {
        row.table_name: row
        for row in inventory.system_health_report(warehouse).collect()
    }
    date_range = {bound: report["flights"][bound] for bound in ("min_date", "max_date")}
    return _json(
        {
            "tables": {name: row.cnt for name, row in report.items()},
            "date_range": date_range,
        }
    )


DOCUMENTS = (
    carrier_performance,
    carrier_details,
    delay_patterns,
    route_info,
    weather_effects,
    weather_origin_vs_dest,
    cascade_events,
    airport_info,
    system_health,
)


def _read_flights(warehouse: Warehouse, flight_filter: FlightFilter) -> DataFrame:
    return warehouse.read("flights").filter(flight_filter.matches())


def _collect_records(df: DataFrame, *order_by: Column | str) -> list[Record]:
    return [row.asDict() for row in df.orderBy(*order_by).collect()]


def _collect_ranked_records(df: DataFrame) -> list[Record]:
    output_columns = [name for name in df.columns if name != "rank_no"]
    return [
        _select_fields(record, output_columns)
        for record in _collect_records(df, "rank_no")
    ]


def _first_record(df: DataFrame) -> Record | None:
    row = df.first()
    return None if row is None else row.asDict()


def _select_fields(record: Record, names: Sequence[str]) -> Record:
    return {name: record[name] for name in names}


def _json(document: object) -> str:
    return json.dumps(document, default=str, ensure_ascii=False)
