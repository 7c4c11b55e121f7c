"""Readers for the trip export, rider registry and lookup inputs."""

from pedalstat.sources.tables import (
    BIKE_TRIPS_SCHEMA,
    PUBLIC_HOLIDAYS_SCHEMA,
    RIDERS_SCHEMA,
    ROUTE_LOOKUPS_SCHEMA,
    STATION_FIXES_SCHEMA,
    TRIP_COLUMNS,
    read_bike_trips,
    read_public_holidays,
    read_riders,
    read_route_lookups,
    read_station_fixes,
    read_table,
)
