"""Identify the individual vehicles that share a device address.

Cloned units share an address, so their trips are mixed. They are separated using three assumptions: a vehicle
departs from where it last arrived, parks overnight at its own home location, and drives one trip at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, xxhash64

from odograph.functions.numbers import MAX_PLAUSIBLE_SPEED
from odograph.functions.times import solar_day_number
from odograph.operators.graphs import connected_components, with_component
from odograph.operators.joins import join_lookup
from odograph.operators.logbook import parking_periods_from_ends
from odograph.operators.ordering import (
    group_and_sort,
    previous,
    row_number,
    running_sum,
)
from odograph.operators.places import with_place_id
from odograph.operators.proximity import in_space
from odograph.operators.tracks import DEVICE_KEYS, DEVICE_TRIP_KEYS, track_endpoints
from odograph.workspace import stored

_TRIP = list(DEVICE_TRIP_KEYS)
# The local hour at which a new driving day starts.
_DAY_START_HOUR = 3
# Missing final points and position spikes cause apparent jumps for a single vehicle, but shorter than this.
_JUMP_TOLERANCE_M = 20_000


def split_shared_addresses(points: DataFrame, radius_m: float = 60) -> DataFrame:
    """Assign each track a ``vehicle_no`` within its address, numbering vehicles by first appearance.

    An address is split only if it is ``shared``, meaning one vehicle could not have driven all its trips.
    Trips assigned to the same vehicle never overlap.
    """
    tracks = stored(track_endpoints(points))
    is_infeasible = expr(
        f"parked_s <= 0 OR moved_m > parked_s * {MAX_PLAUSIBLE_SPEED} + {_JUMP_TOLERANCE_M}"
    )
    shared_addresses = (
        parking_periods_from_ends(tracks)
        .where(is_infeasible)
        .select("user_id")
        .distinct()
    )
    shared_trips = stored(join_lookup(tracks, shared_addresses, DEVICE_KEYS))

    trips_with_home = shared_trips.join(_assign_homes(shared_trips, radius_m), _TRIP)
    # Vehicles that share a home are distinguished only by time: each trip is assigned to an idle vehicle.
    links = _match_departures_to_arrivals(
        _extract_trip_endpoints(trips_with_home, "home"), ["user_id", "home"]
    )
    trips = stored(
        with_component(
            shared_trips,
            connected_components(links, DEVICE_KEYS),
            DEVICE_KEYS,
            "trip_id",
            "vehicle",
        )
    )
    vehicles = trips.groupBy("user_id", "vehicle").agg(
        F.min("start_ts").alias("first_ts")
    )
    vehicle_numbers = (
        group_and_sort(vehicles, DEVICE_KEYS, ["first_ts", "vehicle"])
        .along(vehicle_no=row_number())
        .rows
    )
    assignments = trips.join(vehicle_numbers, ["user_id", "vehicle"]).select(
        *_TRIP, "vehicle_no"
    )
    return tracks.join(assignments, _TRIP, "left").selectExpr(
        *_TRIP,
        "start_ts",
        "end_ts",
        "vehicle_no IS NOT NULL AS shared",
        "nvl(vehicle_no, 1) AS vehicle_no",
    )


def _assign_homes(trips: DataFrame, radius_m: float) -> DataFrame:
    """Assign each trip the ``home`` it starts or ends at, falling back to the home of the preceding trip.

    A home is a place where most departures have no matching arrival earlier that day.
    """
    visits = in_space(_extract_trip_endpoints(trips)).withColumn(
        "visit", xxhash64("trip_id", "arrives")
    )
    visits_with_place = with_place_id(stored(visits), "visit", radius_m)
    stops = stored(
        visits_with_place.withColumn(
            "day", solar_day_number("ts", "lon", starting_at=_DAY_START_HOUR)
        )
    )
    links = stored(_match_departures_to_arrivals(stops, ["user_id", "place_id", "day"]))

    overnight_scores = (
        stops.where("NOT arrives")
        .join(links.withColumnRenamed("b", "trip_id"), _TRIP, "left")
        .groupBy("user_id", "place_id")
        .agg(expr("count_if(a IS NULL) - count(a) AS nights"))
    )
    anchors = stored(
        join_lookup(stops, overnight_scores, ["user_id", "place_id"])
        .groupBy(*_TRIP)
        .agg(F.max(struct("nights", "place_id")).alias("anchor"))
    )
    non_home_trips = anchors.where("anchor.nights <= 0").selectExpr(
        "user_id", "trip_id AS b"
    )
    tours = connected_components(
        links.join(non_home_trips, ["user_id", "b"]), DEVICE_KEYS
    )
    trips_with_tour = stored(
        with_component(anchors, tours, DEVICE_KEYS, "trip_id", "tour")
    )
    tour_homes = trips_with_tour.groupBy("user_id", "tour").agg(
        F.max("anchor")["place_id"].alias("home")
    )
    return join_lookup(trips_with_tour, tour_homes, ["user_id", "tour"]).select(
        *_TRIP, "home"
    )


def _extract_trip_endpoints(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each trip into a departure row and an arrival row."""
    stack_args = "false, start_ts, start_lat, start_lon, true, end_ts, end_lat, end_lon"
    return trips.selectExpr(
        *_TRIP, *extra_columns, f"stack(2, {stack_args}) AS (arrives, ts, lat, lon)"
    )


def _match_departures_to_arrivals(stops: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match each departure ``b`` to the latest unmatched arrival ``a`` in its group.

    As in bracket matching, the two are adjacent among the stops at the same nesting depth.
    """
    sort_keys = ["ts", "turn", "trip_id"]
    events = stored(
        stops.select(*keys, "ts", "trip_id", col("arrives").cast("int").alias("turn"))
    )
    occupancy = (
        group_and_sort(events, keys, sort_keys)
        .along(parked=running_sum(expr("2 * turn - 1")))
        .own_rows()
    )
    depth_groups = group_and_sort(
        occupancy.withColumn("depth", expr("parked - turn")),
        [*keys, "depth"],
        sort_keys,
    )
    matches = depth_groups.along(a=previous("trip_id")).rows.where(
        "turn = 0 AND a IS NOT NULL"
    )
    return matches.selectExpr("user_id", "a", "trip_id AS b")
