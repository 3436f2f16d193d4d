"""Naive single-machine reference implementations of the library's computations."""

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq

RADIUS, FLATTENING = 6_378_137, 1 / 298.257223563


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def filter_valid_positions(rows: Iterable[dict]) -> list[dict]:
    return [
        row
        for row in rows
        if row["lat"]
        and row["lon"]
        and abs(row["lat"]) <= 90
        and abs(row["lon"]) <= 180
    ]


def tracks(rows: Iterable[dict], *keys: str) -> list[list[dict]]:
    groups = defaultdict(dict)
    for row in sorted(
        filter_valid_positions(rows), key=lambda row: (row["ts"], row["id"])
    ):
        groups[tuple(row[key] for key in keys)].setdefault(row["ts"], row)
    return [list(track.values()) for track in groups.values()]


def nearby_m(one: dict, other: dict) -> float:
    """Return the distance in the ellipsoid's tangent plane at the midpoint; suitable up to a few hundred metres."""
    m_per_deg_lat, m_per_deg_lon = _metres_per_degree(
        round((float(one["lat"]) + float(other["lat"])) / 2, 6)
    )
    delta_lat = float(one["lat"]) - float(other["lat"])
    delta_lon = float(one["lon"]) - float(other["lon"])
    return math.hypot(
        delta_lat * m_per_deg_lat, math.remainder(delta_lon, 360) * m_per_deg_lon
    )


@cache
def _metres_per_degree(lat: float) -> tuple[float, float]:
    ecc_squared = FLATTENING * (2 - FLATTENING)
    w = math.sqrt(1 - ecc_squared * math.sin(math.radians(lat)) ** 2)
    return math.radians(RADIUS * (1 - ecc_squared) / w**3), math.radians(
        RADIUS / w * math.cos(math.radians(lat))
    )


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
