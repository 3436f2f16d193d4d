import numpy as np
import pytest

from odograph.functions.geodesy import geodetic_to_ecef, geodesic_m, ecef_to_geodetic
from tests.brute_force import FLATTENING, RADIUS
from tests.builders import make_dataframe

ENDPOINTS_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"


def compute_distances(spark, endpoints):
    df = make_dataframe(spark, endpoints, ENDPOINTS_SCHEMA)
    return [row[0] for row in df.select(geodesic_m(*df.columns)).collect()]


def test_newport_to_cleveland_distance_is_ellipsoidal_not_spherical(spark):
    (distance_m,) = compute_distances(
        spark, [(41.49008, -71.312796, 41.499498, -81.695391)]
    )
    assert int(distance_m) == 866_455


def test_distances_match_known_values(spark):
    half_meridian = 20_003_931.4586
    known_distances = {
        (10, 20, 10, 20): 0,
        (0, 0, 0, 0.1): 11_131.9491,
        (0, 179.95, 0, -179.95): 11_131.9491,
        (0, 179.9995, 0, -179.9995): 111.3195,
        (90, 0, 90, 77): 0,
        (0, 0, 90, 0): half_meridian / 2,
        (90, 0, -90, 0): half_meridian,
        (0, 0, 0, 180): half_meridian,
        (35, 10, -35, -170): half_meridian,
    }
    assert compute_distances(spark, known_distances) == pytest.approx(
        list(known_distances.values()), abs=1e-3
    )


def test_null_coordinate_returns_null_distance(spark):
    assert compute_distances(spark, [(None, 1, 2, 3), (1, 2, 3, None)]) == [None, None]


def test_distances_match_numerical_integration_from_centimetres_to_antipode(spark):
    rng, sample_count = np.random.default_rng(1), 1000
    arc = np.concatenate(
        [
            10 ** rng.uniform(-8, 0, sample_count),
            rng.uniform(0, np.pi, sample_count),
            np.pi - 10 ** rng.uniform(-12, -1, sample_count),
        ]
    )
    lat = np.arcsin(rng.uniform(-1, 1, len(arc)))
    azimuth = rng.uniform(0, np.pi, len(arc))

    # Solve the direct geodesic problem by integrating distance and longitude on the auxiliary sphere.
    reduced_lat = np.arctan((1 - FLATTENING) * np.tan(lat))
    sin_alpha0 = np.sin(azimuth) * np.cos(reduced_lat)
    cos_alpha0 = np.hypot(np.cos(azimuth), np.sin(azimuth) * np.sin(reduced_lat))
    start_arc = np.arctan2(np.sin(reduced_lat), np.cos(azimuth) * np.cos(reduced_lat))
    end_arc = start_arc + arc
    nodes, weights = np.polynomial.legendre.leggauss(40)
    sin_reduced_lats = cos_alpha0[:, None] * np.sin(
        start_arc[:, None] + arc[:, None] * (nodes + 1) / 2
    )
    distance_integrand = np.sqrt(
        1 + (1 / (1 - FLATTENING) ** 2 - 1) * sin_reduced_lats**2
    )
    expected_m = RADIUS * (1 - FLATTENING) * arc / 2 * (distance_integrand @ weights)
    spherical_delta_lon = np.arctan2(
        sin_alpha0 * np.sin(arc),
        np.cos(start_arc) * np.cos(end_arc)
        + sin_alpha0**2 * np.sin(start_arc) * np.sin(end_arc),
    )
    lon_correction = (
        FLATTENING
        * sin_alpha0
        * arc
        / 2
        * (((2 - FLATTENING) / (1 + (1 - FLATTENING) * distance_integrand)) @ weights)
    )
    end_lat = np.arctan2(
        cos_alpha0 * np.sin(end_arc),
        (1 - FLATTENING) * np.hypot(cos_alpha0 * np.cos(end_arc), sin_alpha0),
    )

    endpoints = map(
        tuple,
        np.degrees(
            [lat, np.zeros_like(lat), end_lat, spherical_delta_lon - lon_correction]
        ).T,
    )
    assert np.abs(compute_distances(spark, endpoints) - expected_m).max() < 1e-4


def test_geodetic_to_ecef_round_trip(spark):
    coordinates = [(48.3, -0.01), (-89.99, 179.999), (0.0, -120.0)]
    ecef_columns = dict(zip("xyz", geodetic_to_ecef("lat", "lon"), strict=True))
    round_trip_df = (
        make_dataframe(spark, coordinates, "lat double, lon double")
        .withColumns(ecef_columns)
        .select(*ecef_to_geodetic(*ecef_columns))
    )
    assert np.allclose(round_trip_df.collect(), coordinates, rtol=0, atol=1e-10)
