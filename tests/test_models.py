import json
import random
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, pmod, xxhash64

from odograph.functions.positions import has_position
from odograph.models import habits, roads, vehicles
from odograph.models.journeys import (
    DestinationModel,
    DurationModel,
    extract_journeys,
    split_train_test,
)
from odograph.models.styles import FEATURE_COLUMNS, compute_driving_features
from odograph.models.terrain import TerrainModel
from odograph.operators.tracks import track_endpoints
from odograph.plans import learning, learning_sql
from odograph.sources.tables import read_table
from tests.brute_force import nearby_m
from tests.builders import EAST, NORTH, column, make_dataframe, place, points
from tests.comparison import assert_rows_equal, assert_dataframes_equal, sql_result

HOUR, DAY = 3600, 86_400


@pytest.fixture(scope="module")
def fleet_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def split(spark, fleet_dir):
    return split_train_test(
        extract_journeys(read_table(spark, fleet_dir, "trip_points")),
        learning.TRAINED_UNTIL,
    )


def drive(trip_id, start_s, waypoints, speed=10.0, **overrides):
    """Build trip points every ten metres along waypoints given as (north, east) offsets in metres."""
    legs = [
        np.linspace(a, b, round(np.hypot(*np.subtract(b, a)) / 10), endpoint=False)
        for a, b in pairwise(waypoints)
    ]
    route = [*np.concatenate(legs).tolist(), waypoints[-1]]
    trip = {"trip_id": trip_id, "speed": speed, **overrides}
    return [
        trip | place(*offset) | {"t": start_s + n} for n, offset in enumerate(route)
    ]


def test_non_predicted_columns_match_reference_sql(spark, any_data_dir):
    expected = sql_result(any_data_dir, learning_sql.UNSEEN_JOURNEYS)
    durations = learning.predict_trip_duration(spark, any_data_dir).where(
        "predicted_s > 0"
    )
    assert_dataframes_equal(
        durations.drop("predicted_s"), expected.drop(["to_lat", "to_lon"])
    )
    destinations = learning.predict_destination(spark, any_data_dir).dropna()
    assert_dataframes_equal(
        destinations.drop("predicted_lat", "predicted_lon"),
        expected.drop(["duration_s"]),
    )
    features = compute_driving_features(read_table(spark, any_data_dir, "trip_points"))
    assert_dataframes_equal(
        features, sql_result(any_data_dir, learning_sql.DRIVING_MEASURES)
    )


def test_duration_model_beats_median_baseline(split):
    train_df, test_df = split
    known_at_departure = test_df.drop("end_ts").withColumnRenamed(
        "duration_s", "actual_s"
    )
    result = DurationModel.fit(train_df).predict(known_at_departure).toPandas()
    baseline = train_df.toPandas()["duration_s"].median()
    errors = [
        (result["actual_s"] - prediction).abs().median()
        for prediction in (result["predicted_s"], baseline)
    ]
    assert len(result) == test_df.count() > 100
    assert np.isfinite(np.log(result["predicted_s"])).all()
    assert errors[0] < 0.5 * errors[1]


def test_destination_model_beats_most_frequent_per_origin_baseline(split):
    train_df, test_df = split
    known_at_departure = test_df.select(
        "user_id", "trip_id", "hour", "from_lat", "from_lon"
    )
    result = (
        DestinationModel.fit(train_df)
        .predict(known_at_departure)
        .toPandas()
        .merge(test_df.toPandas())
    )
    origin = ["from_lat", "from_lon"]
    destination = ["to_lat", "to_lon"]
    baseline = (
        train_df.toPandas()
        .value_counts(origin + destination)
        .reset_index()
        .drop_duplicates(origin)
    )
    correct_count = len(
        result.query("predicted_lat == to_lat and predicted_lon == to_lon")
    )
    assert len(result) == test_df.count()
    assert correct_count > 1.5 * len(result.merge(baseline))


def test_destination_model_can_predict_zone_not_top_ranked_in_any_context(spark):
    # Zone 99 ranks sixth both for this device and across all devices departing from the same origin zone.
    device_zones, other_zones = (
        [*range(start, start + 5)] * 5 + [99] * 4 for start in (10, 20)
    )
    rows = [(1, 100 + n, 0, 20, zone, zone) for n, zone in enumerate(device_zones)] + [
        (2, 0, 0, 8, z, z) for z in other_zones
    ]
    train_df = make_dataframe(
        spark,
        rows,
        "user_id long, from_lat int, from_lon int, hour int, to_lat int, to_lon int",
    )
    departure = make_dataframe(
        spark, [(1, 0, 0, 8)], "user_id long, from_lat int, from_lon int, hour int"
    )
    assert column(
        DestinationModel.fit(train_df).predict(departure), "predicted_lat"
    ) == [99]


def test_terrain_model_falls_back_to_coarser_cells_then_global_mean(spark):
    train_rows = [
        {"altitude": 10.0},
        {"altitude": 0.0},
        place(900) | {"altitude": 30.0},
        {"lat": -60, "altitude": 80.0},
    ]
    test_df = points(spark, [{}, place(900), place(30_000, 30_000), {"lon": -100}])
    predictions = TerrainModel.fit(points(spark, train_rows)).predict(test_df)
    assert column(predictions, "predicted_altitude", by="id") == [10, 30, 20, 40]


def test_altitude_imputation_beats_one_degree_cell_mean_baseline(spark, fleet_dir):
    points_df = read_table(spark, fleet_dir, "trip_points").where(has_position())
    train_altitude_expr = "if(trip_id % 10 = 0, NULL, nullif(altitude, 0)) AS seen"
    rows = points_df.selectExpr(
        "id", "floor(lat) AS row", "floor(lon) AS col", train_altitude_expr
    ).toPandas()
    rows["baseline"] = (
        rows.groupby(["row", "col"])["seen"]
        .transform("mean")
        .fillna(rows["seen"].mean())
    )
    result = learning.fill_missing_altitude(spark, fleet_dir).toPandas().merge(rows)
    errors = [
        (result["known_altitude"] - result[col]).abs().median()
        for col in ("predicted_altitude", "baseline")
    ]
    assert sorted(result["id"]) == sorted(rows["id"][rows["seen"].isna()])
    assert np.isfinite(result["predicted_altitude"]).all()
    assert errors[0] < 0.25 * errors[1]


def test_driving_style_clusters_are_compact_and_ordered_by_speed(spark, fleet_dir):
    devices = learning.driving_style_clusters(spark, fleet_dir).toPandas()
    features = devices[list(FEATURE_COLUMNS)]
    labels = devices["style_no"].to_numpy()
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(labels).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.sort_values("mean_speed").index) == [0, 1, 2]
    assert np.mean(distances.argmin(axis=1) == labels) > 0.99
    assert distances.min(axis=1).sum() < 0.5 * scaled.size


def test_anomalous_trips_are_flagged_with_correct_reason(spark):
    commute = [(0, 0), (2000, 0)]
    unusual_route = [(0, 0), (0, 3000)]
    rows = [
        row
        for day in range(15)
        for row in drive(day, day * DAY, commute, speed=10 + day % 3)
    ]
    rows += drive(101, 20 * DAY, unusual_route)
    rows += drive(102, 21 * DAY - 6 * HOUR, commute)
    rows += drive(103, 22 * DAY, commute, speed=35.0)
    courier_rows = [
        row
        for n in range(8)
        for row in drive(n, n * DAY, [(n * 900, 0), (n * 900, 900)], user_id=2)
    ]
    scored = habits.detect_anomalous_trips(
        points(spark, rows + courier_rows + drive(1, 0, commute, None, user_id=3))
    )
    assert scored.where("score >= 0").count() == 27
    flagged = scored.where("unusual").select("trip_id", "main_reason")
    assert_rows_equal(flagged, [(101, "route"), (102, "hour"), (103, "speed")])


def test_trips_reassigned_to_nearby_device_get_higher_anomaly_scores(spark, fleet_dir):
    points_df = read_table(spark, fleet_dir, "trip_points")
    trips = (
        track_endpoints(points_df)
        .selectExpr("user_id", "trip_id", "int(start_lat) AS town")
        .toPandas()
    )
    trips = trips.sort_values("trip_id")
    trips["neighbour"] = trips.groupby("town")["user_id"].shift(fill_value=0)
    reassigned = trips.iloc[::20].query("neighbour != 0 and neighbour != user_id")[
        ["trip_id", "neighbour"]
    ]
    joined = points_df.join(spark.createDataFrame(reassigned), "trip_id", "left")
    scored = habits.detect_anomalous_trips(
        joined.withColumn("user_id", coalesce("neighbour", "user_id"))
    ).toPandas()
    is_reassigned = scored["trip_id"].isin(reassigned["trip_id"])
    scores_higher = (
        scored["score"][is_reassigned].to_numpy()[:, None]
        > scored["score"][~is_reassigned].to_numpy()
    )
    assert scores_higher.mean() > 0.7


def test_cloned_devices_with_same_workplace_are_split_by_home_location(spark):
    work, shop, rows = (0, 0), (-400, 0), []
    for day, (vehicle, home) in product(range(3), {1: (500, 0), 2: (0, 500)}.items()):
        stops = [home, work, home] if vehicle == 1 else [home, work, shop, home]
        for leg, waypoints in enumerate(pairwise(stops)):
            rows += drive(
                100 * vehicle + 10 * day + leg,
                day * DAY + vehicle + leg * (5 - vehicle) * HOUR,
                waypoints,
            )
    single_vehicle_rows = [
        row | {"user_id": 2} for row in rows if row["trip_id"] >= 200
    ]
    result = vehicles.split_shared_addresses(points(spark, rows + single_vehicle_rows))
    assigned = result.selectExpr(
        "user_id", "trip_id div 100", "vehicle_no", "shared"
    ).distinct()
    assert_rows_equal(assigned, [(1, 1, 1, True), (1, 2, 2, True), (2, 2, 1, False)])


def test_splitting_shared_addresses_has_high_pairwise_precision_and_recall(
    spark, fleet_dir
):
    points_df = read_table(spark, fleet_dir, "trip_points")
    cloned_user_id = (
        points_df.groupBy("user_id").count().orderBy(desc("count")).first().user_id
    )
    single_vehicle_df = points_df.where(F.col("user_id") != cloned_user_id)
    ground_truth = (
        single_vehicle_df.selectExpr("trip_id", "user_id AS device")
        .distinct()
        .toPandas()
    )
    shared_address_df = single_vehicle_df.withColumn(
        "user_id", pmod(xxhash64("user_id"), lit(10))
    )
    result = (
        vehicles.split_shared_addresses(shared_address_df)
        .toPandas()
        .merge(ground_truth)
        .sort_values("start_ts")
    )

    def count_pairs(*keys):
        sizes = result.groupby(list(keys)).size()
        return (sizes * (sizes - 1)).sum()

    true_positives = count_pairs("user_id", "vehicle_no", "device")
    assert true_positives / count_pairs("user_id", "vehicle_no") > 0.9
    assert true_positives / count_pairs("device") > 0.8
    assert not (
        result["start_ts"]
        <= result.groupby(["user_id", "vehicle_no"])["end_ts"].shift()
    ).any()


def test_infers_street_grid_and_junctions_from_noisy_tracks(spark):
    rng = random.Random(1)
    streets = (0, 400, 800)
    rows = []
    lines = [[(y, -300), (y, 1100)] for y in streets] + [
        [(-300, x), (1100, x)] for x in streets
    ]
    for trip_id, waypoints in enumerate((lines + [line[::-1] for line in lines]) * 3):
        for row in drive(trip_id, 0, waypoints):
            spike = 3000 if row["t"] == 50 + trip_id else 0
            north = rng.gauss(spike, 3) * NORTH
            east = rng.gauss(0, 3) * EAST
            rows.append(row | {"lat": row["lat"] + north, "lon": row["lon"] + east})
    road_map = roads.infer_road_map(points(spark, rows))

    junctions = road_map.junctions.where("degree <> 2").toPandas()
    assert junctions["degree"].value_counts().to_dict() == {4: 9, 1: 12}
    for junction in junctions.query("degree == 4").to_dict("records"):
        assert (
            min(
                nearby_m(junction, place(*offset))
                for offset in product(streets, streets)
            )
            < 20
        )

    inferred_roads = road_map.roads.toPandas()
    vertices = pd.DataFrame(
        [
            v
            for line in inferred_roads["centre_line"]
            for v in json.loads(line)["coordinates"]
        ]
    )
    offsets_m = ((vertices - (20, 10)) / (EAST, NORTH)).to_numpy()
    assert np.abs(offsets_m[:, :, None] - streets).min(axis=(1, 2)).max() < 15
    assert inferred_roads["length_m"].sum() == pytest.approx(6 * 1400, rel=0.06)

    ends_expr = "if(forward, array(from_junction, to_junction), array(to_junction, from_junction)) AS ends"
    passages = (
        road_map.passages.join(road_map.roads, "road_id")
        .where("trip_id = 0")
        .selectExpr("passage_no", ends_expr)
    )
    path = column(passages, "ends", by="passage_no")
    assert len(path) >= 4
    assert all(edge[1] == next_edge[0] for edge, next_edge in pairwise(path))
    assert road_map.passages.select("trip_id").distinct().count() == 36


def test_motorway_trips_are_snapped_and_timed_and_parked_trip_is_unsnapped(spark):
    def make_motorway_trip(trip_id, start_s, step_s):
        return [
            place(165 * n) | {"trip_id": trip_id, "t": start_s + step_s * n}
            for n in range(200)
        ]

    rows = (
        make_motorway_trip(1, 0, 5)
        + make_motorway_trip(2, DAY, 5)
        + make_motorway_trip(3, 4 * HOUR, 10)
        + [{"trip_id": 4}] * 3
    )
    road_map = roads.infer_road_map(points(spark, rows))
    distances = road_map.passages.groupBy("trip_id", "status").agg(
        F.round(F.sum("driven_m"), -3)
    )
    assert_rows_equal(
        distances,
        [
            (1, "snapped", 33e3),
            (2, "snapped", 33e3),
            (3, "snapped", 33e3),
            (4, "unsnapped", None),
        ],
    )
    hourly = roads.travel_times(road_map).toPandas().groupby("hour_no").sum()
    assert list(hourly.index) == [8, 12]
    assert list(hourly["length_m"] / hourly["median_s"]) == pytest.approx(
        [33, 16.5], rel=0.01
    )
    assert list(hourly["length_m"] / hourly["typical_s"]) == pytest.approx(
        [33, 24.75], rel=0.01
    )


def test_road_map_covers_all_sample_tracks_with_connected_passages(spark, data_root):
    points_df = read_table(spark, f"{data_root}/sf0.01", "trip_points")
    passages = (
        learning.infer_road_map(spark, f"{data_root}/sf0.01")
        .orderBy("trip_id", "passage_no")
        .collect()
    )
    assert {row.trip_id for row in passages} == set(
        column(track_endpoints(points_df), "trip_id")
    )
    for previous, passage in pairwise(passages):
        if passage.passage_no > 1 and passage.status == "snapped":
            assert {previous.from_junction, previous.to_junction} & {
                passage.from_junction,
                passage.to_junction,
            }
