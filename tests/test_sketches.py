import numpy as np
import pandas as pd

from odograph.plans import traffic, traffic_sql
from tests.comparison import collect_sorted_rows, sql_result


def test_approx_speed_percentiles_are_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    moving = pd.read_parquet(
        f"{data_dir}/trip_points.parquet", columns=["ts", "speed"]
    ).query("speed >= 0.5")
    speeds_by_day = dict(list(moving["speed"].groupby(moving["ts"].dt.date)))
    result = collect_sorted_rows(traffic.approx_speed_percentiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (day, len(speeds)) for day, speeds in speeds_by_day.items()
    ]
    for day, _, *estimates in result:
        for quantile, estimate in zip((0.5, 0.85, 0.99), estimates, strict=True):
            assert (
                np.mean(speeds_by_day[day] < estimate) - 0.005
                <= quantile
                <= np.mean(speeds_by_day[day] <= estimate) + 0.005
            )


def test_approx_weekly_coverage_is_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = collect_sorted_rows(sql_result(data_dir, traffic_sql.EXACT_WEEKLY_COVERAGE))
    for approx_row, exact_row in zip(
        collect_sorted_rows(traffic.approx_weekly_coverage(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert np.allclose(approx_row[2:], exact_row[2:], rtol=0.05, atol=0)
