"""Receiver health and connectivity metrics computed from raw reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, min_by, when

from odograph.functions.times import seconds_between, utc_date
from odograph.operators import cleaning
from odograph.operators.cleaning import STANDARD_RULES, has_fix, is_position_report
from odograph.operators.ordering import group_and_sort, aggregate_over_group
from odograph.operators.quantiles import (
    OCCURRENCES,
    histogram,
    sum_occurrences_where,
    percentiles,
)
from odograph.operators.tracks import DEVICE_KEYS, DEVICE_TRIP_KEYS, runs


def daily_quality(
    reports: DataFrame, max_drift_s: float = STANDARD_RULES.max_drift_s
) -> DataFrame:
    """Compute report counts by fix mode, stale report counts and median drift per device and UTC day."""
    is_position = is_position_report()
    modes = {
        "no_fix": ~has_fix(),
        "fix_2d": col("fix_mode") == 2,
        "fix_3d": col("fix_mode") >= 3,
    }
    reports_with_drift = cleaning.with_fix_instant(reports).withColumns(
        {
            "dt": utc_date("received_at"),
            "drift_s": when(is_position, cleaning.drift_s()),
        }
    )
    day_keys = ["user_id", "dt"]
    counts = histogram(
        reports_with_drift,
        day_keys,
        "drift_s",
        *(count_if(is_position & mode).alias(name) for name, mode in modes.items()),
    )
    return percentiles(
        counts,
        day_keys,
        "drift_s",
        {"median_drift_s": 50},
        F.sum(OCCURRENCES).alias("reports"),
        *(F.sum(name).alias(name) for name in modes),
        sum_occurrences_where(col("drift_s") >= max_drift_s).alias("stale"),
    ).select(*day_keys, "reports", *modes, "stale", "median_drift_s")


def time_to_first_fix(reports: DataFrame) -> DataFrame:
    """Compute the elapsed time and number of reports before each client run's first fix."""
    fix_seq = when(is_position_report() & has_fix(), col("seq"))
    started_at = min_by("received_at", "seq")
    first_fix_at = min_by("received_at", "fix_seq")
    return (
        cleaning.client_runs(
            reports.select(
                *DEVICE_TRIP_KEYS, "seq", "received_at", fix_seq.alias("fix_seq")
            )
        )
        .along(first_fix_seq=aggregate_over_group(F.min, "fix_seq"))
        .rows.groupBy(*DEVICE_TRIP_KEYS)
        .agg(
            started_at.alias("started_at"),
            F.min("fix_seq").alias("first_fix_seq"),
            seconds_between(started_at, first_fix_at).alias("wait_s"),
            count_if(expr("first_fix_seq IS NULL OR seq < first_fix_seq")).alias(
                "reports_before"
            ),
        )
    )


def offline_stretches(reports: DataFrame) -> DataFrame:
    """Return each period a device spent off its home network, with the number of fixes accumulated during it."""
    is_offline = col("in_run")
    history = group_and_sort(
        reports.withColumn("is_fix", is_position_report() & has_fix()),
        DEVICE_KEYS,
        ["seq"],
    )
    return (
        runs(history, ~cleaning.is_online())
        .groupBy("user_id", col("run_start").alias("first_seq"))
        .agg(
            F.max(when(is_offline, col("seq"))).alias("last_seq"),
            min_by("received_at", "seq").alias("left_at"),
            F.max(when(~is_offline, col("received_at"))).alias("back_at"),
            count_distinct(when(is_offline, col("trip_id"))).alias("trips"),
            count_if(is_offline & col("is_fix")).alias("fixes"),
        )
    )
