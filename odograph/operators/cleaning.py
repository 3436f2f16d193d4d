"""Clean raw receiver reports and convert them to points.

A report is valid if it is a position report with a fix, is not stale and, when that filter is enabled,
has non-empty coordinates. Consecutive valid reports at the same position are then deduplicated.
The rules that check a single report are stateless and also work on streams.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    unix_seconds,
    when,
)

from odograph.functions.positions import non_zero
from odograph.functions.times import parse_iso, seconds_between
from odograph.operators.ordering import (
    OrderedGroups,
    last_non_null,
    group_and_sort,
    previous,
)
from odograph.operators.parsing import with_columns_no_pushdown
from odograph.operators.tracks import DEVICE_TRIP_KEYS

POINT_FIELDS = (
    "user_id",
    "seq",
    "trip_id",
    "lat",
    "lon",
    "altitude",
    "speed",
    "epoch_s",
)

# Rejection reasons in evaluation order, each mapped to the funnel stage of the reports that pass that rule.
STAGES = {
    "class": "position_reports",
    "bad_time": "well_formed",
    "no_fix": "with_fix",
    "stale": "fresh",
    "empty": "located",
    "duplicate": "points",
}

# Defaults that a device uses for settings missing from its config.
CONFIG_DEFAULTS = {
    "max_drift_s": 5.0,
    "filter_empty_records": False,
    "shutdown_timer_s": 10,
    "topic": "MyTopic",
}


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning settings, defaulting to those of a standard unit. Either may be a column, to vary by device."""

    max_drift_s: float | Column = 5.0
    filter_empty: bool | Column = True


STANDARD_RULES = CleaningRules()


def configured_rules() -> CleaningRules:
    """Return per-device rules that read the columns added by ``with_settings``."""
    return CleaningRules(col("max_drift_s"), col("filter_empty_records"))


def is_position_report() -> Column:
    """Check whether the report is TPV (time, position, velocity), the only class that contains a position."""
    return expr("report_class <=> 'TPV'")


def has_fix() -> Column:
    """Check whether the report has a 2D fix (mode 2, no altitude) or a 3D fix (mode 3)."""
    return expr("fix_mode IS NOT NULL AND fix_mode > 1")


def is_online() -> Column:
    """Check whether the device is on its home network, defaulting to true when not reported."""
    return coalesce("is_online", lit(True))


def drift_s() -> Column:
    """Return the seconds from a report's fix to its receipt; negative if the device's clock is behind."""
    return seconds_between("fixed_at", "received_at")


def with_fix_instant(reports: DataFrame) -> DataFrame:
    """Add ``fixed_at``, the parsed ``fix_time``."""
    return with_columns_no_pushdown(reports, fixed_at=parse_iso(col("fix_time")))


def position_reports(reports: DataFrame) -> DataFrame:
    return reports.where(is_position_report())


def with_fix(reports: DataFrame) -> DataFrame:
    return reports.where(has_fix())


def drop_stale_reports(
    reports: DataFrame, max_drift_s: float | Column = STANDARD_RULES.max_drift_s
) -> DataFrame:
    """Drop reports that were delayed in the receiver's buffer or have no parseable timestamp."""
    return with_fix_instant(reports).where(drift_s() < max_drift_s)


def fill_defaults(reports: DataFrame) -> DataFrame:
    """Fill missing measurements with 0."""
    return reports.withColumns(
        {name: coalesce(name, lit(0.0)) for name in ("lat", "lon", "alt", "speed")}
    )


def drop_empty(reports: DataFrame, enabled: bool | Column = True) -> DataFrame:
    return reports.where(~lit(enabled) | non_zero())


def filter_valid_reports(
    reports: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    located_reports = drop_empty(
        with_fix(position_reports(reports)), rules.filter_empty
    )
    return fill_defaults(drop_stale_reports(located_reports, rules.max_drift_s))


def to_points(valid_reports: DataFrame) -> DataFrame:
    """Add the point columns to valid reports."""
    point_columns = {
        "altitude": col("alt"),
        "epoch_s": unix_seconds("fixed_at"),
        "is_online": is_online(),
    }
    return valid_reports.withColumns(point_columns)


def drop_consecutive_duplicates(points: OrderedGroups) -> OrderedGroups:
    """Drop rows with exactly the same position as the previous row: A, A, B, A becomes A, B, A."""
    lagged = points.along(_lat=previous("lat"), _lon=previous("lon"))
    return lagged.where("NOT (lat <=> _lat AND lon <=> _lon)").drop("_lat", "_lon")


def client_runs(reports: DataFrame) -> OrderedGroups:
    """Group reports by client run (device and trip), in the order they were read."""
    return group_and_sort(reports, DEVICE_TRIP_KEYS, ["seq"])


def clean(reports: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Filter and deduplicate ``reports`` into points, with the input columns plus ``POINT_FIELDS``."""
    return _clean_runs(client_runs(reports), rules)


def clean_by_config(reports: DataFrame, configs: DataFrame) -> DataFrame:
    """Like ``clean``, but use each device's configured drift limit and empty-coordinate filter."""
    setting_names = ("max_drift_s", "filter_empty_records")
    runs = client_runs(reports).transform(
        lambda df: with_settings(df, configs, *setting_names)
    )
    return _clean_runs(runs, configured_rules()).drop(*setting_names)


def with_settings(df: DataFrame, configs: DataFrame, *setting_names: str) -> DataFrame:
    """Add the named settings for each row's device, falling back to their defaults.

    Spark broadcasts the configs when they are small and otherwise splits partitions skewed by high-volume devices.
    """
    joined = df.join(configs.select("user_id", *setting_names), "user_id", "left")
    return joined.withColumns(
        {name: coalesce(name, lit(CONFIG_DEFAULTS[name])) for name in setting_names}
    )


def first_failed_rule(rules: CleaningRules = STANDARD_RULES) -> Column:
    """Return the first stateless rule that a report fails, or null if it is valid. Requires ``fixed_at``."""
    return (
        when(~is_position_report(), "class")
        .when(expr("fix_time IS NOT NULL AND fixed_at IS NULL"), "bad_time")
        .when(~has_fix(), "no_fix")
        .when(isnull("fixed_at") | (drift_s() >= rules.max_drift_s), "stale")
        .when(lit(rules.filter_empty) & ~coalesce(non_zero(), lit(False)), "empty")
    )


def with_rejection_reason(
    reports: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Add ``fixed_at`` and ``reason``: the first rule that a report fails, or null if it becomes a point."""
    valid_position = when(
        isnull("reason"), expr("struct(nvl(lat, 0) AS lat, nvl(lon, 0) AS lon)")
    )
    duplicate_reason = when(valid_position == col("_accepted_before"), "duplicate")
    return (
        client_runs(reports)
        .transform(with_fix_instant)
        .with_columns(reason=first_failed_rule(rules))
        .along(_accepted_before=last_non_null(valid_position, before=True))
        .own_rows()
        .withColumn("reason", coalesce("reason", duplicate_reason))
        .drop("_accepted_before")
    )


def funnel(reports: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Count the reports remaining after each rule per device, to show where a unit's fixes are rejected."""
    stage_counts = [
        count_if(isnull("reason") | ~col("reason").isin(list(STAGES)[:stage_no])).alias(
            stage
        )
        for stage_no, stage in enumerate(STAGES.values(), start=1)
    ]
    return (
        with_rejection_reason(reports, rules)
        .groupBy("user_id")
        .agg(count("*").alias("reports"), *stage_counts)
    )


def _clean_runs(runs: OrderedGroups, rules: CleaningRules) -> DataFrame:
    return drop_consecutive_duplicates(
        runs.transform(lambda df: to_points(filter_valid_reports(df, rules)))
    ).own_rows()
