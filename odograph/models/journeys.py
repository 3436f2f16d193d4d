"""Predict a journey's duration and destination from historical journeys.

Both models are lookup tables aggregated by device, location and time of day. The tables grow with the fleet
and are applied with joins, so only two regression coefficients are collected to the driver.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    regr_slope,
    row_number,
    sequence,
    struct,
)

from odograph.functions.geodesy import geodesic_m
from odograph.functions.times import solar_time_of_day
from odograph.operators.joins import join_lookup
from odograph.operators.tracks import track_endpoints, with_endpoint_zones
from odograph.workspace import checkpoint_dataframe

_ORIGIN = ("from_lat", "from_lon")
_DESTINATION = ("to_lat", "to_lon")
_CONTEXT_COLUMNS = ("user_id", *_ORIGIN, "hour")


def extract_journeys(points: DataFrame, min_distance_m: float = 200) -> DataFrame:
    """Return tracks whose endpoints are at least ``min_distance_m`` apart, with zones and local departure ``hour``."""
    tracks = with_endpoint_zones(track_endpoints(points)).withColumns(
        {
            "direct_m": geodesic_m("start_lat", "start_lon", "end_lat", "end_lon"),
            "hour": solar_time_of_day("start_ts", "start_lon").cast("int"),
        }
    )
    return checkpoint_dataframe(tracks).where(col("direct_m") >= min_distance_m)


def split_train_test(
    journeys: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split journeys into a training set that starts before ``cutoff`` and a test set with the rest."""
    is_before_cutoff = col("start_ts") < cutoff
    return journeys.where(is_before_cutoff), journeys.where(~is_before_cutoff)


@dataclass(frozen=True)
class DurationModel:
    """A power law in the direct distance, with multiplicative effects for hour, route and device.

    Each effect is the median residual after the previous effects, which makes it robust to a few trips
    with long waits. Effects estimated from few journeys are shrunk towards 1.
    """

    intercept: float
    slope: float
    effects: tuple[tuple[list[str], DataFrame], ...] = ()

    FACTORS = (["hour"], [*_ORIGIN, *_DESTINATION], ["user_id"])
    PRIOR_JOURNEYS = 2
    # Assume urban traffic speed when there is no training data.
    FALLBACK_SPEED = 10.0

    @classmethod
    def fit(cls, history: DataFrame) -> Self:
        log_duration = log("duration_s")
        log_distance = log("direct_m")
        slope = least(
            greatest(
                coalesce(regr_slope(log_duration, log_distance), lit(1.0)), lit(0.0)
            ),
            lit(1.0),
        )
        intercept = coalesce(
            avg(log_duration) - slope * avg(log_distance), -log(lit(cls.FALLBACK_SPEED))
        )
        model = cls(*history.agg(intercept, slope).first())
        for keys in cls.FACTORS:
            shrinkage = count("*") / (count("*") + cls.PRIOR_JOURNEYS)
            effect = (
                percentile_approx(log_duration - col("_log_s"), 0.5, 1000) * shrinkage
            )
            table = checkpoint_dataframe(
                model._with_log_seconds(history)
                .groupBy(*keys)
                .agg(effect.alias("_effect"))
            )
            model = cls(model.intercept, model.slope, (*model.effects, (keys, table)))
        return model

    def predict(self, journeys: DataFrame) -> DataFrame:
        """Add ``predicted_s`` using only the device, departure hour, origin and destination."""
        return self._with_log_seconds(journeys).select(
            *journeys.columns, exp("_log_s").alias("predicted_s")
        )

    def _with_log_seconds(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("_log_s", self.intercept + self.slope * log("direct_m"))
        for keys, table in self.effects:
            df = df.join(table, keys, "left").withColumn(
                "_log_s", expr("_log_s + nvl(_effect, 0)")
            )
            df = df.drop("_effect")
        return df


@dataclass(frozen=True)
class DestinationModel:
    """A weighted voting model: each context matching a departure votes for destinations by historical frequency."""

    votes: DataFrame

    # The keys on which a historical journey must match the departure, and the weight of that match.
    CONTEXTS = (
        (("user_id", *_ORIGIN, "hour div 4"), 1.0),
        (("user_id", *_ORIGIN), 1.0),
        (("user_id", "hour div 4"), 1.0),
        (("user_id",), 1.0),
        (_ORIGIN, 0.25),
    )

    @classmethod
    def fit(cls, history: DataFrame) -> Self:
        # Each journey suggests a return journey, so add its reverse with an unknown hour.
        swapped_endpoints = dict(
            zip(
                (*_ORIGIN, *_DESTINATION),
                map(col, (*_DESTINATION, *_ORIGIN)),
                strict=True,
            )
        )
        augmented = history.unionByName(
            history.withColumns({**swapped_endpoints, "hour": lit(None)})
        )
        counts = (
            augmented.select(cls._contexts(), *_DESTINATION)
            .groupBy("context", "weight", *_DESTINATION)
            .count()
        )
        totals = counts.groupBy("context").agg(F.sum("count").alias("total"))
        vote = expr("weight * count / (total + 1) AS vote")
        return cls(
            checkpoint_dataframe(
                join_lookup(counts, totals, ["context"]).select(
                    "context", *_DESTINATION, vote
                )
            )
        )

    def predict(self, departures: DataFrame) -> DataFrame:
        """Add the destination zone (``predicted_lat``, ``predicted_lon``) using only the device and first point."""
        queries = checkpoint_dataframe(
            departures.select(*_CONTEXT_COLUMNS).distinct()
        ).select("*", self._contexts())
        predictions = (
            self._contenders(queries)
            .select("*", self._contexts())
            .join(self.votes, ["context", *_DESTINATION])
            .groupBy(*_CONTEXT_COLUMNS, *_DESTINATION)
            .agg(F.round(F.sum("vote"), 9).alias("score"))
            .groupBy(*_CONTEXT_COLUMNS)
            .agg(F.max(struct("score", *_DESTINATION)).alias("guess"))
        )
        return join_lookup(departures, predictions, _CONTEXT_COLUMNS, "left").select(
            *departures.columns,
            coalesce("guess.to_lat", "from_lat").alias("predicted_lat"),
            coalesce("guess.to_lon", "from_lon").alias("predicted_lon"),
        )

    def _contenders(self, queries: DataFrame) -> DataFrame:
        """Return the candidate destinations that could score highest for each query, excluding the origin.

        The top score is at least the largest single vote, so one of its votes is at least that value divided
        by the number of contexts. Votes are bucketed by power of two, so the join prunes the smaller ones.
        """
        is_not_origin = expr("from_lat <> to_lat OR from_lon <> to_lon")
        # Keep the top two destinations per context, since at most one of them is the origin.
        rank = row_number().over(
            Window.partitionBy("context").orderBy(desc("vote"), *_DESTINATION)
        )
        top_votes = self.votes.withColumn("rank", rank).where("rank <= 2")
        min_exponent = floor(log2(F.max("vote") / (len(self.CONTEXTS) + 1))).alias(
            "needed"
        )
        return (
            queries.join(top_votes, "context")
            .where(is_not_origin)
            .groupBy(*_CONTEXT_COLUMNS)
            .agg(min_exponent)
            .withColumn("power", explode(sequence("needed", lit(0))))
            .select("*", self._contexts())
            .join(
                self.votes.withColumn("power", floor(log2("vote"))),
                ["context", "power"],
            )
            .where(is_not_origin)
            .select(*_CONTEXT_COLUMNS, *_DESTINATION)
            .distinct()
        )

    @classmethod
    def _contexts(cls) -> Column:
        structs = (
            f"struct(xxhash64({index}, {', '.join(keys)}) AS context, {weight}D AS weight)"
            for index, (keys, weight) in enumerate(cls.CONTEXTS)
        )
        return expr(f"inline(array({', '.join(structs)}))")
