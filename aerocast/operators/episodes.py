"""Pollution episodes: high readings that hang together in time and place.

The high readings of one series are first folded into unbroken runs of hours.  Two runs are linked
exactly if some reading of one is linked to a reading of the other, so the graph search works on runs,
of which there are far fewer than readings, however long an episode lasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.operators.features import SERIES_KEY
from aerocast.operators.graph import connected_components
from aerocast.operators.spatial import radius_join
from aerocast.session import materialize

def _hour_after(timestamp: str | Column) -> Column:
    return F.timestamp_add("HOUR", F.lit(1), timestamp)


def high_readings(readings: DataFrame, factor: float = 2.0) -> DataFrame:
    """Readings above ``factor`` times the mean of their station and magnitude."""
    means = readings.groupBy(*SERIES_KEY).agg(F.avg("valor").alias("__mean"))
    return readings.join(means, list(SERIES_KEY)).where(F.col("valor") > factor * F.col("__mean")).drop("__mean")


def unbroken_runs(readings: DataFrame) -> DataFrame:
    """Readings of a series at most one hour apart, as one row: ``first, last, readings, peak``."""
    series = Window.partitionBy(*SERIES_KEY).orderBy("timestamp")
    begins = F.coalesce(F.col("timestamp") > _hour_after(F.lag("timestamp").over(series)), F.lit(True))
    marked = readings.withColumn("__begin", F.when(begins, F.col("timestamp")))
    return marked.withColumn("first", F.max("__begin").over(series)).groupBy(*SERIES_KEY, "first").agg(
        F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("readings"), F.max("valor").alias("peak"))


def _links(runs: DataFrame, stations: DataFrame, reach: float) -> DataFrame:
    """Pairs of runs of one magnitude at stations within reach, at most one hour apart."""
    near = radius_join(stations, stations.withColumnRenamed("estacion", "other"), reach, right_key="other").where("estacion < other")
    # Runs meet by calendar day; a pair counts on the day on which the later one begins.
    days = F.explode(F.sequence(F.to_date("first"), F.to_date(_hour_after("last"))))
    a = runs.select("magnitud", "estacion", "run", "first", "last", days.alias("day"))
    b = a.select("magnitud", F.col("estacion").alias("other"), F.col("run").alias("run_b"), F.col("first").alias("first_b"),
                 F.col("last").alias("last_b"), "day")
    pairs = a.join(near, "estacion").join(b, ["magnitud", "other", "day"])
    touching = (F.col("first_b") <= _hour_after("last")) & (F.col("first") <= _hour_after("last_b"))
    return pairs.where(touching & (F.col("day") == F.to_date(F.greatest("first", "first_b")))).select("run", "run_b")


def pollution_episodes(readings: DataFrame, stations: DataFrame, reach: float = 5000.0, factor: float = 2.0) -> DataFrame:
    """One row for each episode: its start, end, extent and peak.

    ``readings`` has ``estacion, magnitud, timestamp, valor``; ``stations`` has ``estacion, st_x, st_y``.
    High readings of one magnitude belong together if they are at most one hour apart at the same
    station or at stations within ``reach`` metres, directly or through others.  Stations without
    coordinates have no neighbours.  ``estacion`` is the lowest code among the stations where it began.
    """
    # Runs are named so that the smallest of an episode is where and when it began.
    runs = materialize(unbroken_runs(high_readings(readings, factor)).withColumn("run", F.struct("magnitud", "first", "estacion")))
    groups = connected_components(_links(runs, stations, reach), "run", "run_b").withColumnRenamed("node", "run")
    start = F.coalesce("component", "run")
    return runs.join(groups, "run", "left").groupBy(start.alias("start")).agg(
        F.max("last").alias("last_hour"), F.count_distinct("estacion").alias("stations"),
        F.sum("readings").alias("readings"), F.max("peak").alias("peak"),
    ).select("start.magnitud", F.col("start.first").alias("first_hour"), "start.estacion", "last_hour", "stations", "readings", "peak")
