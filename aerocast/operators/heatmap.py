"""Pollution maps: readings spread over the squares around their stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.operators.spatial import planar_distance
from aerocast.session import materialize

SQUARE_M = 500.0
REACH_M = 3000.0
FADE_M = 1000.0


def squares_in_reach(stations: DataFrame, square: float = SQUARE_M, reach: float = REACH_M) -> DataFrame:
    """``estacion, cell_x, cell_y, dist_m`` for every square whose centre is within ``reach`` of a station.

    ``stations`` has ``estacion, st_x, st_y`` in metres; stations without coordinates reach nothing.
    """
    cells = lambda c: F.sequence(F.floor((F.col(c) - reach) / square), F.floor((F.col(c) + reach) / square))
    centre = lambda c: (F.col(c) + 0.5) * square
    located = stations.where(F.col("st_x").isNotNull() & F.col("st_y").isNotNull())
    return (located.withColumn("cell_x", F.explode(cells("st_x"))).withColumn("cell_y", F.explode(cells("st_y")))
            .withColumn("dist_m", planar_distance(F.col("st_x"), F.col("st_y"), centre("cell_x"), centre("cell_y")))
            .where(F.col("dist_m") <= reach).select("estacion", "cell_x", "cell_y", "dist_m"))


def pollution_map(readings: DataFrame, stations: DataFrame, square: float = SQUARE_M, reach: float = REACH_M,
                  fade: float = FADE_M) -> DataFrame:
    """Each magnitude and hour on a grid of squares, also between the stations.

    ``readings`` has one ``valor`` for each ``estacion, magnitud, timestamp``.  A square's value is the mean
    of the readings that reach it, weighted by ``exp(-distance / fade)``; ``stations`` counts them and
    ``nearest_m`` is the distance of the closest.  Squares out of reach have no row.
    """
    cells = materialize(squares_in_reach(stations, square, reach).withColumn("weight", F.exp(-F.col("dist_m") / fade)))
    values = readings.select("estacion", "magnitud", "timestamp", "valor").join(cells, "estacion")
    mean = F.sum(F.col("valor") * F.col("weight")) / F.sum("weight")
    # Rounding must not lift a mean over the readings that it is made of.
    return values.groupBy("magnitud", "timestamp", "cell_x", "cell_y").agg(
        F.least(F.greatest(mean, F.min("valor")), F.max("valor")).alias("valor"),
        F.count(F.lit(1)).alias("stations"), F.min("dist_m").alias("nearest_m"))
