"""Complete hourly series: missing readings are estimated from the hours and days around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.operators.features import SERIES_KEY

#: Days before and after whose readings at the same hour tell what is usual.
DAYS_AROUND = 7


def every_hour(readings: DataFrame) -> DataFrame:
    """Each series with a row for every hour from its first to its last reading; missing ones are null."""
    following = F.lead("timestamp").over(Window.partitionBy(*SERIES_KEY).orderBy("timestamp"))
    until = F.coalesce(following - F.expr("interval 1 hour"), F.col("timestamp"))
    spread = readings.select(*SERIES_KEY, "timestamp", "valor", until.alias("__until")).select(
        *SERIES_KEY, F.explode(F.expr("sequence(timestamp, __until, interval 1 hour)")).alias("__hour"), "timestamp", "valor")
    return spread.select(*SERIES_KEY, F.col("__hour").alias("timestamp"),
                         F.when(F.col("__hour") == F.col("timestamp"), F.col("valor")).alias("valor"))


def fill_gaps(readings: DataFrame, days_around: int = DAYS_AROUND) -> DataFrame:
    """Every hour of each series with its reading, ``valor``, and an ``estimate`` made without it.

    ``readings`` has one row with a value for each ``estacion, magnitud, timestamp`` (full hours).  The
    estimate is halfway between two others: the line from the reading before to the one after, and the
    mean of the readings at the same hour of the days around.  At the ends of a series the nearest
    reading stands for the line; a single reading has no estimate.
    """
    hours = every_hour(readings)
    forward = Window.partitionBy(*SERIES_KEY).orderBy("timestamp")
    backward = Window.partitionBy(*SERIES_KEY).orderBy(F.col("timestamp").desc())
    same_hour = Window.partitionBy(*SERIES_KEY, F.hour("timestamp")).orderBy("timestamp")
    reading = F.when(F.col("valor").isNotNull(), F.struct("n", "valor"))
    # Every frame leaves out the row itself.  "Next" is "last so far" backwards, which takes one pass.
    nearest = lambda way: F.last(reading, ignorenulls=True).over(way.rowsBetween(Window.unboundedPreceding, -1))
    days = [same_hour.rowsBetween(-days_around, -1), same_hour.rowsBetween(1, days_around)]
    total = lambda f: sum((F.coalesce(f("valor").over(w), F.lit(0)) for w in days), F.lit(0))
    hours = hours.withColumn("n", F.row_number().over(forward)).withColumns(
        {"a": nearest(forward), "b": nearest(backward), "usual": F.try_divide(total(F.sum), total(F.count))})

    since, left = F.col("n") - F.col("a.n"), F.col("b.n") - F.col("n")
    line = F.coalesce((F.col("a.valor") * left + F.col("b.valor") * since) / (since + left), F.col("a.valor"), F.col("b.valor"))
    return hours.select(*SERIES_KEY, "timestamp", "valor", F.coalesce((line + F.col("usual")) / 2, line).alias("estimate"))
