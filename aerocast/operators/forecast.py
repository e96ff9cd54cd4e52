"""Forecasts of a series for several hours ahead.

Each series has a usual value for every hour of the day.  What a reading differs from it fades over the
next hours, so the forecast for an hour is its usual value plus a share of the present difference and
of the last day's.  The shares of each series and distance are least-squares fits, computed as
grouped sums over all series at once; no model is trained series by series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.operators.features import SERIES_KEY

KEY = list(SERIES_KEY)


def usual_values(rows: DataFrame) -> DataFrame:
    """One row for each series: ``usual``, the mean reading by hour of the day, and the overall ``mean``."""
    by_hour = rows.groupBy(*KEY, F.hour("timestamp").alias("hour")).agg(F.avg("valor").alias("level"), F.count("valor").alias("n"))
    return by_hour.groupBy(*KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "level"))).alias("usual"),
        (F.sum(F.col("level") * F.col("n")) / F.sum("n")).alias("mean"))


def _usual(timestamp: str) -> Column:
    return F.coalesce(F.try_element_at("usual", F.hour(timestamp)), F.col("mean"))


def origins(rows: DataFrame, usual: DataFrame, horizons: int) -> DataFrame:
    """Each row once for every distance: ``horizon``, ``target`` hour, its ``expected`` value and how far the
    present reading (``now_off``) and the mean of the last day (``day_off``) differ from the usual."""
    return (rows.join(usual, KEY)
            .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizons))))
            .withColumn("target", F.timestamp_add("HOUR", F.col("horizon"), F.col("timestamp")))
            .select(*KEY, "timestamp", "valor", "horizon", "target", _usual("target").alias("expected"),
                    (F.col("valor") - _usual("timestamp")).alias("now_off"), (F.col("valor_roll24") - F.col("mean")).alias("day_off")))


def with_outcome(starts: DataFrame, rows: DataFrame) -> DataFrame:
    """Adds ``outcome``, the reading at the target hour; rows without one go."""
    found = rows.select(*KEY, F.col("timestamp").alias("target"), F.col("valor").alias("outcome"))
    return starts.join(found, [*KEY, "target"])


def fit_shares(rows: DataFrame, usual: DataFrame, horizons: int) -> DataFrame:
    """``now_share`` and ``day_share`` for each series and distance, fitted within ``rows`` alone."""
    pairs = with_outcome(origins(rows, usual, horizons), rows)
    now, day, off = F.col("now_off"), F.col("day_off"), F.col("outcome") - F.col("expected")
    sums = pairs.groupBy(*KEY, "horizon").agg(
        F.avg(now * now).alias("nn"), F.avg(now * day).alias("nd"), F.avg(day * day).alias("dd"),
        F.avg(now * off).alias("no"), F.avg(day * off).alias("do"))
    det = F.col("nn") * F.col("dd") - F.col("nd") * F.col("nd")
    # Two differences that move together can't be told apart; the present one then counts alone.
    both = det > 1e-9 * F.col("nn") * F.col("dd")
    alone = F.when(F.col("nn") > 0, F.col("no") / F.col("nn")).otherwise(0.0)
    return sums.select(
        *KEY, "horizon",
        F.when(both, F.try_divide(F.col("no") * F.col("dd") - F.col("do") * F.col("nd"), det)).otherwise(alone).alias("now_share"),
        F.when(both, F.try_divide(F.col("do") * F.col("nn") - F.col("no") * F.col("nd"), det)).otherwise(0.0).alias("day_share"))


def forecast(starts: DataFrame, shares: DataFrame) -> DataFrame:
    """Adds ``y_pred`` to :func:`origins`; never null or negative."""
    share = lambda name: F.coalesce(name, F.lit(0.0))
    value = F.col("expected") + share("now_share") * F.col("now_off") + share("day_share") * F.col("day_off")
    return starts.join(shares, [*KEY, "horizon"], "left").withColumn("y_pred", F.greatest(value, F.lit(0.0)))


def day_ahead(split: DataFrame, horizons: int = 24) -> DataFrame:
    """Forecasts from the last hour of each series, with the error to expect at each distance.

    ``split`` holds feature rows marked ``train`` or ``test``.  Forecasts use all of them.  The expected
    error is that of forecasts made at the test rows by shares fitted on the training rows alone;
    ``rmse_last`` is the error of repeating the reading of the origin.  Both are null where no test row
    has another one exactly that far ahead.
    """
    usual = usual_values(split)
    last = split.groupBy(*KEY).agg(F.max_by(F.struct("timestamp", "valor", "valor_roll24"), "timestamp").alias("last")).select(*KEY, "last.*")
    ahead = forecast(origins(last, usual, horizons), fit_shares(split, usual, horizons))

    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    earlier = usual_values(train)
    tried = with_outcome(forecast(origins(test, earlier, horizons), fit_shares(train, earlier, horizons)), test)
    rmse = lambda guess: F.sqrt(F.avg((F.col("outcome") - F.col(guess)) ** 2))
    errors = tried.groupBy(*KEY, "horizon").agg(
        F.count(F.lit(1)).alias("n_test"), rmse("y_pred").alias("rmse"), rmse("valor").alias("rmse_last"))
    return ahead.join(errors, [*KEY, "horizon"], "left").select(
        *KEY, "horizon", F.col("target").alias("timestamp"), "y_pred", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        "rmse", "rmse_last")
