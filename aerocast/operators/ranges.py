"""Ranges for forecasts, taken from the errors that a station's earlier forecasts had."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.operators.features import SERIES_KEY
from aerocast.operators.monitoring import LOG_COLUMNS


def past_error_ranges(rows: DataFrame, days: int, least: int) -> DataFrame:
    """The 5th and 95th percentile, ``low`` and ``high``, of the errors logged in the ``days`` before each run.

    Runs with fewer than ``least`` past errors are absent.
    """
    def judge(group: pd.DataFrame) -> pd.DataFrame:
        known = group[group["error"].notna()].sort_values("created_at")
        times, errors = known["created_at"].to_numpy(), known["error"].to_numpy()
        runs = group.loc[group["period"] == group["own"], "created_at"].drop_duplicates()
        found = []
        for run, first, end in zip(runs, np.searchsorted(times, runs.to_numpy() - np.timedelta64(days, "D")), np.searchsorted(times, runs.to_numpy())):
            n = end - first
            if n >= least:
                low, high = (n + 19) // 20 - 1, (19 * n + 19) // 20 - 1
                ranked = np.partition(errors[first:end], [low, high])
                found.append((*group.loc[group.index[0], list(SERIES_KEY)], run, ranked[low], ranked[high]))
        return pd.DataFrame(found, columns=[*SERIES_KEY, "created_at", "low", "high"])

    # A row counts in its own period of that many days and in the next, so that no task holds a whole series.
    own = F.floor(F.unix_date(F.to_date("created_at")) / days)
    errors = rows.select(*SERIES_KEY, "created_at", (F.col("y_real") - F.col("y_pred")).alias("error"), own.alias("own"))
    periods = errors.withColumn("period", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    return periods.groupBy(*SERIES_KEY, "period").applyInPandas(
        judge, "estacion bigint, magnitud int, created_at timestamp_ntz, low double, high double")


def forecast_ranges(log: DataFrame, days: int = 30, least: int = 100) -> DataFrame:
    """Each distinct row of the log with the range that should hold its reading nine times out of ten.

    ``lower`` and ``upper`` are the forecast plus the 5th and 95th percentile of the errors that the same
    station and magnitude logged in the ``days`` before the row's own run; null after fewer than
    ``least`` errors.  ``inside`` tells whether the reading fell into the range, null if either is missing.
    """
    number = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    rows = log.select(*LOG_COLUMNS[:4], number("y_real"), number("y_pred")).distinct()
    ranged = rows.join(past_error_ranges(rows, days, least), [*SERIES_KEY, "created_at"], "left").withColumns(
        {"lower": F.col("y_pred") + F.col("low"), "upper": F.col("y_pred") + F.col("high")})
    return ranged.select(*LOG_COLUMNS, "lower", "upper", F.when(
        F.col("lower").isNotNull() & F.col("y_real").isNotNull(), F.col("y_real").between(F.col("lower"), F.col("upper"))).alias("inside"))
