"""Time-series features of each station series.

A series is one ``(estacion, magnitud)`` ordered by ``timestamp``.  Lags and
rolling statistics count rows of the series, not hours, so gaps are not
filled.  Every window below shares the same partitioning and ordering, so
the whole feature table costs one exchange and one sort.  A series covers a
bounded span of hourly readings (months of history), which bounds the rows
a single window partition holds however many stations the data has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.timefmt import calendar_columns, cyclical_columns
from aerocast.operators.cleaning import filter_non_negative

LAGS = (1, 2, 3, 4, 6, 12, 24)
ROLLING = (3, 6, 12, 24)
SERIES_KEY = ("estacion", "magnitud")

# The 28 model inputs, in the order the model consumes them.
MODEL_INPUTS = [
    "VV", "DV", "T", "HR", "PB", "P", "hour_sin", "hour_cos", "month_sin", "month_cos",
    "weekend", "valor_lag1", "valor_lag3", "valor_lag12", "valor_lag24", "valor_roll3",
    "valor_roll12", "valor_roll24", "valor_std3", "valor_std6", "valor_std12", "valor_std24",
    "valor_diff1", "valor_diff24", "VV_lag1", "DV_lag1", "dow_sin", "dow_cos",
]

LAG_COLUMNS = [f"valor_lag{k}" for k in LAGS] + ["VV_lag1", "DV_lag1"]
ROLL_COLUMNS = [f"valor_roll{k}" for k in ROLLING]
STD_COLUMNS = [f"valor_std{k}" for k in ROLLING]
DIFF_COLUMNS = ["valor_diff1", "valor_diff24"]
CALENDAR_EXTRA = ["day_of_week", "weekend", "hour_sin", "hour_cos", "month_sin", "month_cos",
                  "dow_sin", "dow_cos"]


def series_window(keys=SERIES_KEY, order: str = "timestamp") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def lag_columns(keys=SERIES_KEY) -> dict:
    w = series_window(keys)
    cols = {f"valor_lag{k}": F.lag("valor", k).over(w) for k in LAGS}
    cols["VV_lag1"] = F.lag("VV", 1).over(w)
    cols["DV_lag1"] = F.lag("DV", 1).over(w)
    return cols


def rolling_columns(keys=SERIES_KEY, value: str = "valor") -> dict:
    """Mean and sample deviation of the ``k`` rows before each row, null until ``k`` exist."""
    w = series_window(keys)
    cols = {}
    for k in ROLLING:
        frame = w.rowsBetween(-k, -1)
        full = F.count(value).over(frame) == k
        cols[f"valor_roll{k}"] = F.when(full, F.avg(value).over(frame))
    for k in ROLLING:
        frame = w.rowsBetween(-k, -1)
        full = F.count(value).over(frame) == k
        cols[f"valor_std{k}"] = F.when(full, F.stddev_samp(value).over(frame))
    return cols


def lag_features(df: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """Add ``valor_lag{1,2,3,4,6,12,24}``, ``VV_lag1`` and ``DV_lag1``."""
    return df.withColumns(lag_columns(keys))


def rolling_mean(df: DataFrame, keys=SERIES_KEY) -> DataFrame:
    cols = rolling_columns(keys)
    return df.withColumns({c: cols[c] for c in ROLL_COLUMNS})


def rolling_std(df: DataFrame, keys=SERIES_KEY) -> DataFrame:
    cols = rolling_columns(keys)
    return df.withColumns({c: cols[c] for c in STD_COLUMNS})


def lag_differences(df: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """``valor_diff1 = lag1 - lag2`` and ``valor_diff24 = lag1 - lag24``."""
    w = series_window(keys)
    lag1, lag2, lag24 = (F.lag("valor", k).over(w) for k in (1, 2, 24))
    return df.withColumns({"valor_diff1": lag1 - lag2, "valor_diff24": lag1 - lag24})


def add_calendar_features(df: DataFrame) -> DataFrame:
    cal = calendar_columns("timestamp")
    out = df.withColumns({"day_of_week": cal["day_of_week"], "weekend": cal["weekend"]})
    return out.withColumns(cyclical_columns("hour", "month", "day_of_week"))


def feature_columns(base_columns: list[str]) -> list[str]:
    return (base_columns + CALENDAR_EXTRA + [f"valor_lag{k}" for k in LAGS] + ["VV_lag1", "DV_lag1"]
            + ROLL_COLUMNS + STD_COLUMNS + DIFF_COLUMNS)


def feature_table(history: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """All model inputs and bookkeeping columns; rows with any null output are dropped.

    ``history`` has the columns of the history table (calendar parts
    included); traffic columns, if present, are dropped first.
    """
    base = [c for c in history.columns if not c.endswith("_w")]
    kept = filter_non_negative(history.select(*base))
    with_cal = add_calendar_features(kept)
    lags = lag_columns(keys)
    rolls = rolling_columns(keys)
    feats = with_cal.withColumns({**lags, **rolls})
    feats = feats.withColumns({
        "valor_diff1": F.col("valor_lag1") - F.col("valor_lag2"),
        "valor_diff24": F.col("valor_lag1") - F.col("valor_lag24"),
    })
    cols = feature_columns(base)
    return feats.select(*cols).na.drop(how="any")


def chronological_split(features: DataFrame, min_rows: int = 100, train_fraction: float = 0.8,
                        keys=SERIES_KEY) -> DataFrame:
    """Number each series by time; the first ``floor(0.8·n)`` rows train, the rest test.

    Series with fewer than ``min_rows`` rows are left out.
    """
    w = series_window(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    numbered = features.withColumns({"row_number": F.row_number().over(w), "n": n})
    # Decimal arithmetic, so floor(0.8·n) is exact for every n.
    cut = F.floor(F.col("n").cast("decimal(20,0)") * F.lit(str(train_fraction)).cast("decimal(12,10)"))
    return (numbered.where(F.col("n") >= min_rows)
            .withColumn("split", F.when(F.col("row_number") <= cut, "train").otherwise("test")))
