"""Wide/long reshaping of the daily measurement records.

A daily record carries 24 hourly values ``h01..h24`` and 24 validity flags
``v01..v24``.  :func:`unpivot_hours` turns one record into 24 rows with a
single generator (no join, no shuffle), pairing each value with the flag of
the same record and hour, so duplicated records give 24·n rows rather than
the n² a melt-and-join would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.sources.tables import HOURS, WIDE_FIELDS

# Weather magnitude codes and the column each becomes: wind speed, wind
# direction, temperature, relative humidity, pressure, precipitation.
WEATHER_CODES = {81: "VV", 82: "DV", 83: "T", 86: "HR", 87: "PB", 89: "P"}
WEATHER_COLUMNS = list(WEATHER_CODES.values())


def unpivot_hours(df: DataFrame) -> DataFrame:
    """One row per record and hour: the other columns plus ``hora, valor, validacion``."""
    hours = F.array(*[
        F.struct(
            F.lit(h).alias("hora"),
            F.col(f"h{h:02d}").alias("valor"),
            F.col(f"v{h:02d}").alias("validacion"),
        )
        for h in HOURS
    ])
    others = [c for c in df.columns if c.lower() not in WIDE_FIELDS]
    return df.select(*others, F.inline(hours))


def pivot_weather(readings: DataFrame, station_col: str = "estacion",
                  time_col: str = "timestamp", by: Sequence[str] = ()) -> DataFrame:
    """One row per station and hour with one column per weather magnitude.

    ``readings`` has ``station_col, magnitud, time_col, valor``.  Null values
    and null timestamps are skipped; a station-hour with no value left gives
    no row.  The pivot is a conditional aggregate over the six known codes,
    so it needs no pass to discover the pivot values and combines map-side.
    Rows that differ in a column of ``by`` are kept apart.
    """
    kept = readings.where(
        F.col("valor").isNotNull()
        & F.col(time_col).isNotNull()
        & F.col("magnitud").isin(list(WEATHER_CODES))
    )
    return kept.groupBy(*by, station_col, time_col).agg(*[
        F.min(F.when(F.col("magnitud") == code, F.col("valor"))).alias(name)
        for code, name in WEATHER_CODES.items()
    ])
