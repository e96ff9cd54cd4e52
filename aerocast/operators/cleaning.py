"""Row filters, column conforming and de-duplication of the feeds.

The de-duplication helpers never order a whole group inside one task: the
newest delivery per key is found with a combining aggregate (``max``) and
kept with a semi-join, which adaptive execution can split when a key is hot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.parsing import parse_int, parse_reading
from aerocast.functions.timefmt import as_timestamp, assemble_timestamp, shift_back
from aerocast.operators.reshape import WEATHER_CODES

WEATHER_FLAGS = ["vv_81", "dv_82", "t_83", "hr_86", "pb_87", "p_89"]
WEATHER_VALUES = ["VV", "DV", "T", "HR", "PB", "P"]
NON_NEGATIVE = ["valor", "VV", "DV", "HR", "PB", "P"]
DAY_KEY = ["estacion", "magnitud", "ano", "mes", "dia"]


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str = "snapshot",
                earliest: bool = False) -> DataFrame:
    """Keep every row whose ``order_col`` is the greatest of its key; null keys form one group.

    With ``earliest`` the rows of the smallest ``order_col`` are kept instead.
    """
    aliases = [f"__key{i}" for i in range(len(keys))]
    pick = F.min if earliest else F.max
    newest = df.groupBy(*keys).agg(pick(order_col).alias("__newest")).select(
        *[F.col(k).alias(a) for k, a in zip(keys, aliases)], "__newest"
    )
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, aliases)]
    cond.append(F.col(order_col) == F.col("__newest"))
    # There are about as many keys as rows, so they are never sent to the driver for a broadcast.
    return df.join(newest.hint("merge"), cond, "left_semi")


def current_day_records(records: DataFrame, key: Sequence[str] = DAY_KEY,
                        order_col: str = "snapshot", earliest: bool = False) -> DataFrame:
    """One record per day key: the newest delivery's.

    Exact copies count once.  If differing records share the newest
    snapshot, the one whose hourly value and flag texts compare smallest
    (nulls first, ``h01`` first, then the remaining fields) wins, so the
    choice never depends on file order or partitioning.  Both steps are
    combining aggregates plus a semi-join.  With ``earliest`` the first
    delivery is picked instead, with the same tie-break.
    """
    from aerocast.sources.tables import WIDE_FIELDS

    newest = keep_latest(records, key, order_col, earliest=earliest)
    present = {c.lower(): c for c in records.columns}
    wide = [present[f] for f in WIDE_FIELDS if f in present]
    rest = [c for c in records.columns if c not in key and c not in wide]
    best = newest.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in wide + rest])).alias("__b"))
    return best.select(*key, *[F.col(f"__b.{c}").alias(c) for c in wide + rest]).select(*records.columns)


def filter_valid_readings(df: DataFrame, flag_col: str = "validacion") -> DataFrame:
    """Keep hourly rows whose flag is exactly ``V`` (``v``, `` V``, empty and null drop)."""
    return df.where(F.col(flag_col) == "V")


def conform_columns(
    df: DataFrame,
    keep: Sequence[str],
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Select and rename catalogue columns, tolerating absent ones.

    Matching is case-insensitive, as Spark's column resolution is.
    """
    rename = rename or {}
    present = {c.lower(): c for c in df.columns}
    out = []
    for name in keep:
        src = present.get(name.lower())
        if src is None:
            continue
        out.append(F.col(f"`{src}`").alias(rename.get(name, name)))
    return df.select(*out)


def conform_air_catalog(stations: DataFrame) -> DataFrame:
    """``codigo_corto, nom_estacion, altitud, longitud, latitud`` from the air catalogue."""
    return conform_columns(
        stations,
        ["codigo_corto", "estacion", "altitud", "longitud", "latitud"],
        rename={"estacion": "nom_estacion"},
    )


def filter_equipped_stations(stations: DataFrame, flags: Sequence[str] = WEATHER_FLAGS) -> DataFrame:
    """Weather stations marked exactly ``X`` for all six measurements."""
    cond = F.lit(True)
    for flag in flags:
        cond = cond & F.coalesce(F.col(flag) == "X", F.lit(False))
    return stations.where(cond)


def weather_records(feed: DataFrame) -> DataFrame:
    """One row per element of each document's ``records`` array, tagged with its snapshot.

    A feed that has been read as single records already stays as it is.
    """
    if "records" not in feed.columns:
        return feed
    return feed.select("snapshot", F.inline("records"))


def filter_weather_magnitudes(records: DataFrame, codes: Iterable[int] = WEATHER_CODES) -> DataFrame:
    """Keep records whose trimmed ``magnitud`` reads as one of the model's weather codes."""
    return records.withColumn("magnitud", parse_int("magnitud")).where(
        F.col("magnitud").isin(list(codes))
    )


def filter_trailing_window(df: DataFrame, as_of, amount: int, unit: str = "days",
                           time_col: str = "timestamp") -> DataFrame:
    """Rows with ``time_col >= as_of - amount unit``: inclusive, no upper bound."""
    return df.where(F.col(time_col) >= shift_back(as_of, amount, unit))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = ("valor", *WEATHER_VALUES)) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def filter_non_negative(df: DataFrame, columns: Sequence[str] = NON_NEGATIVE) -> DataFrame:
    """Keep rows whose ``columns`` are all present and not negative (temperature is exempt)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(F.col(c) >= 0, F.lit(False))
    return df.where(cond)


def select_series(df: DataFrame, stations: DataFrame | Sequence[int] | None,
                  magnitude: int | None = 12, station_col: str = "estacion") -> DataFrame:
    """Keep the listed stations' rows of one magnitude.

    ``stations`` may be a DataFrame with a ``station_col`` column (joined as a
    semi-join, so the list can be any size) or a short Python list.
    """
    out = df if magnitude is None else df.where(F.col("magnitud") == magnitude)
    if stations is None:
        return out
    if isinstance(stations, DataFrame):
        keys = stations.select(F.col(station_col).alias("__series_key")).distinct()
        return out.join(keys, F.col(station_col) == F.col("__series_key"), "left_semi")
    return out.where(F.col(station_col).isin(list(stations)))


def typed_codes(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Cast code columns to their types; text columns are trimmed and must be whole numbers."""
    types = dict(df.dtypes)
    out = {}
    for name, dtype in columns.items():
        if name not in types:
            continue
        out[name] = parse_int(name, dtype) if types[name] == "string" else F.col(name).cast(dtype)
    return df.withColumns(out)


AIR_CODE_TYPES = {"provincia": "int", "municipio": "int", "estacion": "bigint",
                  "magnitud": "int", "ano": "int", "mes": "int", "dia": "int"}


def hourly_readings(records: DataFrame) -> DataFrame:
    """Typed hourly readings from unpivoted rows: ``timestamp`` and numeric ``valor``."""
    return records.withColumns({
        "valor": parse_reading("valor"),
        "timestamp": assemble_timestamp("ano", "mes", "dia", "hora"),
    })


def dedupe_readings(readings: DataFrame, keys: Sequence[str] = ("estacion", "magnitud", "timestamp"),
                    order_col: str = "snapshot") -> DataFrame:
    """One reading per key: the newest delivery's, then the smallest value (nulls last).

    Runs before any sign filter, so a kept negative value removes its key
    from later non-negative steps.
    """
    keys = list(keys)
    # Struct order: newest snapshot first, then the greatest negated value,
    # i.e. the smallest value; a null sorts lowest, so it only wins alone.
    best = readings.groupBy(*keys).agg(
        F.max(F.struct(F.col(order_col).alias("o"), (-F.col("valor")).alias("v"))).alias("__best")
    )
    return best.select(*keys, F.col("__best.o").alias(order_col), (-F.col("__best.v")).alias("valor"))


def coarse_day_filter(df: DataFrame, cutoff_day, year_col="ano", month_col="mes",
                      day_col="dia") -> DataFrame:
    """Keep day records that can hold an hour at or after ``cutoff_day`` 00:00 minus one day.

    Hour 24 of a day is the next midnight, so a day one before the cut may
    still contribute.  The year bound is a plain column comparison that
    reaches the Parquet scan.
    """
    import datetime as dt

    first = cutoff_day - dt.timedelta(days=1)
    start = F.try_make_timestamp_ntz(F.col(year_col), F.col(month_col), F.col(day_col),
                                     F.lit(0), F.lit(0), F.lit(0))
    # Year and month bounds are plain comparisons, so they reach the scan.
    year, month = F.col(year_col), F.col(month_col)
    coarse = (year > first.year) | ((year == first.year) & (month >= first.month))
    return df.where(coarse & (start >= as_timestamp(dt.datetime(first.year, first.month, first.day))))
