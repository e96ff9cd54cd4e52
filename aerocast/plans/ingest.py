"""Ingestion jobs: raw feeds to the cleaned tables and the fused station-hour table.

Each function builds one lazy plan from DataFrames and returns it; writing
is left to :mod:`aerocast.plans.publish`.  The chain is

* :func:`clean_air` and :func:`clean_weather`: newest delivery of each day
  record, unpivoted to hours, valid flags only, located;
* :func:`clean_traffic`: newest document per sensor and hour, located;
* :func:`distance_weighted_traffic`: readings of sensors near each air
  station, weighted by distance, per station and hour;
* :func:`join_air_weather`, :func:`hourly_dataset`, :func:`historical_dataset`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.parsing import parse_int, parse_reading
from aerocast.functions.timefmt import (
    as_timestamp, calendar_columns, floor_feed_time, months_before, to_datetime,
)
from aerocast.operators.cleaning import (
    AIR_CODE_TYPES, DAY_KEY, WEATHER_VALUES, coarse_day_filter, drop_incomplete,
    filter_equipped_stations, filter_valid_readings, hourly_readings, keep_latest,
    typed_codes, weather_records,
)
from aerocast.operators.reshape import WEATHER_CODES, pivot_weather, unpivot_hours
from aerocast.operators.spatial import (
    air_station_points, nearest_join, sensor_points, station_sensor_pairs,
    weather_station_points,
)
from aerocast.session import materialize
from aerocast.sources.landing import LandedTables

DEFAULT_AS_OF = "2026-01-01 00:00:00"
LIVE_WINDOW_HOURS = 48
HISTORY_MONTHS = 6
TRAFFIC_VALUES = ["intensidad", "ocupacion", "carga"]

CLEAN_AIR_COLUMNS = ["estacion", "magnitud", "valor", "timestamp", "nom_estacion", "altitud",
                     "longitud", "latitud", "st_x", "st_y"]
CLEAN_WEATHER_COLUMNS = ["estacion_meteo", "timestamp_meteo", *WEATHER_VALUES, "nom_estacion_meteo",
                         "altitud_meteo", "lon_meteo", "lat_meteo", "st_x_meteo", "st_y_meteo"]
WEATHER_JOIN_COLUMNS = ["estacion_meteo", "distance_to_meteo", *WEATHER_VALUES, "altitud_meteo",
                        "nom_estacion_meteo"]
AIR_WEATHER_COLUMNS = CLEAN_AIR_COLUMNS + WEATHER_JOIN_COLUMNS
TRAFFIC_FEATURES = ["intensidad_w", "ocupacion_w", "carga_w"]
CALENDAR = ["hour", "day", "month", "year"]
HOURLY_COLUMNS = AIR_WEATHER_COLUMNS + TRAFFIC_FEATURES + CALENDAR
HISTORICAL_COLUMNS = AIR_WEATHER_COLUMNS + CALENDAR


def _cutoff(as_of, window_hours: int | None) -> dt.datetime | None:
    if window_hours is None:
        return None
    return to_datetime(as_of) - dt.timedelta(hours=window_hours)


def _cut_days(records: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    return records if cutoff is None else coarse_day_filter(records, cutoff.date())


def _cut_hours(rows: DataFrame, cutoff: dt.datetime | None, col: str = "timestamp") -> DataFrame:
    return rows if cutoff is None else rows.where(F.col(col) >= as_timestamp(cutoff))


def newest_hours(records: DataFrame) -> DataFrame:
    """One valid hourly reading per station, magnitude, day and hour of the newest deliveries.

    Records of one day that share the newest snapshot may each hold hours that the others lack,
    so all are unpivoted; of several readings of an hour the smallest stays, nulls last.
    """
    hours = hourly_readings(filter_valid_readings(unpivot_hours(keep_latest(records, DAY_KEY))))
    best = hours.groupBy(*DAY_KEY, "hora", "timestamp").agg(F.min("valor").alias("valor"))
    return best.select("estacion", "magnitud", "valor", "timestamp")


def air_hours(measurements: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Valid hourly air readings ``estacion, magnitud, valor, timestamp`` of the newest deliveries."""
    typed = _cut_days(typed_codes(measurements, AIR_CODE_TYPES), cutoff)
    return _cut_hours(newest_hours(typed), cutoff)


def clean_air(measurements: DataFrame, stations: DataFrame, as_of=DEFAULT_AS_OF,
              window_hours: int | None = LIVE_WINDOW_HOURS) -> DataFrame:
    """Located, validated hourly air readings, one per station, magnitude and hour.

    ``measurements`` may hold its code columns as text (as read from the
    CSV feed) or typed; ``window_hours=None`` keeps all history.
    """
    readings = air_hours(measurements, _cutoff(as_of, window_hours))
    return attach_air_stations(readings, stations)


def clean_air_months(measurements: DataFrame, stations: DataFrame, as_of=DEFAULT_AS_OF,
                     months: int = HISTORY_MONTHS) -> DataFrame:
    """:func:`clean_air` cut to the calendar months before ``as_of`` (day clamped)."""
    cutoff = months_before(as_of, months)
    return attach_air_stations(air_hours(measurements, cutoff), stations)


def attach_air_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join of readings to the located air catalogue on ``estacion = codigo_corto``."""
    cat = air_station_points(stations)
    joined = readings.join(cat, readings["estacion"] == cat["codigo_corto"], "left")
    return joined.select(*CLEAN_AIR_COLUMNS)


def weather_day_records(feed: DataFrame, stations: DataFrame, cutoff: dt.datetime | None = None,
                        equipped_only: bool = True) -> DataFrame:
    """Typed day records of the six weather magnitudes, all deliveries.

    Records whose codes or date do not read as whole numbers are dropped.
    With ``equipped_only`` the records are first semi-joined to the fully
    equipped stations, before any de-duplication or reshaping.
    """
    recs = weather_records(feed).withColumns({
        "estacion": parse_int("estacion", "bigint"),
        "magnitud": parse_int("magnitud"),
        "ano": parse_int("ano"),
        "mes": parse_int("mes"),
        "dia": parse_int("dia"),
    }).na.drop(subset=DAY_KEY)
    recs = recs.where(F.col("magnitud").isin(list(WEATHER_CODES)))
    if equipped_only:
        equipped = filter_equipped_stations(stations).select(F.col("codigo_corto").alias("__eq"))
        recs = recs.join(equipped, F.col("estacion") == F.col("__eq"), "left_semi")
    return _cut_days(recs, cutoff)


def weather_hours(feed: DataFrame, stations: DataFrame, cutoff: dt.datetime | None = None,
                  equipped_only: bool = True) -> DataFrame:
    """Valid hourly weather readings ``estacion, magnitud, valor, timestamp`` of the newest deliveries."""
    return _cut_hours(newest_hours(weather_day_records(feed, stations, cutoff, equipped_only)), cutoff)


def clean_weather(feed: DataFrame, stations: DataFrame, as_of=DEFAULT_AS_OF,
                  window_hours: int | None = LIVE_WINDOW_HOURS, cutoff: dt.datetime | None = None
                  ) -> DataFrame:
    """One row per equipped weather station and hour with VV, DV, T, HR, PB, P and location."""
    if cutoff is None:
        cutoff = _cutoff(as_of, window_hours)
    pivoted = pivot_weather(weather_hours(feed, stations, cutoff))
    cat = weather_station_points(filter_equipped_stations(stations))
    joined = pivoted.join(cat, pivoted["estacion"] == cat["codigo_corto"], "left")
    return joined.select(F.col("estacion").alias("estacion_meteo"),
                         F.col("timestamp").alias("timestamp_meteo"),
                         *CLEAN_WEATHER_COLUMNS[2:])


def with_document_hour(readings: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Traffic rows with ``fecha``, the hour of their document's header time; ``since`` drops earlier hours.

    All rows of a document share its header time.  The few different texts are found first, read once and
    sent to the rows, because reading the text anew for every row costs more than all other steps.
    """
    times = readings.select(F.col("fecha_hora").alias("__header")).distinct()
    # Stored, so that no filter on the hour is turned into one on the text of every row.
    hours = materialize(times.withColumn("fecha", floor_feed_time("__header")))
    if since is not None:
        hours = hours.where(F.col("fecha") >= as_timestamp(since))
    how = "left" if since is None else "inner"
    return readings.join(F.broadcast(hours), F.col("fecha_hora") == F.col("__header"), how).drop("__header")


def distinct_readings(readings: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Each traffic row once, exact copies left out: ``idelem, fecha, snapshot`` and the parsed values.

    The rows are dealt out once, by sensor and hour, and every later grouping that starts with these
    finds them in place.  Instead of the delivered texts they carry a 64-bit hash of them, which tells
    different rows of a document from copies.
    """
    # A mark before each text tells an empty one from a missing one.
    texts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in readings.columns]
    rows = with_document_hour(readings, since).select(
        "idelem", "fecha", "snapshot", *[parse_reading(c).alias(c) for c in TRAFFIC_VALUES], F.xxhash64(*texts).alias("__row"))
    return rows.repartition("idelem", "fecha").dropDuplicates().drop("__row")


def clean_traffic(readings: DataFrame, sensors: DataFrame, since: dt.datetime | None = None
                  ) -> DataFrame:
    """Typed, located traffic readings: the newest document for each sensor and hour.

    Exact duplicate rows count once; a document listing one sensor many
    times keeps all those rows.  ``since`` optionally drops hours before it
    (the filter runs before any shuffle).
    """
    newest = F.max("snapshot").over(Window.partitionBy("idelem", "fecha"))
    rows = distinct_readings(readings, since).withColumn("__newest", newest).where(F.col("snapshot") == F.col("__newest"))
    cat = sensor_points(sensors)
    joined = rows.join(F.broadcast(cat), rows["idelem"] == cat["id"], "left")
    return joined.select("id", "cod_cent", "fecha", *TRAFFIC_VALUES, "longitud", "latitud", "st_x", "st_y")


TRAFFIC_SUMS = ["readings", *[f"sum_{c}" for c in TRAFFIC_VALUES], *[f"n_{c}" for c in TRAFFIC_VALUES]]


def document_sums(readings: DataFrame, since: dt.datetime | None = None, undated: bool = False) -> DataFrame:
    """Row count and value sums of each sensor, hour and document; exact duplicate rows count once.

    Rows without a readable hour are dropped, or form an hour of their own if ``undated``.
    """
    r = distinct_readings(readings.where(F.col("idelem").isNotNull()), since)
    if not undated:
        r = r.where(F.col("fecha").isNotNull())
    return r.groupBy("idelem", "fecha", "snapshot").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.sum(c).alias(f"sum_{c}") for c in TRAFFIC_VALUES],
        *[F.count(c).alias(f"n_{c}") for c in TRAFFIC_VALUES],
    )


def newest_document_sums(readings: DataFrame, since: dt.datetime | None = None, undated: bool = False) -> DataFrame:
    """Per sensor and hour, the newest covering document's row count and value sums.

    Returns ``idelem, fecha, snapshot, readings`` and, for each traffic value,
    ``sum_<value>`` and ``n_<value>`` (count of readable values).  Exact
    duplicate rows count once.  The rows are shuffled once, by sensor and hour, so the
    rows of a sensor repeated many times per document are spread over its hours.
    """
    best = document_sums(readings, since, undated).groupBy("idelem", "fecha").agg(
        F.max(F.struct("snapshot", *TRAFFIC_SUMS)).alias("__b"))
    return best.select("idelem", "fecha", *[F.col(f"__b.{c}").alias(c) for c in ["snapshot", *TRAFFIC_SUMS]])


def sensor_hourly_traffic(readings: DataFrame) -> DataFrame:
    """Per sensor and hour: the newest covering document's row count and mean values."""
    sums = newest_document_sums(readings)
    return sums.select("idelem", "fecha", "snapshot", "readings", *[
        (F.col(f"sum_{c}") / F.col(f"n_{c}")).alias(c) for c in TRAFFIC_VALUES
    ])


def join_readings_to_pairs(pairs: DataFrame, traffic: DataFrame) -> DataFrame:
    """Cleaned traffic readings attached to the station-sensor pairs within 300 m."""
    inside = pairs.where(F.col("buffer_300")).select("estacion", F.col("id").alias("__pid"), "dist_m")
    readings = traffic.where(F.col("id").isNotNull())
    joined = readings.join(F.broadcast(inside), F.col("__pid") == readings["id"], "inner")
    return joined.select("estacion", "id", "dist_m", "fecha", *TRAFFIC_VALUES)


def readings_near(pairs: DataFrame, readings: DataFrame) -> DataFrame:
    """The traffic rows of sensors within 300 m of a station.

    The sensors' numbers are sent to the readings, so a sensor with many rows never gathers in one task.
    """
    near = pairs.where(F.col("buffer_300")).select(F.col("id").alias("idelem")).distinct()
    return readings.join(F.broadcast(near), "idelem", "left_semi")


def distance_weighted_traffic(readings: DataFrame, sensors: DataFrame, stations: DataFrame,
                              since: dt.datetime | None = None, decay: float = 150.0) -> DataFrame:
    """Per air station and hour, ``Σ value·exp(-dist/decay)`` over sensors within 300 m.

    Only sensors near a station are read on.  The weight depends only on the
    station-sensor pair, so their readings are first summed per sensor and hour
    (combining map-side, which also folds a concentrator sensor's many rows) and
    only those sums meet the pairs.  An all-null group sums to 0.0; readings
    without a readable hour form a group with a null ``fecha``.
    """
    pairs = station_sensor_pairs(stations, sensors)
    sums = newest_document_sums(readings_near(pairs, readings), since, undated=True).select(
        F.col("idelem").alias("id"), "fecha", *[F.col(f"sum_{c}").alias(f"__s_{c}") for c in TRAFFIC_VALUES])
    return _weighted_sums(pairs, sums, decay)


def weighted_traffic(pairs: DataFrame, traffic: DataFrame, decay: float = 150.0) -> DataFrame:
    """``Σ value·exp(-dist_m/decay)`` per station and hour from pairs and cleaned readings.

    Only pairs inside the 300 m band count; readings with a null id are
    ignored.  An all-null group sums to 0.0.
    """
    per_sensor = traffic.where(F.col("id").isNotNull()).groupBy("id", "fecha").agg(
        *[F.sum(c).alias(f"__s_{c}") for c in TRAFFIC_VALUES]
    )
    return _weighted_sums(pairs, per_sensor, decay)


def _weighted_sums(pairs: DataFrame, per_sensor: DataFrame, decay: float) -> DataFrame:
    inside = (pairs.where(F.col("buffer_300"))
              .select("estacion", F.col("id").alias("__pid"), F.exp(-F.col("dist_m") / decay).alias("__w")))
    joined = inside.join(per_sensor, F.col("__pid") == per_sensor["id"], "inner")
    return joined.groupBy("estacion", "fecha").agg(*[
        F.coalesce(F.sum(F.col(f"__s_{c}") * F.col("__w")), F.lit(0.0)).alias(f"{c}_w")
        for c in TRAFFIC_VALUES
    ])


def nearest_weather_station(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Each located air station's nearest station among those with rows in ``weather``.

    ``weather`` is a :func:`clean_weather` table; ties go to the lowest code.
    """
    air = air_station_points(stations).select(F.col("codigo_corto").alias("estacion"), "st_x", "st_y")
    candidates = (weather.select("estacion_meteo", "st_x_meteo", "st_y_meteo")
                  .na.drop(subset=["st_x_meteo", "st_y_meteo"]).distinct())
    return nearest_join(air, candidates)


def join_air_weather(air: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Each cleaned air reading with its nearest weather station and that station's same-hour values."""
    nearest = nearest_weather_station(stations, weather)
    with_station = air.join(nearest, "estacion", "left")
    w = weather.select(F.col("estacion_meteo").alias("__wm"), F.col("timestamp_meteo").alias("__wt"),
                       *WEATHER_VALUES, "altitud_meteo", "nom_estacion_meteo")
    joined = with_station.join(
        w, (F.col("estacion_meteo") == F.col("__wm")) & (F.col("timestamp") == F.col("__wt")), "left")
    return joined.select(*AIR_WEATHER_COLUMNS)


def join_traffic_features(air_weather: DataFrame, traffic_features: DataFrame) -> DataFrame:
    """Left join of station-hour rows to the weighted traffic sums of the same station and hour."""
    t = traffic_features.select(F.col("estacion").alias("__te"), F.col("fecha").alias("__tf"),
                                *TRAFFIC_FEATURES)
    joined = air_weather.join(
        t, (F.col("estacion") == F.col("__te")) & (F.col("timestamp") == F.col("__tf")), "left")
    return joined.select(*air_weather.columns, *TRAFFIC_FEATURES)


def with_calendar(df: DataFrame) -> DataFrame:
    cal = calendar_columns("timestamp")
    return df.withColumns({k: cal[k] for k in CALENDAR})


def hourly_dataset(tables, as_of=DEFAULT_AS_OF, window_hours: int = LIVE_WINDOW_HOURS) -> DataFrame:
    """The live station-hour table: air, nearest weather and weighted traffic of the last hours.

    ``tables`` exposes the six feeds as attributes (see
    :class:`aerocast.sources.tables.Tables`).  Rows missing the reading or
    any weather value are dropped.  Of landed feeds, only the deliveries that
    hold an hour of the window are read.
    """
    cutoff = _cutoff(as_of, window_hours)
    if isinstance(tables, LandedTables):
        tables = tables.covering(cutoff)
    air = clean_air(tables.air_measurements, tables.air_stations, as_of, window_hours)
    weather = clean_weather(tables.weather_feed, tables.weather_stations, as_of, window_hours)
    fused = join_air_weather(air, weather, tables.air_stations)
    traffic = distance_weighted_traffic(tables.traffic_readings, tables.traffic_sensors,
                                        tables.air_stations, since=cutoff)
    full = join_traffic_features(fused, traffic)
    return with_calendar(drop_incomplete(full)).select(*HOURLY_COLUMNS)


def historical_dataset(tables, as_of=DEFAULT_AS_OF, months: int = HISTORY_MONTHS) -> DataFrame:
    """Months of air readings with the nearest weather station's values; no traffic, no null drop."""
    cutoff = months_before(as_of, months)
    air = attach_air_stations(air_hours(tables.air_measurements, cutoff), tables.air_stations)
    weather = clean_weather(tables.weather_feed, tables.weather_stations, cutoff=cutoff)
    fused = join_air_weather(air, weather, tables.air_stations)
    return with_calendar(fused).select(*HISTORICAL_COLUMNS)
