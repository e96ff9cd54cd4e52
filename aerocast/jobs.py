"""Runnable jobs and reports over a folder of landed tables.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds
the landed tables as ``{name}.parquet``, and returns a DataFrame.  Jobs
that publish tables write them under a fresh folder inside the cluster's
shared checkpoint folder and return what they wrote, read back.

The default as-of time is ``2026-01-01 00:00:00``; every time cut is
taken from an explicit ``as_of`` rather than the wall clock.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.parsing import parse_coordinate, parse_int, parse_number
from aerocast.functions.projection import project_coordinates as add_projection
from aerocast.functions.timefmt import (
    assemble_timestamp as assemble_ts, calendar_columns, cyclical_columns,
    floor_feed_time as floor_time, parse_feed_time,
)
from aerocast.operators import cleaning, features as feats, monitoring, spatial
from aerocast.operators.episodes import pollution_episodes as find_episodes
from aerocast.operators.forecast import day_ahead
from aerocast.operators.gaps import fill_gaps as estimate_hours
from aerocast.operators.heatmap import pollution_map as map_readings
from aerocast.operators.network import fit_network_models, forecast_network
from aerocast.operators.ranges import forecast_ranges as range_forecasts
from aerocast.operators.models import ForestSettings, read_catalog, score_stations as score
from aerocast.operators.reshape import WEATHER_COLUMNS, pivot_weather as pivot
from aerocast.operators.reshape import unpivot_hours as unpivot
from aerocast.plans import backfill, ingest, scoring, training
from aerocast.plans.publish import publish, publish_slices
from aerocast.session import run_dir
from aerocast.sources import feeds, landing, sinks
from aerocast.sources.tables import AIR_MEASUREMENTS, WEATHER_FEED, TRAFFIC_READINGS, Tables

AS_OF = ingest.DEFAULT_AS_OF
CHART_STATION = 28001002
UNPIVOT_COLUMNS = ["snapshot", "estacion", "magnitud", "punto_muestreo", "ano", "mes", "dia",
                   "hora", "valor", "validacion"]


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --- reshaping and row filters -------------------------------------------------

def unpivot_hours(spark, data_dir) -> DataFrame:
    """Each wide daily air record as 24 hourly rows with that hour's own value and flag."""
    return unpivot(_tables(spark, data_dir).air_measurements).select(*UNPIVOT_COLUMNS)


def filter_valid_readings(spark, data_dir) -> DataFrame:
    """Hourly air rows whose flag is exactly ``V``."""
    return cleaning.filter_valid_readings(unpivot_hours(spark, data_dir))


def dedupe_readings(spark, data_dir) -> DataFrame:
    """One valid air reading per station, magnitude and hour: the newest delivery's."""
    rows = cleaning.hourly_readings(filter_valid_readings(spark, data_dir))
    rows = rows.where(F.col("timestamp").isNotNull())
    return cleaning.dedupe_readings(rows).select("estacion", "magnitud", "timestamp", "snapshot",
                                                 "valor")


def conform_columns(spark, data_dir) -> DataFrame:
    """The air catalogue in the shape the cleaning jobs use."""
    return cleaning.conform_air_catalog(_tables(spark, data_dir).air_stations)


def filter_equipped_stations(spark, data_dir) -> DataFrame:
    """Weather stations equipped for all six weather measurements."""
    st = cleaning.filter_equipped_stations(_tables(spark, data_dir).weather_stations)
    return st.select("codigo_corto", "estacion", "altitud", "longitud", "latitud")


def filter_weather_magnitudes(spark, data_dir) -> DataFrame:
    """Weather records of the six magnitudes the model uses."""
    recs = cleaning.weather_records(_tables(spark, data_dir).weather_feed)
    return cleaning.filter_weather_magnitudes(recs).select("snapshot", "estacion", "magnitud", "ano",
                                                           "mes", "dia")


def filter_trailing_window(spark, data_dir, as_of=AS_OF, amount: int = 7, unit: str = "days"):
    """Prediction rows of the trailing window before ``as_of``."""
    return cleaning.filter_trailing_window(_tables(spark, data_dir).forecast_log, as_of, amount, unit)


def drop_incomplete(spark, data_dir) -> DataFrame:
    """History rows with the reading and all six weather values present."""
    return cleaning.drop_incomplete(historical_rows(spark, data_dir))


def filter_non_negative(spark, data_dir) -> DataFrame:
    """History rows whose reading and non-temperature weather values are present and >= 0."""
    return cleaning.filter_non_negative(historical_rows(spark, data_dir))


def select_series(spark, data_dir, magnitude: int = 12) -> DataFrame:
    """History of the labelled (modelled) stations for the target magnitude."""
    t = _tables(spark, data_dir)
    return cleaning.select_series(historical_rows(spark, data_dir), t.station_labels, magnitude)


def pivot_weather(spark, data_dir) -> DataFrame:
    """Valid hourly weather readings, one row per station and hour, one column per magnitude."""
    t = _tables(spark, data_dir)
    hours = ingest.weather_hours(t.weather_feed, t.weather_stations, None, equipped_only=False)
    return pivot(hours).select("estacion", "timestamp", *WEATHER_COLUMNS)


def list_stations(spark, data_dir, magnitude: int | None = 12) -> DataFrame:
    """Distinct stations reporting a magnitude (any magnitude when None)."""
    air = _tables(spark, data_dir).air_measurements
    if magnitude is not None:
        air = air.where(F.col("magnitud") == magnitude)
    return air.select("estacion").distinct()


# --- scalar transforms ------------------------------------------------------------

def coerce_types(spark, data_dir) -> DataFrame:
    """Traffic reading text cast to numbers and the header time to a timestamp."""
    r = _tables(spark, data_dir).traffic_readings
    return r.select("snapshot", "idelem", parse_feed_time("fecha_hora").alias("fecha_hora_ts"),
                    *[parse_number(c).alias(c) for c in ingest.TRAFFIC_VALUES])


def parse_decimal_comma(spark, data_dir) -> DataFrame:
    """Traffic sensor coordinates read with a decimal comma or point."""
    s = _tables(spark, data_dir).traffic_sensors
    return s.select("id", parse_coordinate("longitud").alias("longitud"),
                    parse_coordinate("latitud").alias("latitud"))


def project_coordinates(spark, data_dir) -> DataFrame:
    """EPSG:25830 metre coordinates of the air station catalogue."""
    s = _tables(spark, data_dir).air_stations.select(
        "codigo_corto", parse_coordinate("longitud").alias("longitud"),
        parse_coordinate("latitud").alias("latitud"))
    return add_projection(s)


def assemble_timestamp(spark, data_dir) -> DataFrame:
    """Hour timestamps of every date in the air feed, hour 24 rolling into the next day."""
    days = _tables(spark, data_dir).air_measurements.select("ano", "mes", "dia").distinct()
    hours = days.withColumn("hora", F.explode(F.sequence(F.lit(1), F.lit(24))))
    return hours.withColumn("timestamp", assemble_ts("ano", "mes", "dia", "hora"))


def floor_feed_time(spark, data_dir) -> DataFrame:
    """Traffic document header times cut down to the hour."""
    r = _tables(spark, data_dir).traffic_readings.select("fecha_hora").distinct()
    return r.withColumn("fecha", floor_time("fecha_hora"))


def _forecast_hours(spark, data_dir) -> DataFrame:
    return _tables(spark, data_dir).forecast_log.select("timestamp").distinct()


def calendar_parts(spark, data_dir) -> DataFrame:
    """Hour, day, month, year, weekday (Monday 0) and weekend flag of forecast hours."""
    return _forecast_hours(spark, data_dir).withColumns(calendar_columns("timestamp"))


def cyclical_encoding(spark, data_dir) -> DataFrame:
    """Sine/cosine encodings of hour, month and weekday of forecast hours."""
    cal = calendar_columns("timestamp")
    hours = _forecast_hours(spark, data_dir)
    enc = cyclical_columns(cal["hour"], cal["month"], cal["day_of_week"])
    return hours.select("timestamp", *[v.alias(k) for k, v in enc.items()])


# --- joins ------------------------------------------------------------------------

def join_traffic_sensors(spark, data_dir) -> DataFrame:
    """Every traffic reading row with its catalogue details (null id when unknown)."""
    t = _tables(spark, data_dir)
    cat = t.traffic_sensors.select("id", "cod_cent", "longitud", "latitud").dropDuplicates()
    r = t.traffic_readings
    j = r.join(cat, r["idelem"] == cat["id"], "left")
    return j.select("snapshot", "fecha_hora", "idelem", "id", "cod_cent", "intensidad", "ocupacion",
                    "carga", cat["longitud"], cat["latitud"])


def join_air_stations(spark, data_dir) -> DataFrame:
    """Every air record with its station's name, altitude and coordinate text."""
    t = _tables(spark, data_dir)
    cat = cleaning.conform_air_catalog(t.air_stations)
    a = t.air_measurements
    j = a.join(cat, a["estacion"] == cat["codigo_corto"], "left")
    return j.select("snapshot", "estacion", "magnitud", "ano", "mes", "dia", "nom_estacion", "altitud",
                    "longitud", "latitud")


def join_weather_stations(spark, data_dir) -> DataFrame:
    """Weather records of equipped stations with those stations' attributes."""
    t = _tables(spark, data_dir)
    recs = cleaning.weather_records(t.weather_feed).withColumn("estacion", parse_int("estacion", "bigint"))
    eq = cleaning.filter_equipped_stations(t.weather_stations).select(
        F.col("codigo_corto").alias("__c"), F.col("estacion").alias("nom_estacion_meteo"),
        F.col("altitud").alias("altitud_meteo"), F.col("longitud").alias("lon_meteo"),
        F.col("latitud").alias("lat_meteo"))
    j = recs.join(eq, F.col("estacion") == F.col("__c"), "inner")
    return j.select("snapshot", "estacion", "magnitud", "ano", "mes", "dia", "nom_estacion_meteo",
                    "altitud_meteo", "lon_meteo", "lat_meteo")


def radius_join(spark, data_dir) -> DataFrame:
    """Air station to traffic sensor pairs within 400 m with band flags."""
    t = _tables(spark, data_dir)
    return spatial.station_sensor_pairs(t.air_stations, t.traffic_sensors)


def distance_bands(spark, data_dir) -> DataFrame:
    """Pairs within 400 m with distance, cumulative bands and traffic weight."""
    t = _tables(spark, data_dir)
    pairs = spatial.station_sensor_pairs(t.air_stations, t.traffic_sensors).select(
        "estacion", "id", "dist_m")
    return spatial.distance_bands(pairs)


def nearest_join(spark, data_dir) -> DataFrame:
    """For each located air station, the nearest equipped weather station and its distance."""
    t = _tables(spark, data_dir)
    air = spatial.air_station_points(t.air_stations).where(
        F.col("st_x").isNotNull() & F.col("st_y").isNotNull())
    cand = spatial.weather_station_points(cleaning.filter_equipped_stations(t.weather_stations))
    cand = cand.select(F.col("codigo_corto").alias("estacion_meteo"), "st_x_meteo", "st_y_meteo")
    q = air.select(F.col("codigo_corto").alias("estacion"), "nom_estacion", "longitud", "latitud",
                   "st_x", "st_y")
    near = spatial.nearest_join(q, cand)
    return q.join(near, "estacion", "left")


def distinct_locations(spark, data_dir) -> DataFrame:
    """Distinct located points of the air, weather and traffic catalogues."""
    t = _tables(spark, data_dir)
    return spatial.distinct_locations(t.air_stations, t.weather_stations, t.traffic_sensors)


def _live_air_weather(t: Tables, as_of=AS_OF):
    air = ingest.clean_air(t.air_measurements, t.air_stations, as_of)
    weather = ingest.clean_weather(t.weather_feed, t.weather_stations, as_of)
    return ingest.join_air_weather(air, weather, t.air_stations)


def join_air_weather(spark, data_dir, as_of=AS_OF) -> DataFrame:
    """Live air readings with their nearest weather station's same-hour values."""
    return _live_air_weather(_tables(spark, data_dir), as_of)


def join_traffic_features(spark, data_dir, as_of=AS_OF) -> DataFrame:
    """Live air-weather rows with the weighted traffic sums of the same station and hour."""
    t = _tables(spark, data_dir)
    cutoff = ingest._cutoff(as_of, ingest.LIVE_WINDOW_HOURS)
    traffic = ingest.distance_weighted_traffic(t.traffic_readings, t.traffic_sensors, t.air_stations,
                                               since=cutoff)
    return ingest.join_traffic_features(_live_air_weather(t, as_of), traffic)


def join_readings_to_pairs(spark, data_dir) -> DataFrame:
    """Cleaned traffic readings attached to station-sensor pairs within 300 m."""
    t = _tables(spark, data_dir)
    pairs = spatial.station_sensor_pairs(t.air_stations, t.traffic_sensors)
    traffic = ingest.clean_traffic(ingest.readings_near(pairs, t.traffic_readings), t.traffic_sensors)
    return ingest.join_readings_to_pairs(pairs, traffic)


def distance_weighted_traffic(spark, data_dir) -> DataFrame:
    """Distance-weighted traffic sums per air station and hour over all readings."""
    t = _tables(spark, data_dir)
    return ingest.distance_weighted_traffic(t.traffic_readings, t.traffic_sensors, t.air_stations)


def sensor_hourly_traffic(spark, data_dir) -> DataFrame:
    """Per sensor and hour, the newest covering document's row count and mean values."""
    return ingest.sensor_hourly_traffic(_tables(spark, data_dir).traffic_readings)


def lookup_station_labels(spark, data_dir) -> DataFrame:
    """Display name and map position of every station in the prediction log."""
    t = _tables(spark, data_dir)
    return monitoring.lookup_station_labels(t.forecast_log, t.station_labels)


# --- cleaning and ingestion jobs --------------------------------------------------------------

def clean_air(spark, data_dir, as_of=AS_OF, window_hours: int | None = 48) -> DataFrame:
    """Located, validated hourly air readings, published as Parquet."""
    t = _tables(spark, data_dir)
    df = ingest.clean_air(t.air_measurements, t.air_stations, as_of, window_hours)
    return publish(df, run_dir(spark, "clean_air"))


def clean_weather(spark, data_dir, as_of=AS_OF, window_hours: int | None = 48) -> DataFrame:
    """Equipped weather stations' hourly values with location, published as Parquet."""
    t = _tables(spark, data_dir)
    df = ingest.clean_weather(t.weather_feed, t.weather_stations, as_of, window_hours)
    return publish(df, run_dir(spark, "clean_weather"))


def clean_traffic(spark, data_dir) -> DataFrame:
    """Typed, located traffic readings (newest document per sensor-hour), published as Parquet."""
    t = _tables(spark, data_dir)
    return publish(ingest.clean_traffic(t.traffic_readings, t.traffic_sensors),
                   run_dir(spark, "clean_traffic"))


def hourly_dataset(spark, data_dir, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """The hourly ingestion job, published under the newest complete snapshot.

    Fails when no snapshot has all three feeds.  Rerunning a stamp replaces its rows, also when
    none are left.
    """
    t = _tables(spark, data_dir)
    stamp = feeds.latest_snapshot(t.air_measurements, t.weather_feed, t.traffic_readings) \
        .collect()[0]["snapshot"]
    table = ingest.hourly_dataset(t, as_of).withColumn("stamp", F.lit(stamp))
    out = publish_slices(table, out_dir or run_dir(spark, "hourly"), "stamp", [stamp])
    return out.where(F.col("stamp") == stamp).drop("stamp")


def backfill_hourly(spark, data_dir, out_dir: str | None = None) -> DataFrame:
    """The hourly table of every complete download stamp, each from the deliveries up to its own time.

    Stamps already published under ``out_dir`` stay as they are.
    """
    out = out_dir or run_dir(spark, "backfill")
    for _ in backfill.publish_pending(_tables(spark, data_dir), out):
        pass
    return backfill.read_hourly(spark, out).withColumnRenamed("stamp", "snapshot")


def historical_rows(spark, data_dir, as_of=AS_OF, months: int = 6) -> DataFrame:
    return ingest.historical_dataset(_tables(spark, data_dir), as_of, months)


def historical_dataset(spark, data_dir, as_of=AS_OF, months: int = 6) -> DataFrame:
    """Six months of air readings with nearest weather values, published for retraining."""
    return publish(historical_rows(spark, data_dir, as_of, months), run_dir(spark, "history"))


def _usable_air(tables: Tables, as_of=AS_OF, window_hours: int | None = None) -> DataFrame:
    """Cleaned air readings with an hour and a value that isn't negative."""
    air = ingest.clean_air(tables.air_measurements, tables.air_stations, as_of, window_hours)
    return air.where(F.col("timestamp").isNotNull() & (F.col("valor") >= 0))


def _air_points(tables: Tables) -> DataFrame:
    return spatial.air_station_points(tables.air_stations).select(F.col("codigo_corto").alias("estacion"), "st_x", "st_y")


def pollution_episodes(spark, data_dir, reach: float = 5000.0) -> DataFrame:
    """High readings that hang together in time and place, one row for each episode."""
    t = _tables(spark, data_dir)
    return find_episodes(_usable_air(t), _air_points(t), reach)


def pollution_map(spark, data_dir, as_of=AS_OF, window_hours: int = 48) -> DataFrame:
    """The last hours of each pollutant on a grid of 500 m squares around the stations."""
    t = _tables(spark, data_dir)
    return map_readings(_usable_air(t, as_of, window_hours), _air_points(t))


def fill_gaps(spark, data_dir, out_dir: str | None = None) -> DataFrame:
    """Every hour of each air series with its reading and an estimate made without it.

    The complete series are published for training, with ``filled`` holding the reading or, where it
    is missing, the estimate.
    """
    hours = estimate_hours(_usable_air(_tables(spark, data_dir)))
    complete = hours.withColumn("filled", F.coalesce("valor", "estimate"))
    return publish(complete, out_dir or run_dir(spark, "complete_series")).drop("filled")


# --- features ------------------------------------------------------------------------------

def _non_negative_history(spark, data_dir) -> DataFrame:
    return cleaning.filter_non_negative(historical_rows(spark, data_dir))


def lag_features(spark, data_dir) -> DataFrame:
    """Past readings and past wind values of every history row, in rows of its series."""
    df = feats.lag_features(_non_negative_history(spark, data_dir))
    return df.select("estacion", "magnitud", "timestamp", "valor", *feats.LAG_COLUMNS)


def rolling_mean(spark, data_dir) -> DataFrame:
    """Means of the previous 3, 6, 12 and 24 readings of each series."""
    df = feats.rolling_mean(_non_negative_history(spark, data_dir))
    return df.select("estacion", "magnitud", "timestamp", *feats.ROLL_COLUMNS)


def rolling_std(spark, data_dir) -> DataFrame:
    """Sample deviations of the previous 3, 6, 12 and 24 readings of each series."""
    df = feats.rolling_std(_non_negative_history(spark, data_dir))
    return df.select("estacion", "magnitud", "timestamp", *feats.STD_COLUMNS)


def lag_differences(spark, data_dir) -> DataFrame:
    """Change between the last two readings and between the last and 24 rows back."""
    df = feats.lag_differences(_non_negative_history(spark, data_dir))
    return df.select("estacion", "magnitud", "timestamp", *feats.DIFF_COLUMNS)


def feature_table(spark, data_dir) -> DataFrame:
    """The 28 model inputs and bookkeeping columns of every history series."""
    return feats.feature_table(historical_rows(spark, data_dir))


def network_forecast(spark, data_dir, cut: str = "2025-12-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Forecasts of every series from ``cut`` on, by models that other stations' earlier rows have trained.

    The models are published under ``out_dir``, for stations that join the network later.
    """
    rows = publish(feature_table(spark, data_dir), run_dir(spark, "network_features"))
    early = F.col("timestamp") < F.lit(cut).cast("timestamp_ntz")
    models = publish(fit_network_models(rows.where(early)), out_dir or run_dir(spark, "network_models"))
    return forecast_network(rows.where(~early), models).select(
        "estacion", "magnitud", "timestamp", F.col("valor").alias("y_real"), "y_pred")


# --- models ----------------------------------------------------------------------------------

_TRAINED: dict = {}
_TRAIN_LOCK = threading.Lock()


def _training_key(spark, data_dir, as_of, settings: ForestSettings) -> tuple:
    """What a retraining run depends on, the write times of its input files included."""
    t = _tables(spark, data_dir)
    written = tuple(
        df.select("_metadata.file_path", "_metadata.file_modification_time")
        .agg(F.max("file_modification_time").cast("string"), F.approx_count_distinct("file_path")).first()
        for df in (t.air_measurements, t.air_stations, t.weather_feed, t.weather_stations, t.station_labels))
    return data_dir, str(as_of), settings, written


def trained(spark, data_dir, as_of=AS_OF, settings: ForestSettings = ForestSettings()
            ) -> training.RetrainResult:
    """The retraining run for a data folder, shared by the reports until its tables change."""
    key = _training_key(spark, data_dir, as_of, settings)
    with _TRAIN_LOCK:
        if key not in _TRAINED:
            _TRAINED[key] = training.retrain(_tables(spark, data_dir), run_dir(spark, "retrain"),
                                             as_of, settings=settings)
        return _TRAINED[key]


def retrain(spark, data_dir, as_of=AS_OF) -> DataFrame:
    """The monthly retraining job: one forest per modelled station, scored on its last fifth."""
    key = _training_key(spark, data_dir, as_of, ForestSettings())
    res = training.retrain(_tables(spark, data_dir), run_dir(spark, "retrain"), as_of)
    with _TRAIN_LOCK:
        _TRAINED[key] = res
    return res.scores.select("estacion", "magnitud", "n_train", "n_test", "rmse")


def chronological_split(spark, data_dir) -> DataFrame:
    """Modelled stations' feature rows numbered by time and split 80/20."""
    split = training.modelled_split(historical_rows(spark, data_dir), _tables(spark, data_dir).station_labels)
    return split.select("estacion", "magnitud", "timestamp", "row_number", "n", "split")


def train_station_models(spark, data_dir) -> DataFrame:
    """One forest per modelled station with its size and training error."""
    res = trained(spark, data_dir)
    s = ForestSettings()
    return res.scores.select("estacion", "magnitud", "n_train",
                             F.lit(s.num_trees).alias("trees"),
                             F.lit(len(feats.MODEL_INPUTS)).alias("inputs"), "train_rmse")


def holdout_rmse(spark, data_dir) -> DataFrame:
    """Each station model's RMSE on its held-out last fifth, with a training-mean baseline."""
    return trained(spark, data_dir).scores.select("estacion", "magnitud", "n_test", "rmse",
                                                  "baseline_rmse")


def model_catalog(spark, data_dir) -> DataFrame:
    """The model catalogue: storage location and holdout RMSE of each station model."""
    return read_catalog(spark, trained(spark, data_dir).catalog_path)


def score_stations(spark, data_dir, created_at=AS_OF) -> DataFrame:
    """Every modelled station's feature rows scored by its saved model."""
    res = trained(spark, data_dir)
    rows = spark.read.parquet(res.split_path)
    return score(rows, read_catalog(spark, res.catalog_path), created_at)


def inference(spark, data_dir, as_of=AS_OF, created_at=None, predictions: str | None = None) -> DataFrame:
    """The hourly scoring job; returns the rows it appended to the ``predictions`` table.

    Without a path the table is a fresh one.
    """
    res = trained(spark, data_dir)
    path = predictions or f"{run_dir(spark, 'predictions')}/predictions"
    return training.inference(_tables(spark, data_dir), res.catalog_path, path, as_of, created_at)


def day_ahead_forecast(spark, data_dir) -> DataFrame:
    """Forecasts of each modelled station for the next 24 hours, with the error to expect at each distance."""
    split = training.modelled_split(historical_rows(spark, data_dir), _tables(spark, data_dir).station_labels)
    rows = publish(split.select("estacion", "magnitud", "timestamp", "valor", "valor_roll24", "split"), run_dir(spark, "day_ahead"))
    return day_ahead(rows)


def monthly_backtest(spark, data_dir, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """The monthly retraining replayed over the past, compared with repeating the last reading."""
    rows = cleaning.select_series(feature_table(spark, data_dir), _tables(spark, data_dir).station_labels)
    work = run_dir(spark, "backtest")
    rows = rows.select("estacion", "magnitud", "timestamp", "valor", *feats.MODEL_INPUTS)
    return publish(training.monthly_backtest(rows, work, settings=settings), f"{work}/scores")


def traffic_trial(spark, data_dir, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Errors of the station models with and without traffic inputs, trained on the same hours."""
    rows = cleaning.select_series(feature_table(spark, data_dir), _tables(spark, data_dir).station_labels)
    work = run_dir(spark, "traffic_trial")
    return publish(training.traffic_trial(rows, distance_weighted_traffic(spark, data_dir), work, settings), f"{work}/scores")


# --- prediction log and monitoring ------------------------------------------------------------

def _alerts(spark, data_dir) -> DataFrame:
    return monitoring.error_alerts(_tables(spark, data_dir).forecast_log)


def error_alerts(spark, data_dir) -> DataFrame:
    """Every prediction flagged when its error exceeds twice its station's mean error."""
    return _alerts(spark, data_dir)


def station_metrics(spark, data_dir) -> DataFrame:
    """Per station over the whole log: RMSE, MAE, alerts and predictions."""
    return monitoring.station_metrics(_alerts(spark, data_dir))


def station_status(spark, data_dir) -> DataFrame:
    """Per station: mean error, alerts and a traffic-light status."""
    return monitoring.station_status(_alerts(spark, data_dir))


def station_summary(spark, data_dir) -> DataFrame:
    """Per station: prediction rows, alerts and latest forecast hour."""
    return monitoring.station_summary(_alerts(spark, data_dir))


def recent_station_health(spark, data_dir, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Per station over the last days: RMSE, MAE, alerts and a health verdict."""
    return monitoring.recent_station_health(_alerts(spark, data_dir), as_of, days)


def prediction_series(spark, data_dir, station: int = CHART_STATION, as_of=AS_OF, days: int = 7):
    """One station's real and predicted values over the trailing days, oldest first."""
    return monitoring.prediction_series(_alerts(spark, data_dir), station, as_of, days)


def latest_alerts(spark, data_dir, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Per station, the five most recent alert times of the trailing days."""
    return monitoring.latest_alerts(_alerts(spark, data_dir), as_of, days)


def alert_details(spark, data_dir, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Every alert of the trailing days with its values, oldest first."""
    return monitoring.alert_details(_alerts(spark, data_dir), as_of, days)


def latest_predictions(spark, data_dir) -> DataFrame:
    """The log with one row per station, magnitude and hour: the most recent run's forecast."""
    return monitoring.latest_predictions(_tables(spark, data_dir).forecast_log)


def recheck_alerts(spark, data_dir) -> DataFrame:
    """Logged forecasts judged again with today's corrected readings."""
    t = _tables(spark, data_dir)
    return monitoring.recheck_alerts(t.forecast_log, ingest.air_hours(t.air_measurements))


def forecast_ranges(spark, data_dir, days: int = 30) -> DataFrame:
    """Every logged forecast with the range its reading should fall into, by the station's earlier errors."""
    return range_forecasts(_tables(spark, data_dir).forecast_log, days)


def explain_alerts(spark, data_dir) -> DataFrame:
    """Every forecast alert with the weather and traffic deviations of its hour and the likely cause."""
    t = _tables(spark, data_dir)
    weather = ingest.clean_weather(t.weather_feed, t.weather_stations, window_hours=None)
    traffic = ingest.distance_weighted_traffic(t.traffic_readings, t.traffic_sensors, t.air_stations)
    return monitoring.explain_alerts(t.forecast_log, nearest_join(spark, data_dir), weather, traffic)


def rescore_log(spark, data_dir, hourly_dir: str | None = None, log_dir: str | None = None) -> DataFrame:
    """The prediction log rebuilt from the published hourly tables and the saved station models.

    Without ``hourly_dir`` the hourly tables are published first.
    """
    if hourly_dir is None:
        hourly_dir = run_dir(spark, "backfill")
        backfill_hourly(spark, data_dir, hourly_dir)
    catalog = read_catalog(spark, trained(spark, data_dir).catalog_path)
    return scoring.rescore_log(spark, hourly_dir, catalog, log_dir or run_dir(spark, "rescored"))


def scan_predictions(spark, data_dir) -> DataFrame:
    """The whole prediction log with absolute errors, newest hour first."""
    return monitoring.scan_predictions(_tables(spark, data_dir).forecast_log)


def append_predictions(spark, data_dir) -> DataFrame:
    """Append the prediction log's rows to a new predictions table and return its contents."""
    path = f"{run_dir(spark, 'append')}/predictions"
    return sinks.append_predictions(_tables(spark, data_dir).forecast_log, path)


# --- sources and sinks -------------------------------------------------------------------------

def latest_snapshot(spark, data_dir) -> DataFrame:
    """The newest stamp for which air, weather and traffic data have all arrived."""
    t = _tables(spark, data_dir)
    return feeds.latest_snapshot(t.air_measurements, t.weather_feed, t.traffic_readings)


def scan_archive_years(spark, data_dir, as_of=AS_OF, months: int = 6) -> DataFrame:
    """Air rows of each yearly archive covering the last months before ``as_of``."""
    return feeds.scan_archive_years(spark, _tables(spark, data_dir).air_measurements, as_of, months)


def parquet_roundtrip(spark, data_dir) -> DataFrame:
    """The full cleaned air table written partitioned by station and read back."""
    t = _tables(spark, data_dir)
    df = ingest.clean_air(t.air_measurements, t.air_stations, window_hours=None)
    return publish(df, run_dir(spark, "air_by_station"), partition_by=["estacion"])


def land_feeds(spark, data_dir, root: str) -> None:
    """Land the three feeds under ``root/{air,meteo,traffic}/year=/month=/day=/time=``."""
    t = _tables(spark, data_dir)
    landing.write_snapshots(t.air_measurements, root, "air")
    landing.write_snapshots(t.weather_feed, root, "meteo")
    landing.write_snapshots(t.traffic_readings, root, "traffic")


def read_landed(spark, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (landing.read_snapshots(spark, root, "air", AIR_MEASUREMENTS),
            landing.read_snapshots(spark, root, "meteo", WEATHER_FEED),
            landing.read_snapshots(spark, root, "traffic", TRAFFIC_READINGS))


def write_snapshots(spark, data_dir) -> DataFrame:
    """Land every feed by download stamp and count the rows in each landed folder."""
    root = run_dir(spark, "landing")
    land_feeds(spark, data_dir, root)
    air, meteo, traffic = read_landed(spark, root)
    parts = [df.select(F.lit(name).alias("feed"), *landing.SNAPSHOT_PARTS)
             for name, df in (("air", air), ("meteo", meteo), ("traffic", traffic))]
    landed = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return landed.groupBy("feed", *landing.SNAPSHOT_PARTS).agg(F.count(F.lit(1)).alias("rows"))


def merge_air_revisions(spark, data_dir) -> DataFrame:
    """Upsert the whole air feed into a keyed current-records table, then merge it in again.

    The second merge must leave the table unchanged; the returned table is
    the final version.
    """
    air = _tables(spark, data_dir).air_measurements
    target = run_dir(spark, "air_current")
    sinks.merge_air_revisions(air, target)
    return sinks.merge_air_revisions(air, target)


def reading_completeness(spark, data_dir) -> DataFrame:
    """Per station, magnitude and day: valid, usable and negative hours of the current record."""
    from aerocast.operators.quality import reading_completeness as completeness

    return completeness(_tables(spark, data_dir).air_measurements)


def quarantine_readings(spark, data_dir) -> DataFrame:
    """Faulty delivered values set aside in a table of their own, counted per feed, station and reason."""
    from aerocast.operators.quality import count_refused, refused_readings

    return count_refused(publish(refused_readings(_tables(spark, data_dir)), run_dir(spark, "quarantine")))


def late_revision_report(spark, data_dir) -> DataFrame:
    """Per station and magnitude: re-delivered and revised days and the size of the corrections."""
    from aerocast.operators.quality import late_revision_report as revisions

    return revisions(_tables(spark, data_dir).air_measurements)


def feature_drift(spark, data_dir, as_of=AS_OF, magnitude: int = 12) -> DataFrame:
    """Per station: each model input's live-window mean and deviation against its six-month history."""
    from aerocast.operators.quality import feature_drift as drift

    t = _tables(spark, data_dir)
    history = feats.feature_table(ingest.historical_dataset(t, as_of)).where(F.col("magnitud") == magnitude)
    history = cleaning.select_series(history, t.station_labels, magnitude)
    live = training.live_features(t, as_of, magnitude)
    return drift(history, live, feats.MODEL_INPUTS)
