"""Forecast monitoring over the prediction log.

The alert threshold is twice a station's mean absolute error over the whole
log.  It is computed as a per-station aggregate (combining map-side, one row
per station) and joined back, rather than as a window over the station,
so no task ever holds a station's full history.  All summaries below are
combining aggregates for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.timefmt import shift_back

LOG_COLUMNS = ["estacion", "magnitud", "timestamp", "created_at", "y_real", "y_pred"]


def with_error(log: DataFrame) -> DataFrame:
    """Add ``error = |y_real - y_pred|`` (null when either is null)."""
    return log.withColumn("error", F.abs(F.col("y_real") - F.col("y_pred")))


def error_alerts(log: DataFrame, factor: float = 2.0, station_col: str = "estacion") -> DataFrame:
    """Flag each row whose error exceeds ``factor`` times its station's mean error, strictly."""
    errors = with_error(log)
    means = errors.groupBy(F.col(station_col).alias("__st")).agg(F.avg("error").alias("__mean"))
    joined = errors.join(means, F.col(station_col).eqNullSafe(F.col("__st")), "left")
    flagged = joined.withColumn(
        "alerta", F.coalesce(F.col("error") > F.lit(factor) * F.col("__mean"), F.lit(False)))
    return flagged.drop("__st", "__mean")


def station_metrics(alerts: DataFrame) -> DataFrame:
    """RMSE and MAE (half-even, 2 decimals), alert count and non-null prediction count."""
    return alerts.groupBy("estacion").agg(
        F.bround(F.sqrt(F.avg(F.col("error") * F.col("error"))), 2).alias("rmse"),
        F.bround(F.avg("error"), 2).alias("mae"),
        F.count_if("alerta").alias("alerts"),
        F.count("y_pred").alias("predictions"),
    )


def station_status(alerts: DataFrame, red_above: int = 5) -> DataFrame:
    """Mean error, alert count and ``red`` / ``orange`` / ``green`` status per station."""
    agg = alerts.groupBy("estacion").agg(
        F.avg("error").alias("error_medio"), F.count_if("alerta").alias("alertas"))
    status = (F.when(F.col("alertas") > red_above, "red")
              .when(F.col("alertas") > 0, "orange").otherwise("green"))
    return agg.withColumn("status", status)


def station_summary(alerts: DataFrame) -> DataFrame:
    """Row count, alert count and latest forecast hour per station."""
    return alerts.groupBy("estacion").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if("alerta").alias("alerts"),
        F.max("timestamp").alias("last_timestamp"),
    )


def recent_station_health(alerts: DataFrame, as_of, days: int = 7, severe_rmse: float = 10.0
                          ) -> DataFrame:
    """RMSE, MAE and alerts over the last ``days`` days, and an ``ok``/``warning``/``severe`` verdict.

    Every station of the log gets a row; one without recent rows has zeros.
    """
    if not 1 <= days <= 30:
        raise ValueError("days must be between 1 and 30")
    recent = F.col("timestamp") >= shift_back(as_of, days, "days")
    err = F.when(recent, F.col("error"))
    agg = alerts.groupBy("estacion").agg(
        F.count_if(recent).alias("__kept"),
        F.sqrt(F.avg(err * err)).alias("__rmse"),
        F.avg(err).alias("__mae"),
        F.count_if(recent & F.col("alerta")).alias("alerts"),
    )
    none_kept = F.col("__kept") == 0
    out = agg.select(
        "estacion",
        F.when(none_kept, F.lit(0.0)).otherwise(F.col("__rmse")).alias("rmse"),
        F.when(none_kept, F.lit(0.0)).otherwise(F.col("__mae")).alias("mae"),
        "alerts",
    )
    status = (F.when(F.col("alerts") == 0, "ok")
              .when(F.col("rmse") > severe_rmse, "severe").otherwise("warning"))
    return out.withColumn("status", status)


def prediction_series(alerts: DataFrame, station: int, as_of, days: int = 7) -> DataFrame:
    """One station's real and predicted values over the trailing days, oldest first."""
    rows = alerts.where((F.col("estacion") == station)
                        & (F.col("timestamp") >= shift_back(as_of, days, "days")))
    return rows.select("timestamp", "y_real", "y_pred", "alerta").orderBy("timestamp")


def latest_alerts(alerts: DataFrame, as_of, days: int = 7, top: int = 5) -> DataFrame:
    """Per station, its ``top`` most recent alert hours as ``HH:mm dd/MM``, newest first.

    The rank filter is planned as a group limit that runs before the
    shuffle, so each task forwards at most ``top`` rows per station.
    """
    rows = alerts.where(F.col("alerta") & (F.col("timestamp") >= shift_back(as_of, days, "days")))
    w = Window.partitionBy("estacion").orderBy(F.col("timestamp").desc())
    top_rows = rows.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= top)
    picked = top_rows.groupBy("estacion").agg(
        F.sort_array(F.collect_list(F.struct(F.col("__rank").alias("r"),
                                             F.col("timestamp").alias("t")))).alias("__ts"))
    formatted = F.transform("__ts", lambda s: F.date_format(s["t"], "HH:mm dd/MM"))
    return picked.select("estacion", F.array_join(formatted, ", ").alias("alert_times"))


def alert_details(alerts: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Every alert of the trailing days with real, predicted and error values, oldest first."""
    rows = alerts.where(F.col("alerta") & (F.col("timestamp") >= shift_back(as_of, days, "days")))
    return rows.select(
        "estacion", F.col("timestamp").alias("Date"), F.col("y_real").alias("Real"),
        F.col("y_pred").alias("Predicted"), F.col("error").alias("Error"),
    ).orderBy("estacion", "Date")


def latest_predictions(log: DataFrame) -> DataFrame:
    """One row per station, magnitude and hour: the most recent run's forecast.

    Ties on ``created_at`` go to the greater ``y_pred``, then ``y_real``,
    nulls last (struct order puts nulls lowest).
    """
    best = log.groupBy("estacion", "magnitud", "timestamp").agg(
        F.max(F.struct("created_at", "y_pred", "y_real")).alias("__b"))
    return best.select("estacion", "magnitud", "timestamp", "__b.created_at", "__b.y_real",
                       "__b.y_pred")


def recheck_alerts(log: DataFrame, readings: DataFrame) -> DataFrame:
    """Past forecasts judged by the readings logged at the time and by those valid today.

    ``readings`` has ``estacion, magnitud, timestamp, valor``, one row for each hour.  One row per station,
    magnitude and hour of the log, the latest run's.  ``y_now`` is null where the reading has been
    withdrawn; ``alerta`` and ``alerta_now`` each use the station's mean error of their own kind.
    """
    keys = ["estacion", "magnitud", "timestamp"]
    # Hourly rows come from day records, whose size makes Spark take them for small enough to broadcast.
    now = readings.select(*keys, F.col("valor").alias("y_now")).hint("merge")
    rows = latest_predictions(log).join(now, keys, "left")
    rows = rows.withColumns({"error": F.abs(F.col("y_real") - F.col("y_pred")), "error_now": F.abs(F.col("y_now") - F.col("y_pred"))})
    means = rows.groupBy("estacion").agg(F.avg("error").alias("__mean"), F.avg("error_now").alias("__mean_now"))
    alert = lambda error, mean: F.coalesce(F.col(error) > 2 * F.col(mean), F.lit(False))
    return rows.join(means, "estacion").select(
        *keys, "y_pred", "y_real", "y_now", "error", "error_now",
        alert("error", "__mean").alias("alerta"), alert("error_now", "__mean_now").alias("alerta_now"))


def deviations(values: DataFrame, place: str, time: str, columns: dict[str, str]) -> DataFrame:
    """How unusual each value is for its place and hour of the day, in sample standard deviations.

    ``columns`` maps value columns to the names of their deviations, which are null where the value is
    missing, is the only one or never varies.
    """
    hour = F.hour(time).alias("__hour")
    usual = values.groupBy(place, hour).agg(*[f(c).alias(f"__{name}_{c}") for c in columns for name, f in
                                              (("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max))])
    varies = lambda c: F.col(f"__min_{c}") < F.col(f"__max_{c}")
    return values.withColumn("__hour", hour).join(usual, [place, "__hour"]).select(place, time, *[
        F.when(varies(c), (F.col(c) - F.col(f"__mean_{c}")) / F.col(f"__std_{c}")).alias(d) for c, d in columns.items()])


def explain_alerts(log: DataFrame, nearest: DataFrame, weather: DataFrame, traffic: DataFrame, least: float = 2.0) -> DataFrame:
    """Each forecast alert with how unusual weather and nearby traffic were at its hour.

    Judged are the latest forecasts of each hour.  ``nearest`` maps ``estacion`` to ``estacion_meteo``;
    ``weather`` has values by ``estacion_meteo, timestamp_meteo`` and ``traffic`` ``intensidad_w`` by
    ``estacion, fecha``.  ``cause`` is what deviates most, if that is ``least`` deviations or more.
    """
    alerts = error_alerts(latest_predictions(log)).where("alerta").select("estacion", "magnitud", "timestamp", "error")
    factors = ["VV", "T", "HR", "PB", "P", "traffic"]
    unusual_weather = deviations(weather, "estacion_meteo", "timestamp_meteo", {c: f"d_{c}" for c in factors[:-1]})
    unusual_traffic = deviations(traffic.where(F.col("fecha").isNotNull()), "estacion", "fecha", {"intensidad_w": "d_traffic"})
    rows = (alerts.join(nearest.select("estacion", "estacion_meteo"), "estacion", "left")
            .join(unusual_weather.withColumnRenamed("timestamp_meteo", "timestamp"), ["estacion_meteo", "timestamp"], "left")
            .join(unusual_traffic.withColumnRenamed("fecha", "timestamp"), ["estacion", "timestamp"], "left"))
    most = F.greatest(*[F.abs(f"d_{c}") for c in factors])
    cause = F.coalesce(*[F.when((F.abs(f"d_{c}") == most) & (most >= least), F.lit(c)) for c in factors])
    return rows.select("estacion", "magnitud", "timestamp", "error", *[f"d_{c}" for c in factors], cause.alias("cause"))


def scan_predictions(log: DataFrame) -> DataFrame:
    """The whole log with its absolute error, newest hour first."""
    return with_error(log).select(*LOG_COLUMNS, "error").orderBy(F.col("timestamp").desc())


def lookup_station_labels(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Display name and map position for every station of the log; blank name when unlabelled."""
    stations = log.select("estacion").distinct()
    lab = labels.select(F.col("estacion").alias("__le"), "nombre", "latitud", "longitud")
    joined = stations.join(lab, F.col("estacion") == F.col("__le"), "left")
    return joined.select(
        "estacion",
        F.coalesce(F.col("nombre"), F.lit("")).alias("station_name"),
        F.col("__le").isNotNull().alias("on_map"),
        "latitud", "longitud",
    )


def last_reading_forecast(readings: DataFrame, factor: float = 2.0) -> DataFrame:
    """How wrong a last-reading forecast is per station, and how many hours are anomalous.

    ``readings`` has ``estacion, timestamp, valor, validacion``.  Valid
    non-negative readings are kept; each is forecast by the station's
    previous kept reading (the first has none and is dropped).
    """
    kept = readings.where((F.col("validacion") == "V") & (F.col("valor") >= 0))
    w = Window.partitionBy("estacion").orderBy("timestamp")
    pred = kept.withColumn("y_pred", F.lag("valor", 1).over(w)).where(F.col("y_pred").isNotNull())
    log = pred.select("estacion", "timestamp", F.col("valor").alias("y_real"), "y_pred")
    flagged = error_alerts(log, factor)
    return flagged.groupBy("estacion").agg(
        F.bround(F.sqrt(F.avg(F.col("error") * F.col("error"))), 2).alias("rmse"),
        F.bround(F.avg("error"), 2).alias("mae"),
        F.count_if("alerta").alias("alerts"),
        F.count(F.lit(1)).alias("predictions"),
    )
