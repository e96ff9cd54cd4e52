"""Data-quality reports on the landed feeds."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.parsing import parse_int, parse_reading, strip_blanks
from aerocast.functions.timefmt import day_start, parse_feed_time
from aerocast.operators.cleaning import DAY_KEY, current_day_records, weather_records
from aerocast.operators.reshape import unpivot_hours
from aerocast.sources.tables import FLAG_FIELDS, VALUE_FIELDS


def reading_completeness(measurements: DataFrame) -> DataFrame:
    """Per station, magnitude and day, how much of the current record is usable.

    For the current record of each day (newest delivery, one record per
    day): ``valid_hours`` flagged exactly ``V``, ``usable_hours`` flagged
    ``V`` with a readable value, ``negative_hours`` usable but below zero,
    and ``complete`` when all 24 hours are usable.  Days with an impossible
    date have a null ``fecha``.
    """
    hours = unpivot_hours(current_day_records(measurements, DAY_KEY))
    valid = F.col("validacion") == "V"
    value = parse_reading("valor")
    per_day = hours.groupBy(*DAY_KEY, "snapshot").agg(
        F.count_if(valid).alias("valid_hours"),
        F.count_if(valid & value.isNotNull()).alias("usable_hours"),
        F.count_if(valid & (value < 0)).alias("negative_hours"),
    )
    return per_day.select(
        "estacion", "magnitud", F.to_date(day_start("ano", "mes", "dia")).alias("fecha"), "ano", "mes",
        "dia", "snapshot", "valid_hours", "usable_hours", "negative_hours",
        (F.col("usable_hours") == 24).alias("complete"),
    )


def _reasons(**tests: Column) -> Column:
    """The names of the tests that are true, as an array."""
    named = F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()])
    return F.filter(named, lambda name: name.isNotNull())


def _with_known(rows: DataFrame, station: Column, catalog: DataFrame, code: str) -> DataFrame:
    """Adds the parsed ``estacion`` and whether the catalogue has it; copies in the catalogue don't matter."""
    codes = catalog.select(F.col(code).alias("__code")).distinct()
    rows = rows.withColumn("__station", station)
    return (rows.join(codes, F.col("__station") == F.col("__code"), "left")
            .withColumn("__known", F.col("__code").isNotNull()).drop("__code"))


def _refused_hours(feed: str, records: DataFrame, magnitude: Column) -> DataFrame:
    """The faulty ones of each record's 24 hours."""
    date = day_start(*[parse_int(c) for c in ("ano", "mes", "dia")])
    codes = [F.col(c).cast("string").alias(c) for c in ("estacion", "magnitud", "ano", "mes", "dia")]
    record = dict(station=~F.col("__known"), date=date.isNull(), magnitude=magnitude.isNull())

    def hour(n: int, value: str, flag: str) -> Column:
        valid = F.coalesce(F.col(flag) == "V", F.lit(False))
        reasons = _reasons(flag=~valid & ~F.coalesce(F.col(flag) == "N", F.lit(False)),
                           value=valid & parse_reading(value).isNull(), **record)
        return F.struct(F.lit(n).alias("hora"), reasons.alias("reasons"), F.col(value).alias("valor"), F.col(flag).alias("validacion"))

    hours = F.array(*[hour(n + 1, *fields) for n, fields in enumerate(zip(VALUE_FIELDS, FLAG_FIELDS))])
    refused = F.filter(hours, lambda h: F.size(h["reasons"]) > 0)
    rows = records.select("snapshot", "__station", F.struct(*codes).alias("__record"), F.explode(refused).alias("__hour"))
    original = F.to_json(F.struct("__record.*", "__hour.hora", "__hour.valor", "__hour.validacion"), {"ignoreNullFields": "false"})
    return rows.select(F.lit(feed).alias("feed"), F.col("__station").alias("estacion"), "snapshot",
                       F.col("__hour.reasons").alias("reasons"), original.alias("original"))


def refused_readings(tables) -> DataFrame:
    """Every faulty delivered value of the three feeds: ``feed, estacion, snapshot, reasons, original``.

    Judged are each hour of an air or weather record and each traffic row, over all deliveries.
    ``reasons`` is an array of: ``flag`` (neither ``V`` nor ``N``), ``value`` (unreadable although valid),
    ``date`` (unreadable or impossible), ``magnitude`` (unreadable) and ``station`` (missing, unreadable or
    not in the feed's catalogue).  ``original`` keeps the delivered texts as JSON.
    """
    air = _with_known(tables.air_measurements, F.col("estacion"), tables.air_stations, "codigo_corto")
    weather = _with_known(weather_records(tables.weather_feed), parse_int("estacion", "bigint"), tables.weather_stations, "codigo_corto")
    traffic = _with_known(tables.traffic_readings, F.col("idelem"), tables.traffic_sensors, "id")
    values = ["intensidad", "ocupacion", "carga"]
    unreadable = reduce(or_, [parse_reading(c).isNull() for c in values])
    reasons = _reasons(value=unreadable, date=parse_feed_time("fecha_hora").isNull(), station=~F.col("__known"))
    rows = traffic.select(F.lit("traffic").alias("feed"), F.col("__station").alias("estacion"), "snapshot", reasons.alias("reasons"),
                          F.to_json(F.struct("idelem", "fecha_hora", *values), {"ignoreNullFields": "false"}).alias("original"))
    return (_refused_hours("air", air, F.col("magnitud")).unionByName(_refused_hours("meteo", weather, parse_int("magnitud")))
            .unionByName(rows.where(F.size("reasons") > 0)))


def count_refused(refused: DataFrame) -> DataFrame:
    """Per feed, station and reason: how many values were refused, and the latest delivery with one."""
    rows = refused.select("feed", "estacion", F.explode("reasons").alias("reason"), "snapshot")
    return rows.groupBy("feed", "estacion", "reason").agg(
        F.count(F.lit(1)).alias("units"), F.max("snapshot").alias("last_snapshot"))


def late_revision_report(measurements: DataFrame) -> DataFrame:
    """Per station and magnitude, how much re-deliveries changed the day records.

    The first delivery and the current record of each day are joined on the
    day key (one row each) and compared hour by hour: ``days``,
    ``redelivered_days`` (more than one snapshot), ``revised_days`` (the
    current record differs in the value or flag text of an hour that the first
    one had filled in), ``changed_hours`` and ``mean_abs_change``, the mean absolute change
    of the hours usable in both records whose values differ (null if none).
    """
    from aerocast.sources.tables import HOURS

    first = current_day_records(measurements, DAY_KEY, earliest=True)
    current = current_day_records(measurements, DAY_KEY)
    deliveries = measurements.groupBy(*DAY_KEY).agg(F.count_distinct("snapshot").alias("__n"))
    f = first.select(*DAY_KEY, *[F.col(f"{p}{h:02d}").alias(f"f_{p}{h:02d}") for p in "hv" for h in HOURS])
    c = current.select(*DAY_KEY, *[F.col(f"{p}{h:02d}").alias(f"c_{p}{h:02d}") for p in "hv" for h in HOURS])
    pairs = f.join(c, DAY_KEY).join(deliveries, DAY_KEY)
    hours = F.array(*[F.struct(
        F.col(f"f_h{h:02d}").alias("fv"), F.col(f"f_v{h:02d}").alias("ff"),
        F.col(f"c_h{h:02d}").alias("cv"), F.col(f"c_v{h:02d}").alias("cf")) for h in HOURS])
    long = pairs.select(*DAY_KEY, "__n", F.inline(hours))
    filled = (F.col("ff") == "V") | (strip_blanks("fv") != "")
    changed = F.coalesce(filled, F.lit(False)) & ~(F.col("fv").eqNullSafe(F.col("cv")) & F.col("ff").eqNullSafe(F.col("cf")))
    fnum = F.when(F.col("ff") == "V", parse_reading("fv"))
    cnum = F.when(F.col("cf") == "V", parse_reading("cv"))
    moved = F.when(fnum.isNotNull() & cnum.isNotNull() & (fnum != cnum), F.abs(cnum - fnum))
    per_day = long.groupBy(*DAY_KEY).agg(
        F.max("__n").alias("__n"),
        F.count_if(changed).alias("__changed"),
        F.sum(moved).alias("__moved"),
        F.count(moved).alias("__n_moved"),
    )
    return per_day.groupBy("estacion", "magnitud").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("__n") > 1).alias("redelivered_days"),
        F.count_if(F.col("__changed") > 0).alias("revised_days"),
        F.sum("__changed").cast("bigint").alias("changed_hours"),
        (F.sum("__moved") / F.sum("__n_moved")).alias("mean_abs_change"),
    )


def input_profile(feats: DataFrame, inputs, keys=("estacion", "magnitud")) -> DataFrame:
    """Rows, mean and sample deviation of each model input per series, one row per input.

    The inputs are turned into ``(feature, value)`` rows with one generator
    and summarised with a combining aggregate, so no series is gathered.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                      for c in inputs])
    long = feats.select(*keys, F.inline(pairs))
    return long.groupBy(*keys, "feature").agg(
        F.count("value").alias("rows"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"))


def feature_drift(history: DataFrame, live: DataFrame, inputs, keys=("estacion", "magnitud")
                  ) -> DataFrame:
    """Each input's live mean and deviation next to its training history, with the shift.

    ``shift`` is ``(live_mean - history_mean) / history_std``; null when the
    history deviation is null or zero.  Series absent from the live window
    keep their history with null live columns.
    """
    h = input_profile(history, inputs, keys)
    lv = input_profile(live, inputs, keys)
    h = h.select(*keys, "feature", F.col("rows").alias("history_rows"),
                 F.col("mean").alias("history_mean"), F.col("std").alias("history_std"))
    lv = lv.select(*keys, "feature", F.col("rows").alias("live_rows"),
                   F.col("mean").alias("live_mean"), F.col("std").alias("live_std"))
    joined = h.join(lv, [*keys, "feature"], "left")
    shift = F.when(F.col("history_std") > 0,
                   (F.col("live_mean") - F.col("history_mean")) / F.col("history_std"))
    return joined.withColumn("shift", shift)
