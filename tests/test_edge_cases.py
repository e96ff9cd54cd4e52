"""Value tests on small hand-made rows, one per documented rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from aerocast.functions.parsing import parse_coordinate, parse_number, parse_reading
from aerocast.functions.projection import project_coordinates, project_point
from aerocast.functions.timefmt import assemble_timestamp, floor_feed_time
from aerocast.operators import cleaning, features, monitoring, reshape, spatial
from aerocast.plans import ingest
from aerocast.sources.tables import AIR_MEASUREMENTS, FORECAST_LOG, WIDE_FIELDS

TS = dt.datetime


def wide_row(snapshot, estacion, magnitud, ano, mes, dia, values, flags):
    vals = list(values) + [None] * (24 - len(values))
    fl = list(flags) + ["N"] * (24 - len(flags))
    return (snapshot, 28, 1, estacion, magnitud, "p", ano, mes, dia, *vals, *fl)


def test_readings_parse_strictly(spark):
    df = spark.createDataFrame([("1,5",), (" 2 ",), ("00012",), ("NaN",), ("1d",), ("",), (None,),
                                ("-1",), ("\t7\n",)], "s string")
    got = [r[0] for r in df.select(parse_reading("s")).collect()]
    assert got == [None, 2.0, 12.0, None, None, None, None, -1.0, 7.0]


def test_numbers_accept_exponents_but_not_nan(spark):
    df = spark.createDataFrame([("1e3",), ("12.",), ("NaN",), ("Infinity",), ("1,5",), (" 120 ",)], "s string")
    assert [r[0] for r in df.select(parse_number("s")).collect()] == [1000.0, 12.0, None, None, None, 120.0]


def test_coordinates_accept_a_decimal_comma(spark):
    df = spark.createDataFrame([("-3,7038",), ("40.4168",), ("N/D",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_coordinate("s")).collect()] == [-3.7038, 40.4168, None, None, None]


def test_hour_24_rolls_over_and_impossible_dates_are_null(spark):
    df = spark.createDataFrame([(2025, 12, 31, 24), (2025, 2, 30, 1), (2025, 7, 1, 1)], "y int, m int, d int, h int")
    got = [r[0] for r in df.select(assemble_timestamp("y", "m", "d", "h")).collect()]
    assert got == [TS(2026, 1, 1, 0), None, TS(2025, 7, 1, 1)]


def test_feed_time_is_floored_to_the_hour(spark):
    df = spark.createDataFrame([("01/07/2025 09:05:00",), ("31/09/2025 00:00:00",), ("junk",)], "s string")
    assert [r[0] for r in df.select(floor_feed_time("s")).collect()] == [TS(2025, 7, 1, 9), None, None]


@pytest.mark.parametrize("lon,lat,x,y", [
    (-3.7038, 40.4168, 440290.458, 4474257.382),
    (-3.8000, 40.5000, 432212.565, 4483562.091),
    (-3.6000, 40.3000, 449008.861, 4461227.838),
])
def test_projection_is_within_a_millimetre(spark, lon, lat, x, y):
    df = spark.createDataFrame([(lon, lat)], "longitud double, latitud double")
    row = project_coordinates(df).collect()[0]
    assert abs(row["st_x"] - x) < 1e-3 and abs(row["st_y"] - y) < 1e-3
    px, py = project_point(lon, lat)
    assert abs(px - row["st_x"]) < 1e-6 and abs(py - row["st_y"]) < 1e-6


def test_unpivot_pairs_values_with_their_own_flags(spark):
    row = wide_row("20250702_010000", 1, 12, 2025, 7, 1, ["5", "6"], ["V", "N"])
    df = spark.createDataFrame([row, row], AIR_MEASUREMENTS)
    long = reshape.unpivot_hours(df)
    assert long.count() == 48
    pairs = {(r["hora"], r["valor"], r["validacion"]) for r in long.where("hora <= 2").collect()}
    assert pairs == {(1, "5", "V"), (2, "6", "N")}


def test_pivot_skips_nulls_and_drops_empty_station_hours(spark):
    rows = [(1, 81, TS(2025, 7, 1, 1), None), (1, 81, TS(2025, 7, 1, 1), 3.0),
            (2, 81, TS(2025, 7, 1, 1), None)]
    df = spark.createDataFrame(rows, "estacion long, magnitud int, timestamp timestamp_ntz, valor double")
    got = reshape.pivot_weather(df).collect()
    assert len(got) == 1 and got[0]["estacion"] == 1 and got[0]["VV"] == 3.0 and got[0]["T"] is None


def test_trailing_window_is_inclusive(spark):
    as_of = TS(2026, 1, 1)
    rows = [(1, 12, as_of - dt.timedelta(hours=48), as_of, 1.0, 1.0),
            (1, 12, as_of - dt.timedelta(hours=48, seconds=1), as_of, 1.0, 1.0),
            (1, 12, as_of + dt.timedelta(hours=5), as_of, 1.0, 1.0)]
    df = spark.createDataFrame(rows, FORECAST_LOG)
    assert cleaning.filter_trailing_window(df, as_of, 48, "hours").count() == 2


def test_keep_latest_groups_null_keys(spark):
    rows = [(None, "a", 1), (None, "b", 2), (5, "a", 3)]
    df = spark.createDataFrame(rows, "k long, snapshot string, v int")
    got = sorted(r["v"] for r in cleaning.keep_latest(df, ["k"]).collect())
    assert got == [2, 3]


def test_dedupe_keeps_newest_delivery_before_sign_filter(spark):
    rows = [(1, 12, TS(2025, 7, 1, 1), "20250703_010000", -4.0),
            (1, 12, TS(2025, 7, 1, 1), "20250702_010000", 7.0),
            (1, 12, TS(2025, 7, 1, 2), "20250702_010000", None),
            (1, 12, TS(2025, 7, 1, 2), "20250702_010000", 3.0)]
    df = spark.createDataFrame(rows, "estacion long, magnitud int, timestamp timestamp_ntz, snapshot string, valor double")
    got = {r["timestamp"].hour: r["valor"] for r in cleaning.dedupe_readings(df).collect()}
    assert got == {1: -4.0, 2: 3.0}


def test_non_negative_filter_exempts_temperature(spark):
    cols = "valor double, VV double, DV double, T double, HR double, PB double, P double"
    rows = [(1.0, 1.0, 1.0, -3.0, 1.0, 1.0, 0.0), (1.0, None, 1.0, 1.0, 1.0, 1.0, 0.0),
            (-1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0)]
    df = spark.createDataFrame(rows, cols)
    assert cleaning.filter_non_negative(df).collect()[0]["T"] == -3.0
    assert cleaning.filter_non_negative(df).count() == 1


def _points(spark, rows, key):
    return spark.createDataFrame(rows, f"{key} long, st_x double, st_y double")


def test_radius_join_bands_are_inclusive(spark):
    stations = _points(spark, [(1, 1000.0, 1000.0)], "estacion")
    sensors = _points(spark, [(10, 1100.0, 1000.0), (11, 1000.0, 1300.0), (12, 650.0, 1000.0),
                              (13, 1000.0, 600.0), (14, 1401.0, 1000.0)], "id")
    pairs = spatial.distance_bands(spatial.radius_join(stations, sensors))
    got = {r["id"]: (r["buffer_100"], r["buffer_200"], r["buffer_300"]) for r in pairs.collect()}
    assert got == {10: (True, True, True), 11: (False, False, True), 12: (False, False, False),
                   13: (False, False, False)}
    at_100 = [r["peso"] for r in pairs.collect() if r["id"] == 10][0]
    assert abs(at_100 - 0.513417) < 1e-6


def test_weighted_traffic_matches_hand_values(spark):
    pairs = spark.createDataFrame([(1, 10, 50.0, True, True, True), (1, 11, 150.0, False, True, True)],
                                  "estacion long, id long, dist_m double, buffer_100 boolean, "
                                  "buffer_200 boolean, buffer_300 boolean")
    fecha = TS(2026, 3, 19, 8)
    traffic = spark.createDataFrame([(10, fecha, 100.0, 10.0, 5.0), (11, fecha, 200.0, 20.0, 10.0),
                                     (12, fecha, 1.0, 1.0, 1.0)],
                                    "id long, fecha timestamp_ntz, intensidad double, ocupacion double, carga double")
    row = ingest.weighted_traffic(pairs, traffic).collect()[0]
    assert round(row["intensidad_w"], 6) == 145.229019
    assert round(row["ocupacion_w"], 6) == 14.522902
    assert round(row["carga_w"], 6) == 7.261451


def test_weighted_traffic_all_null_group_sums_to_zero(spark):
    pairs = spark.createDataFrame([(1, 10, 50.0, True, True, True)],
                                  "estacion long, id long, dist_m double, buffer_100 boolean, "
                                  "buffer_200 boolean, buffer_300 boolean")
    traffic = spark.createDataFrame([(10, TS(2026, 1, 1), None, None, None)],
                                    "id long, fecha timestamp_ntz, intensidad double, ocupacion double, carga double")
    row = ingest.weighted_traffic(pairs, traffic).collect()[0]
    assert (row["intensidad_w"], row["ocupacion_w"], row["carga_w"]) == (0.0, 0.0, 0.0)


def test_nearest_join_breaks_ties_by_lowest_code(spark):
    q = _points(spark, [(1, 0.0, 0.0), (2, 50000.0, 0.0)], "estacion")
    c = spark.createDataFrame([(8, 100.0, 0.0), (7, -100.0, 0.0)],
                              "estacion_meteo long, st_x_meteo double, st_y_meteo double")
    got = {r["estacion"]: (r["estacion_meteo"], r["distance_to_meteo"])
           for r in spatial.nearest_join(q, c).collect()}
    assert got == {1: (7, 100.0), 2: (8, 49900.0)}


def test_grid_joins_equal_brute_force(spark):
    import random

    rnd = random.Random(7)
    qs = [(i, rnd.uniform(0, 5000), rnd.uniform(0, 5000)) for i in range(60)]
    cs = [(100 + i, rnd.uniform(0, 5000), rnd.uniform(0, 5000)) for i in range(40)]
    q = _points(spark, qs, "estacion").repartition(3)
    c = _points(spark, cs, "id").repartition(2)
    got = {(r["estacion"], r["id"]) for r in spatial.radius_join(q, c).collect()}
    want = {(a, b) for a, ax, ay in qs for b, bx, by in cs if math.hypot(ax - bx, ay - by) <= 400}
    assert got == want
    cand = c.select(F.col("id").alias("estacion_meteo"), F.col("st_x").alias("st_x_meteo"),
                    F.col("st_y").alias("st_y_meteo"))
    near = {r["estacion"]: r["estacion_meteo"] for r in spatial.nearest_join(q, cand).collect()}
    brute = {a: min(cs, key=lambda t: (math.hypot(ax - t[1], ay - t[2]), t[0]))[0] for a, ax, ay in qs}
    assert near == brute


def _series(spark, values, station=1):
    rows = [(station, 12, TS(2025, 7, 1) + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "estacion long, magnitud int, timestamp timestamp_ntz, valor double")


def test_rolling_statistics_exclude_the_current_row(spark):
    df = features.rolling_std(features.rolling_mean(_series(spark, [1, 2, 4, 8, 16])))
    rows = df.orderBy("timestamp").collect()
    means = [None if r["valor_roll3"] is None else round(r["valor_roll3"], 6) for r in rows]
    stds = [None if r["valor_std3"] is None else round(r["valor_std3"], 6) for r in rows]
    assert means == [None, None, None, 2.333333, 4.666667]
    assert stds == [None, None, None, 1.527525, 3.05505]


def _history(spark, n, station=1):
    rows = []
    for i in range(n):
        t = TS(2025, 7, 1) + dt.timedelta(hours=i)
        rows.append((station, 12, float(10 + i % 7), t, "n", 600, -3.7, 40.4, 1.0, 2.0, 5, 10.0,
                     1.0 + i % 3, 90.0, 15.0, 50.0, 1000.0, 0.0, 650, "m", t.hour, t.day, t.month, t.year))
    schema = ("estacion long, magnitud int, valor double, timestamp timestamp_ntz, nom_estacion string, "
              "altitud int, longitud double, latitud double, st_x double, st_y double, estacion_meteo long, "
              "distance_to_meteo double, VV double, DV double, T double, HR double, PB double, P double, "
              "altitud_meteo int, nom_estacion_meteo string, hour int, day int, month int, year int")
    return spark.createDataFrame(rows, schema)


def test_features_need_24_earlier_rows(spark):
    assert features.feature_table(_history(spark, 24)).count() == 0
    assert features.feature_table(_history(spark, 25)).count() == 1


def test_lags_never_look_ahead(spark):
    base = _history(spark, 40)
    changed = base.withColumn("valor", F.when(F.col("timestamp") == TS(2025, 7, 2, 10), 999.0)
                              .otherwise(F.col("valor")))
    cut = TS(2025, 7, 2, 10)

    def early(df):
        return sorted(tuple(r) for r in features.feature_table(df).where(F.col("timestamp") < cut)
                      .drop("valor").collect())

    assert early(base) == early(changed)


def test_split_skips_short_series_and_cuts_80_20(spark):
    feats = _series(spark, range(99), station=1).unionByName(_series(spark, range(100), station=2))
    split = features.chronological_split(feats)
    counts = {(r["estacion"], r["split"]): r["count"] for r in split.groupBy("estacion", "split").count().collect()}
    assert counts == {(2, "train"): 80, (2, "test"): 20}


def _log(spark, errors, station=1):
    rows = [(station, 12, TS(2025, 7, 1) + dt.timedelta(hours=i), TS(2025, 7, 2), e, 0.0)
            for i, e in enumerate(errors)]
    return spark.createDataFrame(rows, FORECAST_LOG)


def test_alert_threshold_is_strict(spark):
    assert monitoring.error_alerts(_log(spark, [1.0, 1.0, 4.0])).where("alerta").count() == 0
    assert monitoring.error_alerts(_log(spark, [1.0, 1.0, 5.0])).where("alerta").count() == 1
    with_null = _log(spark, [1.0, None, 5.0])
    assert monitoring.error_alerts(with_null).where(F.col("error").isNull() & F.col("alerta")).count() == 0


def test_status_thresholds(spark):
    def status(n_alerts, station):
        errors = [0.0] * 40 + [100.0] * n_alerts
        return monitoring.station_status(monitoring.error_alerts(_log(spark, errors, station))).collect()[0]["status"]

    assert [status(0, 1), status(5, 2), status(6, 3)] == ["green", "orange", "red"]


def test_recent_health_rmse_of_exactly_ten_is_a_warning(spark):
    as_of = TS(2025, 7, 3)
    errors = [10.0] * 6 + [0.0] * 30
    log = _log(spark, errors)
    health = monitoring.recent_station_health(monitoring.error_alerts(log), as_of, days=30).collect()[0]
    assert health["alerts"] == 6 and health["status"] == "warning"


def test_latest_prediction_view_keeps_the_newest_run(spark):
    t = TS(2025, 7, 1, 5)
    rows = [(1, 12, t, TS(2025, 7, 1, 6), 10.0, 11.0), (1, 12, t, TS(2025, 7, 1, 7), 10.0, 12.0),
            (1, 12, t, TS(2025, 7, 1, 7), 10.0, 12.0)]
    log = spark.createDataFrame(rows, FORECAST_LOG)
    got = monitoring.latest_predictions(log).collect()
    assert log.count() == 3 and len(got) == 1 and got[0]["y_pred"] == 12.0


def test_equipped_stations_need_exact_flags(spark):
    rows = [(1, "a", "X", "X", "X", "X", "X", "X"), (2, "b", "x", "X", "X", "X", "X", "X"),
            (3, "c", " X", "X", "X", "X", "X", "X"), (4, "d", "X", "X", "X", "X", "X", None)]
    df = spark.createDataFrame(rows, "codigo_corto long, estacion string, vv_81 string, dv_82 string, "
                                     "t_83 string, hr_86 string, pb_87 string, p_89 string")
    assert [r[0] for r in cleaning.filter_equipped_stations(df).select("codigo_corto").collect()] == [1]


def test_wide_fields_cover_24_hours():
    assert len(WIDE_FIELDS) == 48


def test_current_record_tie_break_is_deterministic(spark):
    rows = [wide_row("20250703_010000", 1, 12, 2025, 7, 1, ["9"], ["V"]),
            wide_row("20250703_010000", 1, 12, 2025, 7, 1, ["10"], ["V"]),
            wide_row("20250703_010000", 1, 12, 2025, 7, 1, [None], ["V"]),
            wide_row("20250702_010000", 1, 12, 2025, 7, 1, ["1"], ["V"])]
    df = spark.createDataFrame(rows, AIR_MEASUREMENTS)
    for parts in (1, 3):
        got = cleaning.current_day_records(df.repartition(parts)).collect()
        assert len(got) == 1 and got[0]["snapshot"] == "20250703_010000" and got[0]["h01"] is None
    no_null = df.where(F.col("h01").isNotNull())
    assert cleaning.current_day_records(no_null).collect()[0]["h01"] == "10"


def test_feature_drift_compares_live_inputs_with_history(spark):
    import statistics

    from aerocast.operators.quality import feature_drift

    def frame(values):
        rows = [{"estacion": 1, "magnitud": 12, **{c: float(v) for c in features.MODEL_INPUTS}}
                for v in values]
        return spark.createDataFrame(rows)

    hist, live = [1, 2, 3, 4, 5], [6, 8]
    out = {r["feature"]: r for r in feature_drift(frame(hist), frame(live), features.MODEL_INPUTS).collect()}
    assert set(out) == set(features.MODEL_INPUTS)
    row = out["VV"]
    assert row["history_rows"] == 5 and row["live_rows"] == 2
    assert abs(row["history_std"] - statistics.stdev(hist)) < 1e-12
    assert abs(row["shift"] - (7 - 3) / statistics.stdev(hist)) < 1e-12


def test_hours_of_all_newest_records_are_kept(spark):
    """Two records share the newest snapshot; each holds an hour that the other lacks."""
    hours = [f"h{h:02d} string" for h in range(1, 25)] + [f"v{h:02d} string" for h in range(1, 25)]
    schema = "snapshot string, estacion long, magnitud int, ano int, mes int, dia int, " + ", ".join(hours)

    def record(snapshot, values):
        texts = [values.get(h) for h in range(1, 25)]
        return (snapshot, 1, 12, 2025, 12, 30, *texts, *["V" if t else "N" for t in texts])

    rows = [record("20251231_010000", {1: "5", 2: "9"}), record("20251231_010000", {2: "7", 3: "6"}),
            record("20251230_230000", {4: "1"})]
    got = ingest.newest_hours(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["timestamp"].hour, r["valor"]) for r in got) == [(1, 5.0), (2, 7.0), (3, 6.0)]


def test_nearest_join_has_no_distance_limit(spark):
    q = spark.createDataFrame([(1, 0.0, 0.0), (2, float("nan"), 0.0)], "estacion long, st_x double, st_y double")
    c = spark.createDataFrame([(8, 1.8e7, 0.0), (7, -1.8e7, 0.0)], "estacion_meteo long, st_x_meteo double, st_y_meteo double")
    got = [tuple(r) for r in spatial.nearest_join(q, c).collect()]
    assert got == [(1, 7, 1.8e7)]
