"""Joins of cleaned tables, series selection and lags on hand-made rows with known results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerocast.operators import cleaning, features, monitoring
from aerocast.plans import ingest
from aerocast.sources.tables import AIR_MEASUREMENTS, AIR_STATIONS, FORECAST_LOG, TRAFFIC_READINGS, TRAFFIC_SENSORS

H = lambda hour: dt.datetime(2025, 7, 1, hour)
NEAR = ("-3,7000", "40.4000")


def air(spark, rows):
    df = spark.createDataFrame(rows, "estacion long, magnitud int, valor double, timestamp timestamp_ntz")
    missing = {c: F.lit(None) for c in ingest.CLEAN_AIR_COLUMNS if c not in df.columns}
    return df.withColumns(missing).select(*ingest.CLEAN_AIR_COLUMNS)


def station(code, lon, lat):
    return (code, f"s{code}", None, 600, lon, lat, None, None, None)


def test_air_rows_get_the_nearest_weather_station_at_the_same_hour(spark):
    stations = spark.createDataFrame([station(1, *NEAR), station(2, "-3,6000", "40,4"), station(3, None, "40.4")], AIR_STATIONS)
    values = [f"{c} double" for c in cleaning.WEATHER_VALUES]
    weather = spark.createDataFrame(
        [(10, H(1), *[float(k) for k in range(6)], "w10", 500, None, None, 440_600.0, 4_472_400.0),
         (11, H(2), *[9.0] * 6, "w11", 510, None, None, 449_100.0, 4_472_400.0)],
        f"estacion_meteo long, timestamp_meteo timestamp_ntz, {', '.join(values)}, nom_estacion_meteo string, altitud_meteo int, "
        "lon_meteo double, lat_meteo double, st_x_meteo double, st_y_meteo double")
    rows = air(spark, [(1, 12, 5.0, H(1)), (1, 12, 6.0, H(2)), (2, 12, 7.0, H(2)), (3, 12, 8.0, H(1))])
    got = {(r["estacion"], r["timestamp"].hour): r for r in ingest.join_air_weather(rows, weather, stations).collect()}
    assert {k: (r["estacion_meteo"], r["VV"], r["P"], r["nom_estacion_meteo"]) for k, r in got.items()} == {
        (1, 1): (10, 0.0, 5.0, "w10"), (1, 2): (10, None, None, None), (2, 2): (11, 9.0, 9.0, "w11"), (3, 1): (None, None, None, None)}
    assert got[1, 1]["distance_to_meteo"] < 200 and got[3, 1]["distance_to_meteo"] is None


def test_traffic_sums_join_on_station_and_hour(spark):
    traffic = spark.createDataFrame([(1, H(1), 1.0, 2.0, 3.0), (2, H(2), 4.0, 5.0, 6.0), (1, None, 7.0, 8.0, 9.0)],
                                    "estacion long, fecha timestamp_ntz, intensidad_w double, ocupacion_w double, carga_w double")
    got = ingest.join_traffic_features(air(spark, [(1, 12, 5.0, H(1)), (1, 8, 5.0, H(1)), (1, 12, 6.0, H(2)), (1, 12, 6.0, None)]), traffic)
    assert sorted((r["magnitud"], str(r["timestamp"]), r["intensidad_w"], r["carga_w"]) for r in got.collect()) == [
        (8, "2025-07-01 01:00:00", 1.0, 3.0), (12, "2025-07-01 01:00:00", 1.0, 3.0), (12, "2025-07-01 02:00:00", None, None), (12, "None", None, None)]


def test_readings_meet_pairs_within_the_bands(spark):
    pairs = spark.createDataFrame([(1, 5, 90.0, True), (1, 6, 350.0, False), (2, 5, 290.0, True)], "estacion long, id long, dist_m double, buffer_300 boolean")
    traffic = spark.createDataFrame([(5, H(1), 1.0), (5, H(1), None), (6, H(1), 2.0), (None, H(1), 3.0)], "id long, fecha timestamp_ntz, intensidad double")
    traffic = traffic.withColumns({"ocupacion": F.lit(0.0), "carga": F.lit(0.0)})
    got = sorted(((r["estacion"], r["id"], r["intensidad"]) for r in ingest.join_readings_to_pairs(pairs, traffic).collect()), key=str)
    assert got == [(1, 5, 1.0), (1, 5, None), (2, 5, 1.0), (2, 5, None)]


def test_weighted_traffic_of_newest_documents_near_a_station(spark):
    stations = spark.createDataFrame([station(1, *NEAR)], AIR_STATIONS)
    sensors = spark.createDataFrame([(5, "a", "x", "URB", 1, "-3,7000", "40,4000"), (6, "b", "y", "URB", 1, "-3,5000", "40,4000")], TRAFFIC_SENSORS)
    row = lambda snapshot, time, sensor, value: (snapshot, time, sensor, value, "1", "", "0", "N")
    readings = spark.createDataFrame([
        row("20250701_010500", "01/07/2025 01:00:00", 5, "10"), row("20250701_020500", "01/07/2025 01:30:00", 5, "20"),
        row("20250701_020500", "01/07/2025 01:30:00", 5, "20"), row("20250701_020500", "01/07/2025 01:45:00", 5, "5"),
        row("20250701_020500", "no time", 5, "7"), row("20250701_020500", "01/07/2025 01:30:00", 6, "99")], TRAFFIC_READINGS)
    got = {r["fecha"]: (r["intensidad_w"], r["ocupacion_w"], r["carga_w"]) for r in ingest.distance_weighted_traffic(readings, sensors, stations).collect()}
    assert got == {H(1): (25.0, 2.0, 0.0), None: (7.0, 1.0, 0.0)}
    assert ingest.distance_weighted_traffic(readings, sensors, stations, since=H(2)).count() == 0


def test_series_selection(spark):
    rows = spark.createDataFrame([(1, 12), (1, 8), (2, 12), (None, 12)], "estacion long, magnitud int")
    labels = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (None, "d")], "estacion long, nombre string")
    keys = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert keys(cleaning.select_series(rows, labels, 12)) == [(1, 12)]
    assert keys(cleaning.select_series(rows, [2], None)) == [(2, 12)]
    assert len(keys(cleaning.select_series(rows, None, 12))) == 3


@pytest.mark.parametrize("gap", [0, 5])
def test_lags_and_differences_count_rows_of_the_series(spark, gap):
    hour = lambda k: dt.datetime(2025, 7, 1) + dt.timedelta(hours=k + (gap if k > 10 else 0))
    rows = [(s, 12, hour(k), float(k * k + s), float(k), -float(k)) for s in (0, 1000) for k in range(30)]
    df = spark.createDataFrame(rows, "estacion long, magnitud int, timestamp timestamp_ntz, valor double, VV double, DV double")
    lagged = features.lag_differences(features.lag_features(df))
    got = {(r["estacion"], r["timestamp"]): r for r in lagged.collect()}
    for s in (0, 1000):
        for k in range(30):
            r = got[s, hour(k)]
            value = lambda back: float((k - back) ** 2 + s) if k >= back else None
            assert [r[f"valor_lag{n}"] for n in features.LAGS] == [value(n) for n in features.LAGS]
            assert (r["VV_lag1"], r["DV_lag1"]) == ((k - 1.0, 1.0 - k) if k else (None, None))
            assert r["valor_diff1"] == (value(1) - value(2) if k >= 2 else None)
            assert r["valor_diff24"] == (value(1) - value(24) if k >= 24 else None)


def test_rechecked_alerts_never_broadcast_the_hourly_readings(spark, capsys):
    log = spark.createDataFrame([(1, 12, H(1), H(0), 5.0, 4.0)], FORECAST_LOG)
    monitoring.recheck_alerts(log, ingest.air_hours(spark.createDataFrame([], AIR_MEASUREMENTS))).explain()
    plan = capsys.readouterr().out.splitlines()
    assert not [line for line in plan if "BroadcastHashJoin" in line and ("timestamp" in line or "LeftSemi" in line)]
    assert sum("SortMergeJoin" in line for line in plan) >= 2


def traffic_row(snapshot, time, sensor, value, level="0"):
    return (snapshot, time, sensor, value, "1", "2", level, "N")


def shuffles(df, capsys):
    """The shuffles of a plan; once it has run, it is printed as planned and as run."""
    df.explain()
    planned = capsys.readouterr().out.split("Initial Plan")[-1]
    return [line for line in planned.splitlines() if " Exchange " in line]


def test_traffic_copies_count_once_after_a_single_shuffle(spark, capsys):
    sensors = spark.createDataFrame([(5, "a", "x", "URB", 1, "-3,7000", "40,4000")], TRAFFIC_SENSORS)
    time, old, new = "01/07/2025 01:30:00", "20250701_010500", "20250701_020500"
    # Equal values, but only the first two rows are copies: the others differ in a text that isn't returned.
    readings = spark.createDataFrame([
        traffic_row(new, time, 5, "7"), traffic_row(new, time, 5, "7"), traffic_row(new, time, 5, "7", ""), traffic_row(new, time, 5, "7", None),
        traffic_row(new, time, 5, " 7"), traffic_row(old, time, 5, "9"), traffic_row(old, time, None, "3")], TRAFFIC_READINGS)
    clean = ingest.clean_traffic(readings, sensors)
    assert sorted(((r["id"], r["fecha"], r["intensidad"]) for r in clean.collect()), key=str) == [(5, H(1), 7.0)] * 4 + [(None, H(1), 3.0)]
    assert len(shuffles(clean, capsys)) == 1


def test_hourly_traffic_of_a_sensor_takes_a_single_shuffle(spark, capsys):
    readings = spark.createDataFrame([
        traffic_row("20250701_010500", "01/07/2025 01:00:00", 5, "9"), traffic_row("20250701_020500", "01/07/2025 01:00:00", 5, "4"),
        traffic_row("20250701_020500", "01/07/2025 01:30:00", 5, "6"), traffic_row("20250701_020500", "no time", 5, "1")], TRAFFIC_READINGS)
    hourly = ingest.sensor_hourly_traffic(readings)
    assert [(r["fecha"], r["snapshot"], r["readings"], r["intensidad"]) for r in hourly.collect()] == [(H(1), "20250701_020500", 2, 5.0)]
    assert len(shuffles(hourly, capsys)) == 1


def test_readings_near_stations_are_chosen_without_a_shuffle_of_readings(spark, capsys):
    pairs = spark.createDataFrame([(1, 5, True), (2, 5, True), (1, 6, False)], "estacion long, id long, buffer_300 boolean")
    readings = spark.createDataFrame([traffic_row("20250701_010500", "01/07/2025 01:00:00", s, "9") for s in (5, 5, 6, None)], TRAFFIC_READINGS)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near = ingest.readings_near(pairs, readings)
        assert [r["idelem"] for r in near.collect()] == [5, 5]
        assert len(shuffles(near, capsys)) == 1  # that of the pairs
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_cleaned_readings_meet_pairs_without_a_shuffle(spark, capsys):
    pairs = spark.createDataFrame([(1, 5, 90.0, True)], "estacion long, id long, dist_m double, buffer_300 boolean")
    traffic = spark.createDataFrame([(5, H(1), 1.0, 2.0, 3.0)] * 2, "id long, fecha timestamp_ntz, intensidad double, ocupacion double, carga double")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = ingest.join_readings_to_pairs(pairs, traffic)
        assert joined.count() == 2 and not shuffles(joined, capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_header_times_are_not_parsed_for_every_reading(spark, capsys):
    readings = spark.createDataFrame([
        traffic_row("20250701_010500", "01/07/2025 01:10:00", 5, "9"), traffic_row("20250701_020500", "01/07/2025 02:10:00", 5, "4"),
        traffic_row("20250701_020500", "no time", 5, "1")], TRAFFIC_READINGS)
    sums = ingest.document_sums(readings, since=H(2))
    assert [(r["fecha"], r["sum_intensidad"]) for r in sums.collect()] == [(H(2), 4.0)]
    sums.explain()
    assert not [line for line in capsys.readouterr().out.splitlines() if "RLIKE" in line and "fecha_hora" in line]
