"""Whole-table checks of the ingestion jobs on the sf0.01 tables."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from aerocast.operators import cleaning, spatial
from aerocast.plans import ingest
from aerocast.sources.tables import Tables

AS_OF = "2026-01-01 00:00:00"


def _rounded(df, digits=6):
    return Counter(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_weighted_traffic_equals_the_row_level_path(spark, small_dir):
    t = Tables(spark, small_dir)
    fast = ingest.distance_weighted_traffic(t.traffic_readings, t.traffic_sensors, t.air_stations)
    pairs = spatial.station_sensor_pairs(t.air_stations, t.traffic_sensors)
    rows = ingest.clean_traffic(t.traffic_readings, t.traffic_sensors)
    slow = ingest.weighted_traffic(pairs, rows)
    assert _rounded(fast) == _rounded(slow.select(*fast.columns))


def test_radius_and_nearest_joins_equal_brute_force(spark, small_dir):
    t = Tables(spark, small_dir)
    air = [(r["codigo_corto"], r["st_x"], r["st_y"]) for r in spatial.air_station_points(t.air_stations).collect()
           if r["st_x"] is not None]
    sensors = {(r["id"], r["st_x"], r["st_y"]) for r in spatial.sensor_points(t.traffic_sensors).collect()
               if r["st_x"] is not None}
    want = {(a, s): math.hypot(ax - sx, ay - sy) for a, ax, ay in air for s, sx, sy in sensors
            if math.hypot(ax - sx, ay - sy) <= 400}
    got = {(r["estacion"], r["id"]): r["dist_m"]
           for r in spatial.station_sensor_pairs(t.air_stations, t.traffic_sensors).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)
    weather = ingest.clean_weather(t.weather_feed, t.weather_stations, AS_OF)
    cands = {(r[0], r[1], r[2]) for r in weather.select("estacion_meteo", "st_x_meteo", "st_y_meteo")
             .distinct().collect() if r[1] is not None}
    near = {r["estacion"]: (r["estacion_meteo"], r["distance_to_meteo"])
            for r in ingest.nearest_weather_station(t.air_stations, weather).collect()}
    for a, ax, ay in air:
        best = min(cands, key=lambda c: (math.hypot(ax - c[1], ay - c[2]), c[0]))
        assert near[a][0] == best[0]
        assert abs(near[a][1] - math.hypot(ax - best[1], ay - best[2])) < 1e-6


def test_hourly_rows_are_complete_live_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    hourly = ingest.hourly_dataset(t, AS_OF)
    assert hourly.columns == ingest.HOURLY_COLUMNS
    nulls = hourly.where(F.col("valor").isNull() | F.col("VV").isNull() | F.col("P").isNull()).count()
    assert nulls == 0
    assert hourly.where(F.col("timestamp") < F.lit("2025-12-30 00:00:00").cast("timestamp_ntz")).count() == 0
    live = ingest.clean_air(t.air_measurements, t.air_stations, AS_OF)
    assert hourly.count() <= live.count()
    assert hourly.join(live, ["estacion", "magnitud", "timestamp"], "left_anti").count() == 0


def test_history_keeps_every_clean_air_row_in_the_cut(spark, small_dir):
    t = Tables(spark, small_dir)
    hist = ingest.historical_dataset(t, AS_OF)
    air = ingest.clean_air_months(t.air_measurements, t.air_stations, AS_OF, 6)
    assert hist.count() == air.count()
    assert hist.select("estacion", "magnitud", "timestamp").distinct().count() == hist.count()
    live = ingest.clean_air(t.air_measurements, t.air_stations, AS_OF, None)
    assert live.select("estacion", "magnitud", "timestamp").distinct().count() == live.count()
    assert cleaning.drop_incomplete(hist).count() < hist.count()


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_spatial_and_hourly_plans_use_hash_joins_only(spark, small_dir):
    t = Tables(spark, small_dir)
    for df in (spatial.station_sensor_pairs(t.air_stations, t.traffic_sensors), ingest.hourly_dataset(t, AS_OF)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_time_cuts_reach_the_scan(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = _plan(ingest.clean_air(t.air_measurements, t.air_stations, AS_OF))
    assert "Or(GreaterThan(ano,2025),And(EqualTo(ano,2025),GreaterThanOrEqual(mes,12)))" in plan


def test_rerunning_the_hourly_job_replaces_its_stamp(spark, small_dir):
    from aerocast import jobs
    from aerocast.session import run_dir

    out = run_dir(spark, "hourly-rerun")
    first = jobs.hourly_dataset(spark, small_dir, AS_OF, out_dir=out).count()
    again = jobs.hourly_dataset(spark, small_dir, AS_OF, out_dir=out)
    assert again.count() == first
    assert spark.read.parquet(out).count() == first
