"""Round trips of the feed readers, sinks and streaming jobs on small files made by the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import pathlib
import random
import uuid

import pytest
from pyspark.sql import functions as F

from aerocast.operators import monitoring
from aerocast.plans.publish import publish, publish_slices
from aerocast.session import run_dir
from aerocast.sources import  versions
from aerocast.sources.tables import FORECAST_LOG
from aerocast.streaming import summaries

TS = dt.datetime


@pytest.fixture()
def folder(spark):
    return run_dir(spark, f"io-{uuid.uuid4().hex[:6]}").removeprefix("file:")


def _log_rows(n, station=1, start=TS(2025, 7, 1)):
    return [(station, 12, start + dt.timedelta(hours=i), start + dt.timedelta(hours=i + 1),
             float(i % 5), float(i % 3) if i % 11 else None) for i in range(n)]


def test_publish_partitioned_round_trip_is_exact(spark, folder):
    df = spark.createDataFrame(_log_rows(30) + _log_rows(30, station=2) + _log_rows(3), FORECAST_LOG)
    back = publish(df, f"{folder}/log", partition_by=["estacion"])
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    again = publish(df, f"{folder}/log", partition_by=["estacion"])
    assert again.count() == df.count()


def test_publishing_replaces_whole_tables_and_single_slices(spark, folder):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "stamp string, n int")
    publish(rows, f"{folder}/whole", partition_by=["stamp"])
    assert [tuple(r) for r in publish(rows.where("n = 3"), f"{folder}/whole", partition_by=["stamp"]).collect()] == [("b", 3)]
    assert publish_slices(rows.limit(0), f"{folder}/slices", "stamp", ["a"]).count() == 0
    publish_slices(rows, f"{folder}/slices", "stamp", ["a", "b", "c"])
    # Run again, slice a has a single row left and slice b none.
    again = publish_slices(rows.where("n = 2"), f"{folder}/slices", "stamp", ["a", "b", "c"])
    assert [tuple(r) for r in again.collect()] == [("a", 2)]
    assert publish_slices(rows.where("n = 3"), f"{folder}/slices", "stamp", ["b"]).count() == 2


def test_a_slice_is_not_scattered_over_the_files_of_all_tasks(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).select(F.concat(F.lit("s"), F.col("id") % 5).alias("stamp"), "id")
    assert publish_slices(rows, f"{tmp_path}/slices", "stamp", [f"s{k}" for k in range(5)]).count() == 400
    assert len(list(tmp_path.glob("slices/stamp=*/*.parquet"))) == 5


def _day(snapshot, dia, h01):
    vals = [h01] + [None] * 23
    flags = ["V"] + ["N"] * 23
    return (snapshot, 28, 1, 1, 12, "p", 2025, 7, dia, *vals, *flags)


def test_streaming_summary_equals_batch_and_survives_restart(spark, folder):
    rows = _log_rows(40) + _log_rows(25, station=2) + [(1, 12, TS(2025, 7, 1), TS(2025, 9, 1), 90.0, 1.0)]
    log = spark.createDataFrame(rows, FORECAST_LOG)
    source, ckpt, out = f"{folder}/src", f"{folder}/ckpt", f"{folder}/out"
    first, second = log.where(F.col("created_at") < TS(2025, 7, 2)), log.where(F.col("created_at") >= TS(2025, 7, 2))
    first.write.mode("append").parquet(source)
    summaries.run_station_alerts(spark, source, ckpt, out)
    second.write.mode("append").parquet(source)
    summaries.run_station_alerts(spark, source, ckpt, out)
    summaries.run_station_alerts(spark, source, ckpt, out)
    got = sorted(tuple(r) for r in summaries.read_station_alerts(spark, out).collect())
    want = sorted(tuple(r) for r in monitoring.station_summary(monitoring.error_alerts(log)).select(
        "estacion", "predictions", "alerts", "last_timestamp").collect())
    assert got == want


def test_summary_state_does_not_grow_with_distinct_errors(spark, folder):
    rng = random.Random(3)
    rows = [(1 + k % 2, 12, TS(2025, 7, 1), TS(2025, 7, 1), 50.0, 50.0 + 40 * rng.random() ** 3) for k in range(6000)]
    rows += [(1, 12, TS(2025, 7, 2), TS(2025, 7, 2), None, 1.0), (2, 12, TS(2025, 7, 3), TS(2025, 7, 2), 5.0, 5.0), (3, 12, TS(2025, 7, 3), TS(2025, 7, 2), 5.0, None)]
    log = spark.createDataFrame(rows, FORECAST_LOG).repartition(4)
    log.write.parquet(f"{folder}/src")
    summaries.run_station_alerts(spark, f"{folder}/src", f"{folder}/ckpt", f"{folder}/out", files_per_batch=1)
    want = monitoring.station_summary(monitoring.error_alerts(log))
    assert sorted(map(tuple, summaries.read_station_alerts(spark, f"{folder}/out").collect())) == sorted(map(tuple, want.collect()))
    last = versions.latest_version(spark, f"{folder}/out/state")
    state = versions.read_version(spark, f"{folder}/out/state", summaries.STATE_SCHEMA, last)
    # Errors within a factor of a million lie in 160 ranges.
    assert last >= 3 and log.select("y_pred").distinct().count() > 5900 and state.count() < 2 * 200


def test_error_ranges_keep_the_order_of_errors(spark):
    errors = [0.0, 5e-324, 0.1, 0.3, 0.5, 1.0, 1.0000000000000002, 7.999999999999999, 8.0, 1e300]
    rows = spark.createDataFrame([(e,) for e in errors], "error double").select("error", summaries.error_range(F.col("error")).alias("n"))
    numbers = [r["n"] for r in rows.orderBy("error").collect()]
    assert numbers == sorted(numbers) and len(set(numbers)) >= 7
