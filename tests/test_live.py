"""The live board: one latest valid reading a series, whatever order deliveries arrive in."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aerocast.plans import ingest
from aerocast.session import run_dir
from aerocast.sources.tables import AIR_MEASUREMENTS, Tables
from aerocast.streaming.live import read_live_board, run_live_board


def record(snapshot, day, hours, station=1, magnitude=12):
    """A day record with the valid ``hours`` (number to value); all others are flagged not valid."""
    values = [hours.get(h) for h in range(1, 25)]
    return (snapshot, 28, 1, station, magnitude, "p", 2025, 7, day, *values, *["V" if h in hours else "N" for h in range(1, 25)])


def board(spark, batches):
    """The board after each batch; the stream stops in between."""
    base = run_dir(spark, "live-test")
    out = []
    for rows in batches:
        spark.createDataFrame(rows, AIR_MEASUREMENTS).coalesce(1).write.mode("append").parquet(f"{base}/source")
        run_live_board(spark, f"{base}/source", f"{base}/checkpoint", f"{base}/board")
        out.append({(r["estacion"], r["magnitud"]): (str(r["timestamp"]), r["valor"], r["snapshot"])
                    for r in read_live_board(spark, f"{base}/board").collect()})
    return out


def test_board_falls_back_when_a_correction_withdraws_its_reading(spark):
    got = board(spark, [
        [record("20250702_010000", 1, {5: "7", 24: "8"}), record("20250702_010000", 1, {3: "1"}, station=2)],
        [record("20250702_090000", 2, {8: " 9 ", 9: "x"})],
        [record("20250703_010000", 2, {}), record("20250703_010000", 1, {}, station=2)],  # withdraws both
        [record("20250701_230000", 2, {23: "5"}), record("20250702_010000", 1, {5: "7", 24: "8"})],  # too old to count, and a repeat
        [record("20250704_010000", 1, {5: "6"}), record("20250704_010000", 1, {5: "4"})],
    ])
    first = ("2025-07-02 00:00:00", 8.0, "20250702_010000")
    assert got == [
        {(1, 12): first, (2, 12): ("2025-07-01 03:00:00", 1.0, "20250702_010000")},
        {(1, 12): ("2025-07-02 08:00:00", 9.0, "20250702_090000"), (2, 12): ("2025-07-01 03:00:00", 1.0, "20250702_010000")},
        {(1, 12): first}, {(1, 12): first}, {(1, 12): ("2025-07-01 05:00:00", 4.0, "20250704_010000")}]


def test_any_order_gives_the_latest_clean_reading(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.001")
    air = tables.air_measurements.where(F.col("magnitud").isin(6, 12))
    rows = [tuple(r) for r in air.collect()]
    clean = ingest.clean_air(air, tables.air_stations, window_hours=None).where("valor IS NOT NULL AND timestamp IS NOT NULL")
    want = {(r["estacion"], r["magnitud"]): (str(r["t"]["timestamp"]), r["t"]["valor"])
            for r in clean.groupBy("estacion", "magnitud").agg(F.max(F.struct("timestamp", "valor")).alias("t")).collect()}
    rng = random.Random(4)
    for parts in (1, 3):
        rng.shuffle(rows)
        last = board(spark, [rows[n::parts] for n in range(parts)])[-1]
        assert {k: v[:2] for k, v in last.items()} == want and want
