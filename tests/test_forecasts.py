"""Day-ahead forecasts, the monthly backtest, and scoring of published tables on made-up series; the training jobs end to end."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from aerocast import jobs
from aerocast.operators import features, forecast, network
from aerocast.plans import  training
from aerocast.plans.ingest import HOURLY_COLUMNS
START = dt.datetime(2025, 7, 1)


def series(spark, n=1200, station=1, change_from=None, gap=()):
    """An hourly series with a daily cycle and slowly changing weather; from ``change_from`` on it is another one."""
    rng, level, rows = random.Random(station), 0.0, []
    for k in range(n):
        level = 0.9 * level + rng.gauss(0, 3)
        value = max(0.0, 40 + 25 * math.sin(2 * math.pi * k / 24) + level)
        if change_from is not None and k >= change_from:
            value = 500.0 + k % 7
        if k not in gap:
            rows.append((station, 12, START + dt.timedelta(hours=k), value))
    df = spark.createDataFrame(rows, "estacion long, magnitud int, timestamp timestamp_ntz, valor double")
    w = features.series_window()
    return df.withColumns({"valor_lag1": F.lag("valor").over(w), "valor_roll24": F.avg("valor").over(w.rowsBetween(-24, -1))}).na.drop()


def test_day_ahead_beats_the_last_reading_and_counts_its_origins(spark):
    gap = {1150, 1151}
    split = features.chronological_split(series(spark, gap=gap).unionByName(series(spark, 300, station=2))).cache()
    got = {(r["estacion"], r["horizon"]): r for r in forecast.day_ahead(split).collect()}
    assert sorted(got) == [(s, h) for s in (1, 2) for h in range(1, 25)]
    test = {r["timestamp"]: r["valor"] for r in split.where("estacion = 1 and split = 'test'").collect()}
    for horizon in (1, 5, 24):
        ahead = dt.timedelta(hours=horizon)
        off = [test[t + ahead] - v for t, v in test.items() if t + ahead in test]
        row = got[1, horizon]
        assert row["n_test"] == len(off) and row["y_pred"] >= 0
        assert math.isclose(row["rmse_last"], math.sqrt(sum(x * x for x in off) / len(off)))
        assert row["timestamp"] == START + dt.timedelta(hours=1199 + horizon)
    mean = lambda name: sum(got[1, h][name] for h in range(1, 25)) / 24
    assert mean("rmse") < 0.6 * mean("rmse_last")


def test_later_readings_do_not_change_what_was_learnt(spark):
    one, two = (features.chronological_split(series(spark, change_from=k)).where("split = 'train'") for k in (None, 1000))
    shares = [sorted(map(tuple, forecast.fit_shares(rows, forecast.usual_values(rows), 3).collect())) for rows in (one, two)]
    assert shares[0] == shares[1] and len(shares[0]) == 3


def test_a_constant_series_and_single_rows_have_forecasts(spark):
    rows = [(1, 12, START + dt.timedelta(hours=h), 7.0, 7.0, "train" if h < 8 else "test") for h in range(10)] + [(2, 12, START, 3.0, 3.0, "test")]
    split = spark.createDataFrame(rows, "estacion long, magnitud int, timestamp timestamp_ntz, valor double, valor_roll24 double, split string")
    got = {(r["estacion"], r["horizon"]): r for r in forecast.day_ahead(split, 2).collect()}
    assert {k: (r["y_pred"], r["n_test"], r["rmse"]) for k, r in got.items()} == {
        (1, 1): (7.0, 1, 0.0), (1, 2): (7.0, 0, None), (2, 1): (3.0, 0, None), (2, 2): (3.0, 0, None)}


def with_inputs(df):
    missing = [c for c in features.MODEL_INPUTS if c not in df.columns]
    return df.withColumns({c: F.sin(F.hour("timestamp") * (1 + k % 3)) for k, c in enumerate(missing)})


def test_network_models_never_see_the_station_they_forecast(spark):
    def rows(raised=None):
        rng, made = random.Random(3), []
        for station in (5, 6, 12, 40):
            for n in range(60):
                inputs = [rng.uniform(1, 50) for _ in network.INPUTS]
                valor = 0.5 * inputs[0] + 0.25 * inputs[3] + 2
                made.append((station, 8, n, valor * (9 if station == raised else 1), *inputs))
        return spark.createDataFrame([*made, (5, 9, 0, 1.0, *inputs)], ["estacion", "magnitud", "n", "valor", *network.INPUTS]).withColumn("magnitud", F.col("magnitud").cast("int"))

    def forecasts(train):
        new = rows().unionByName(rows().where("estacion = 5").withColumn("estacion", F.lit(77).cast("long")))
        return {(r.estacion, r.magnitud, r.n): r for r in network.forecast_network(new, network.fit_network_models(train)).collect()}

    plain, changed = forecasts(rows()), forecasts(rows(raised=6))
    # Station 77 is new; magnitude 9 has no other station to learn from but for the new one.
    assert {k[:2] for k in plain} == {(s, 8) for s in (5, 6, 12, 40, 77)} | {(77, 9)}
    assert all(abs(r.y_pred - r.valor) < 1e-3 for k, r in plain.items() if k[1] == 8)
    assert all(changed[k].y_pred == r.y_pred for k, r in plain.items() if k[0] == 6)
    assert any(changed[k].y_pred != r.y_pred for k, r in plain.items() if k[0] != 6)


def test_network_forecast_beats_the_last_reading(spark, small_dir):
    rows = jobs.network_forecast(spark, small_dir)
    before = jobs.feature_table(spark, small_dir).select("estacion", "magnitud", "timestamp", "valor_lag1")
    off = lambda guess: F.sqrt(F.avg((F.col("y_real") - F.col(guess)) ** 2))
    errors = rows.join(before, ["estacion", "magnitud", "timestamp"]).groupBy("magnitud").agg(off("y_pred").alias("ours"), off("valor_lag1").alias("last")).collect()
    assert errors and all(r.ours < r.last for r in errors)
