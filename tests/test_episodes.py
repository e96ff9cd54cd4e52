"""Episodes, complete series, maps, forecast ranges and explained alerts on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from aerocast import jobs
from aerocast.operators.episodes import pollution_episodes
from aerocast.operators.gaps import fill_gaps
from aerocast.operators.graph import connected_components
from aerocast.operators.heatmap import pollution_map
from aerocast.operators.monitoring import explain_alerts
from aerocast.operators.ranges import forecast_ranges

START = dt.datetime(2025, 7, 1)
READING = "estacion bigint, magnitud int, timestamp timestamp_ntz, valor double"
POINT = "estacion bigint, st_x double, st_y double"


def hour(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def test_components_of_long_chains(spark):
    order = list(range(300))
    random.Random(4).shuffle(order)
    links = list(zip(order, order[1:])) + [(1000, 1001), (1001, 1000), (2000, 2000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{n: 0 for n in range(300)}, 1000: 1000, 1001: 1000}


def test_episodes_match_a_search_over_all_pairs(spark):
    rng = random.Random(11)
    points = {1: (0.0, 0.0), 2: (4000.0, 0.0), 3: (8000.0, 3000.0), 4: (30_000.0, 0.0), 5: (None, None), 6: (30_000.0, 5000.0)}
    # A high reading is 100 among many low ones; station 4 stays high for three days on end.
    rows = [(s, m, hour(h), 100.0 if (s == 4 and 20 <= h < 92) or rng.random() < 0.08 else 1.0)
            for s in points for m in (8, 12) for h in range(400) if s == 4 or rng.random() < 0.95]
    high = [(s, m, t, v) for s, m, t, v in rows if v > 2 * mean(x[3] for x in rows if x[:2] == (s, m))]

    def near(a, b):
        return a == b or (None not in points[a] + points[b] and math.dist(points[a], points[b]) <= 5000)

    todo, want = set(high), []
    while todo:
        group, edge = [], [todo.pop()]
        while edge:
            x = edge.pop()
            group.append(x)
            linked = {y for y in todo if y[1] == x[1] and abs(y[2] - x[2]) <= dt.timedelta(hours=1) and near(x[0], y[0])}
            todo -= linked
            edge += linked
        first = min(x[2] for x in group)
        want.append((group[0][1], first, min(x[0] for x in group if x[2] == first), max(x[2] for x in group),
                     len({x[0] for x in group}), len(group), max(x[3] for x in group)))
    got = pollution_episodes(spark.createDataFrame(rows, READING), spark.createDataFrame([(s, *p) for s, p in points.items()], POINT))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert max(r[5] for r in want) >= 72


def test_no_reading_changes_its_own_estimate(spark):
    rng = random.Random(2)
    hours = [h for h in range(24 * 12) if h not in (5, 6, 7, 50) and not 100 <= h < 150]
    rows = [(1, 8, hour(h), float(rng.randint(0, 60))) for h in hours]
    changed = {0, 8, 74, 99, 150, 200, hours[-1]}
    tables = [rows + [(2, 8, hour(3), 4.0)], [(s, m, t, v + 500 if (t - START) / dt.timedelta(hours=1) in changed else v) for s, m, t, v in rows]]
    before, after = ({(r.estacion, r.timestamp): r for r in fill_gaps(spark.createDataFrame(t, READING)).collect()} for t in tables)
    assert sorted(t for s, t in before if s == 1) == [hour(h) for h in range(24 * 12)]
    assert {t for (s, t), r in before.items() if s == 1 and r.valor is not None} == {hour(h) for h in hours}
    assert before[2, hour(3)].valor == 4 and before[2, hour(3)].estimate is None
    assert all(r.estimate >= 0 for (s, _), r in before.items() if s == 1)
    # One at a time, since the changed hours are neighbours of others.
    for h in changed:
        alone = [(s, m, t, v + 500 if t == hour(h) else v) for s, m, t, v in rows]
        again = fill_gaps(spark.createDataFrame(alone, READING)).where(F.col("timestamp") == F.lit(hour(h)).cast("timestamp_ntz")).first()
        assert again.estimate == before[1, hour(h)].estimate
    assert after[1, hour(6)].estimate > before[1, hour(6)].estimate


def test_estimates_beat_repeating_the_previous_reading(spark, small_dir):
    rows = jobs.fill_gaps(spark, small_dir).orderBy("estacion", "magnitud", "timestamp").collect()
    errors, last = {}, {}
    for r in rows:
        key = r.estacion, r.magnitud
        if r.valor is not None:
            if key in last:
                errors.setdefault(key, []).append(((r.valor - r.estimate) ** 2, (r.valor - last[key]) ** 2))
            last[key] = r.valor
    ours, repeating = (mean(math.sqrt(mean(e[k] for e in es)) for es in errors.values()) for k in (0, 1))
    assert ours < 0.85 * repeating


def test_map_matches_all_squares(spark):
    points = {1: (100.0, 200.0), 2: (1900.0, -700.0), 3: (50_000.0, 0.0), 4: (None, 1.0)}
    readings = [(1, 8, hour(0), 10.0), (2, 8, hour(0), 30.0), (3, 8, hour(0), 7.0), (4, 8, hour(0), 9.0), (1, 8, hour(1), 0.0), (2, 9, hour(0), 0.1)]
    want = {}
    for m, t in {(r[1], r[2]) for r in readings}:
        for x in range(-10, 120):
            for y in range(-12, 12):
                reach = [(math.dist(points[s], (500 * x + 250, 500 * y + 250)), v) for s, m2, t2, v in readings
                         if (m2, t2) == (m, t) and None not in points[s]]
                reach = [(d, v) for d, v in reach if d <= 3000]
                if reach:
                    weights = [math.exp(-d / 1000) for d, _ in reach]
                    want[m, t, x, y] = sum(w * v for w, (_, v) in zip(weights, reach)) / sum(weights), len(reach), min(reach)[0]
    got = pollution_map(spark.createDataFrame(readings, READING), spark.createDataFrame([(s, *p) for s, p in points.items()], POINT)).collect()
    assert len(got) == len(want) > 200
    for r in got:
        assert (r.valor, r.stations, r.nearest_m) == pytest.approx(want[r.magnitud, r.timestamp, r.cell_x, r.cell_y])


def test_ranges_count_earlier_runs_only(spark):
    log = [(1, 12, hour(h), hour(h + 1), float(h % 50), 0.0) for h in range(120)]
    odd = [(1, 12, hour(500), hour(120 + 1), None, 10.0), (1, 12, hour(501), hour(24 * 31 + 5), 3.0, float("nan")), (2, 12, hour(502), hour(300), 1.0, 1.0)]
    rows = spark.createDataFrame(log + log[:3] + odd, "estacion bigint, magnitud int, timestamp timestamp_ntz, created_at timestamp_ntz, y_real double, y_pred double")
    got = {r.timestamp: r for r in forecast_ranges(rows).collect()}
    assert len(got) == 123 and got[hour(99)].lower is None
    errors = sorted(float(h % 50) for h in range(100))
    assert (got[hour(100)].lower, got[hour(100)].upper, got[hour(100)].inside) == (errors[4], errors[94], False)
    errors = sorted(float(h % 50) for h in range(120))
    assert (got[hour(500)].lower, got[hour(500)].upper, got[hour(500)].inside) == (10 + errors[5], 10 + errors[113], None)
    assert got[hour(501)].y_pred is None and got[hour(501)].lower is None


def test_alerts_are_explained_by_what_was_unusual(spark):
    log = [(1, 12, hour(24 * d), hour(24 * d + 1), 50.0 if d in (7, 8) else 1.0, 0.0) for d in range(20)]
    wind = [1.0 + d % 2 + (30 if d == 7 else 0) for d in range(20)]
    weather = [(70, hour(24 * d + h), wind[d] if h == 0 else 500.0, 5.0, None, 1.0 if d == 7 else None, float(d)) for d in range(20) for h in (0, 1)]
    traffic = [(1, hour(24 * d), float(d % 3)) for d in range(20) if d != 8] + [(1, None, 1e9)]
    got = {r.timestamp: r for r in explain_alerts(
        spark.createDataFrame(log, "estacion bigint, magnitud int, timestamp timestamp_ntz, created_at timestamp_ntz, y_real double, y_pred double"),
        spark.createDataFrame([(1, 70)], "estacion bigint, estacion_meteo bigint"),
        spark.createDataFrame(weather, "estacion_meteo bigint, timestamp_meteo timestamp_ntz, VV double, T double, HR double, PB double, P double"),
        spark.createDataFrame(traffic, "estacion bigint, fecha timestamp_ntz, intensidad_w double")).collect()}
    assert set(got) == {hour(24 * 7), hour(24 * 8)}
    a, b = got[hour(24 * 7)], got[hour(24 * 8)]
    assert a.d_VV == pytest.approx((wind[7] - mean(wind)) / stdev(wind)) and a.cause == "VV" and a.error == 50
    assert (a.d_T, a.d_HR, a.d_PB) == (None, None, None)
    assert b.cause is None and b.d_traffic is None and b.d_P is not None
