"""Distributed spatial joins on projected (metre) coordinates.

Catalyst has no spatial index: a bare distance predicate plans as a nested
loop.  Both joins here are equi-joins on grid cells instead.

* :func:`radius_join` uses cells as wide as the radius.  One side is exploded
  to its 3×3 block of neighbour cells, so each pair within the radius meets
  exactly once, and the distance filter runs after the hash join.
* :func:`nearest_join` searches square blocks that grow level by level.  With
  cell side ``s``, any point outside the 3×3 block around a query is at least
  ``s`` away, so a best match closer than ``s`` is provably the nearest.
  Queries left without such a match go on to the next, coarser level.  No
  level ever pairs every query with every candidate unless they really lie
  in the same block.  Each level is checkpointed to the shared folder and
  the search stops once every query is resolved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.parsing import parse_coordinate
from aerocast.functions.projection import project_coordinates
from aerocast.operators.cleaning import conform_air_catalog, conform_columns
from aerocast.session import materialize

RADIUS_M = 400.0
BANDS_M = (100.0, 200.0, 300.0)
DECAY_M = 150.0
# First cell side of the nearest-neighbour search in metres; each level's is four times the last.
NEAREST_CELL_M = 1000.0

_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    dx, dy = x1 - x2, y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def located(df: DataFrame, lon_col: str = "longitud", lat_col: str = "latitud",
            x_col: str = "st_x", y_col: str = "st_y") -> DataFrame:
    """Read coordinate text (comma or point) and add projected metres.

    Catalogues are small dimension tables, so the projected table is
    checkpointed once.  This also stops the optimizer from copying the
    projection formula into every later null check and join key.
    """
    parsed = df.withColumns({lon_col: parse_coordinate(lon_col), lat_col: parse_coordinate(lat_col)})
    return materialize(project_coordinates(parsed, lon_col, lat_col, x_col, y_col))


def air_station_points(stations: DataFrame) -> DataFrame:
    """``codigo_corto, nom_estacion, altitud, longitud, latitud, st_x, st_y`` of the air catalogue."""
    return located(conform_air_catalog(stations))


def weather_station_points(stations: DataFrame) -> DataFrame:
    """Weather catalogue with ``_meteo`` names: ``codigo_corto, nom_estacion_meteo, altitud_meteo,
    lon_meteo, lat_meteo, st_x_meteo, st_y_meteo``."""
    cat = conform_columns(
        stations,
        ["codigo_corto", "estacion", "altitud", "longitud", "latitud"],
        rename={"estacion": "nom_estacion_meteo", "altitud": "altitud_meteo",
                "longitud": "lon_meteo", "latitud": "lat_meteo"},
    )
    return located(cat, "lon_meteo", "lat_meteo", "st_x_meteo", "st_y_meteo")


def sensor_points(sensors: DataFrame) -> DataFrame:
    """Distinct traffic sensors (copies once) with ``id, cod_cent, longitud, latitud, st_x, st_y``."""
    cat = sensors.select("id", "cod_cent", "longitud", "latitud").dropDuplicates()
    return located(cat)


def distinct_locations(air: DataFrame, weather: DataFrame, sensors: DataFrame) -> DataFrame:
    """Distinct located points of the three catalogues: ``kind, code, st_x, st_y``."""
    parts = [
        located(air.select(F.lit("air").alias("kind"), F.col("codigo_corto").alias("code"),
                           "longitud", "latitud")),
        located(weather.select(F.lit("weather").alias("kind"), F.col("codigo_corto").alias("code"),
                               "longitud", "latitud")),
        located(sensors.select(F.lit("traffic").alias("kind"), F.col("id").alias("code"),
                               "longitud", "latitud")),
    ]
    points = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (points.select("kind", "code", "st_x", "st_y")
            .na.drop(subset=["st_x", "st_y"]).distinct())


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def _finite(name: str) -> Column:
    """Whether a coordinate is a number; null, NaN and infinite ones are not."""
    return F.coalesce(F.abs(F.col(name)) < float("inf"), F.lit(False))


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius: float = RADIUS_M,
    left_key: str = "estacion",
    right_key: str = "id",
    left_xy: Sequence[str] = ("st_x", "st_y"),
    right_xy: Sequence[str] = ("st_x", "st_y"),
) -> DataFrame:
    """All ``(left_key, right_key, dist_m)`` pairs with planar distance ``<= radius``.

    Points with a null coordinate take no part.  Each side should hold one
    row per point; duplicate points give duplicate pairs.
    """
    lx, ly = left_xy
    rx, ry = right_xy
    lpts = left.select(F.col(left_key).alias("__lk"), F.col(lx).alias("__lx"),
                       F.col(ly).alias("__ly")).na.drop(subset=["__lx", "__ly"])
    rpts = right.select(F.col(right_key).alias("__rk"), F.col(rx).alias("__rx"),
                        F.col(ry).alias("__ry")).na.drop(subset=["__rx", "__ry"])
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in _NEIGHBOURS])
    lcells = (lpts.withColumn("__o", F.explode(offsets))
              .withColumn("__cx", _cell(F.col("__lx"), radius) + F.col("__o.dx"))
              .withColumn("__cy", _cell(F.col("__ly"), radius) + F.col("__o.dy"))
              .drop("__o"))
    rcells = rpts.withColumns({"__cx2": _cell(F.col("__rx"), radius),
                               "__cy2": _cell(F.col("__ry"), radius)})
    joined = lcells.join(rcells, (F.col("__cx") == F.col("__cx2")) & (F.col("__cy") == F.col("__cy2")))
    dist = planar_distance(F.col("__lx"), F.col("__ly"), F.col("__rx"), F.col("__ry"))
    return (joined.withColumn("dist_m", dist)
            .where(F.col("dist_m") <= radius)
            .select(F.col("__lk").alias(left_key), F.col("__rk").alias(right_key), "dist_m"))


def distance_bands(pairs: DataFrame, bands: Sequence[float] = BANDS_M, decay: float = DECAY_M,
                   with_weight: bool = True) -> DataFrame:
    """Cumulative ``buffer_<band>`` flags (inclusive) and the weight ``exp(-dist_m/decay)``."""
    cols = {f"buffer_{int(b)}": F.col("dist_m") <= b for b in bands}
    if with_weight:
        cols["peso"] = F.exp(-F.col("dist_m") / decay)
    return pairs.withColumns(cols)


def station_sensor_pairs(stations: DataFrame, sensors: DataFrame, radius: float = RADIUS_M) -> DataFrame:
    """Air station to traffic sensor pairs within ``radius`` with band flags (no weight)."""
    st = air_station_points(stations).select(F.col("codigo_corto").alias("estacion"), "st_x", "st_y")
    se = sensor_points(sensors).select("id", "st_x", "st_y").dropDuplicates(["id", "st_x", "st_y"])
    return distance_bands(radius_join(st, se, radius), with_weight=False)


def nearest_join(
    queries: DataFrame,
    candidates: DataFrame,
    query_key: str = "estacion",
    candidate_key: str = "estacion_meteo",
    query_xy: Sequence[str] = ("st_x", "st_y"),
    candidate_xy: Sequence[str] = ("st_x_meteo", "st_y_meteo"),
    first_cell: float = NEAREST_CELL_M,
    distance_col: str = "distance_to_meteo",
    within: str | None = None,
) -> DataFrame:
    """The nearest candidate of every query point, ties to the lowest candidate key.

    Returns ``query_key, candidate_key, distance_col`` for each query with
    coordinates that found a candidate; queries without one are absent (a
    left join onto the queries gives them nulls).  There is no distance limit: cells
    grow until every query has its answer.

    With ``within``, a text column of both sides, a query only meets candidates that share its
    value, and the column is part of the result.
    """
    qx, qy = query_xy
    cx, cy = candidate_xy
    group = F.lit("") if within is None else F.col(within)
    q = queries.select(group.alias("__w"), F.col(query_key).alias("__q"), F.col(qx).alias("__qx"),
                       F.col(qy).alias("__qy")).where(_finite("__qx") & _finite("__qy"))
    c = candidates.select(group.alias("__cw"), F.col(candidate_key).alias("__c"), F.col(cx).alias("__cx"),
                          F.col(cy).alias("__cy")).where(_finite("__cx") & _finite("__cy"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in _NEIGHBOURS])
    lead = "" if within is None else f"{within} string, "
    empty = queries.sparkSession.createDataFrame(
        [], f"{lead}{query_key} bigint, {candidate_key} bigint, {distance_col} double")
    c = materialize(c)
    if c.isEmpty():
        return empty
    found = []
    # A query without any candidate would keep the cells growing for ever.
    remaining = materialize(q.join(c.select(F.col("__cw").alias("__w")).distinct(), "__w", "left_semi"))
    size = first_cell
    while not remaining.isEmpty():
        qcells = (remaining.withColumn("__o", F.explode(offsets))
                  .withColumn("__gx", _cell(F.col("__qx"), size) + F.col("__o.dx"))
                  .withColumn("__gy", _cell(F.col("__qy"), size) + F.col("__o.dy"))
                  .drop("__o"))
        ccells = c.withColumns({"__gx2": _cell(F.col("__cx"), size), "__gy2": _cell(F.col("__cy"), size)})
        pairs = qcells.join(ccells, (F.col("__w") == F.col("__cw")) & (F.col("__gx") == F.col("__gx2"))
                            & (F.col("__gy") == F.col("__gy2")))
        best = (pairs.withColumn("__d", planar_distance(F.col("__qx"), F.col("__qy"),
                                                        F.col("__cx"), F.col("__cy")))
                .groupBy("__w", "__q")
                .agg(F.min(F.struct(F.col("__d").alias("d"), F.col("__c").alias("c"))).alias("__b"))
                # Proven nearest only when closer than the block's inner margin.
                .where(F.col("__b.d") < size)
                .select("__w", "__q", F.col("__b.c").alias("__c"), F.col("__b.d").alias("__d")))
        best = materialize(best)
        found.append(best)
        # Each level starts from stored rows, so the plan stays linear in the levels.
        remaining = materialize(remaining.join(best.select("__w", "__q"), ["__w", "__q"], "left_anti"))
        size *= 4
    if not found:
        return empty
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    shared = [] if within is None else [F.col("__w").alias(within)]
    return out.select(*shared, F.col("__q").alias(query_key), F.col("__c").alias(candidate_key),
                      F.col("__d").alias(distance_col))
