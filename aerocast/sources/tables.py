"""Declared schemas of the landed feed tables and a reader for them.

Feeds are read with these schemas instead of inferring them, so a scan never
needs a sampling pass and a malformed file cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HOURS = list(range(1, 25))
VALUE_FIELDS = [f"h{h:02d}" for h in HOURS]
FLAG_FIELDS = [f"v{h:02d}" for h in HOURS]
WIDE_FIELDS = VALUE_FIELDS + FLAG_FIELDS

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _fields(*pairs) -> list[T.StructField]:
    return [T.StructField(n, t, True) for n, t in pairs]


AIR_MEASUREMENTS = T.StructType(
    _fields(("snapshot", _S), ("provincia", _I), ("municipio", _I), ("estacion", _L),
            ("magnitud", _I), ("punto_muestreo", _S), ("ano", _I), ("mes", _I), ("dia", _I))
    + _fields(*[(f, _S) for f in WIDE_FIELDS])
)

AIR_STATIONS = T.StructType(
    _fields(("codigo_corto", _L), ("estacion", _S), ("direccion", _S), ("altitud", _I),
            ("longitud", _S), ("latitud", _S), ("cod_tipo", _S), ("nom_tipo", _S),
            ("fecha_alta", _S))
)

WEATHER_STATIONS = T.StructType(
    _fields(("codigo_corto", _L), ("estacion", _S), ("direccion", _S), ("altitud", _I),
            ("vv_81", _S), ("dv_82", _S), ("t_83", _S), ("hr_86", _S), ("pb_87", _S),
            ("p_89", _S), ("rs_88", _S), ("longitud", _S), ("latitud", _S))
)

WEATHER_RECORD = T.StructType(
    _fields(*[(n, _S) for n in ("provincia", "municipio", "estacion", "magnitud",
                                "punto_muestreo", "ano", "mes", "dia")])
    + _fields(*[(f, _S) for f in WIDE_FIELDS])
)

WEATHER_FEED = T.StructType(
    _fields(("snapshot", _S), ("records", T.ArrayType(WEATHER_RECORD, True)))
)

TRAFFIC_SENSORS = T.StructType(
    _fields(("id", _L), ("cod_cent", _S), ("nombre", _S), ("tipo_elem", _S),
            ("distrito", _I), ("longitud", _S), ("latitud", _S))
)

TRAFFIC_READINGS = T.StructType(
    _fields(("snapshot", _S), ("fecha_hora", _S), ("idelem", _L), ("intensidad", _S),
            ("ocupacion", _S), ("carga", _S), ("nivel_servicio", _S), ("error", _S))
)

FORECAST_LOG = T.StructType(
    _fields(("estacion", _L), ("magnitud", _I), ("timestamp", _TS), ("created_at", _TS),
            ("y_real", _D), ("y_pred", _D))
)

STATION_LABELS = T.StructType(
    _fields(("estacion", _L), ("nombre", _S), ("latitud", _D), ("longitud", _D))
)

SCHEMAS: dict[str, T.StructType] = {
    "air_measurements": AIR_MEASUREMENTS,
    "air_stations": AIR_STATIONS,
    "weather_stations": WEATHER_STATIONS,
    "weather_feed": WEATHER_FEED,
    "traffic_sensors": TRAFFIC_SENSORS,
    "traffic_readings": TRAFFIC_READINGS,
    "forecast_log": FORECAST_LOG,
    "station_labels": STATION_LABELS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table ``{base_dir}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the landed tables of one data folder: ``Tables(spark, d).air_measurements``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
