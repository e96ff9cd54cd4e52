"""A live board of each series' latest valid reading, kept while deliveries stream in.

A delivery of a day replaces all earlier ones of that day, and may withdraw the very reading that the
board shows.  The stream therefore keeps for each series, in Spark's state store, the newest
delivery of every day with the latest valid hour in it.  The board shows the latest of those, so a
withdrawn reading gives way to the latest hour that is still valid.  Rows may arrive in any order,
any number of times.

Each row is cut down to its latest valid hour before it is shuffled.  A series' state has one small
entry for each day, so it grows with time, not with deliveries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aerocast.functions.parsing import parse_reading
from aerocast.functions.timefmt import assemble_timestamp
from aerocast.operators.cleaning import AIR_CODE_TYPES, typed_codes
from aerocast.sources.tables import AIR_MEASUREMENTS, FLAG_FIELDS, VALUE_FIELDS
from aerocast.sources.versions import latest_version, read_version, write_version

BOARD_SCHEMA = "estacion bigint, magnitud int, timestamp timestamp_ntz, valor double, snapshot string"
#: Parallel arrays with an entry for each day: day, newest delivery, and its latest valid hour.
_STATE_SCHEMA = "days array<int>, snapshots array<string>, hours array<int>, values array<double>"


def latest_valid_hours(records: DataFrame) -> DataFrame:
    """``estacion, magnitud, day, snapshot, hour, valor``: each day record's latest valid reading.

    ``day`` is the date as one number, ``hour`` 1 to 24; ``hour`` and ``valor`` are null for a record without
    a valid, readable value.  Records of an impossible date have no hours and are dropped.
    """
    readings = F.array(*[F.struct(F.lit(n + 1).alias("hour"), F.when(F.col(flag) == "V", parse_reading(value)).alias("valor"))
                         for n, (value, flag) in enumerate(zip(VALUE_FIELDS, FLAG_FIELDS))])
    latest = F.array_max(F.filter(readings, lambda r: r["valor"].isNotNull()))
    rows = typed_codes(records, AIR_CODE_TYPES)
    rows = rows.where(assemble_timestamp("ano", "mes", "dia", F.lit(1)).isNotNull())
    day = F.col("ano") * 10000 + F.col("mes") * 100 + F.col("dia")
    return rows.select("estacion", "magnitud", day.alias("day"), "snapshot", latest.alias("latest")).select(
        "estacion", "magnitud", "day", "snapshot", "latest.hour", "latest.valor")


def update_series(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Takes in a series' new records and gives the line of the board, with day 0 if nothing is valid.

    Of records that share a day's newest stamp the latest hour counts, and of two values of that hour
    the smaller.
    """
    days, *parts = state.get if state.exists else ([], [], [], [])
    known = dict(zip(days, zip(*parts)))
    for frame in frames:
        for day, snapshot, hour, valor in zip(frame["day"], frame["snapshot"], frame["hour"], frame["valor"]):
            new = (snapshot, 0, 0.0) if pd.isna(hour) else (snapshot, int(hour), float(valor))
            old = known.get(int(day))
            if old is None or (new[0], new[1], -new[2]) > (old[0], old[1], -old[2]):
                known[int(day)] = new
    state.update((list(known), *(list(column) for column in zip(*known.values()))))
    day = max((d for d, (_, hour, _) in known.items() if hour), default=0)
    snapshot, hour, valor = known.get(day, ("", 0, 0.0))
    yield pd.DataFrame({"estacion": [key[0]], "magnitud": [key[1]], "day": [day], "snapshot": [snapshot], "hour": [hour], "valor": [valor]})


def run_live_board(spark: SparkSession, source: str, checkpoint: str, output: str,
                   files_per_batch: int | None = None) -> None:
    """Takes in every file of air records under ``source`` and publishes the board after each batch.

    Runs to completion; call again when more files have arrived and it resumes from ``checkpoint``,
    which belongs to ``output``.  Read the board with :func:`read_live_board`.
    """
    reader = spark.readStream.schema(AIR_MEASUREMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = latest_valid_hours(reader.parquet(source)).groupBy("estacion", "magnitud").applyInPandasWithState(
        update_series, "estacion bigint, magnitud int, day int, snapshot string, hour int, valor double",
        _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        day = F.col("day")
        hour = assemble_timestamp(F.floor(day / 10000).cast("int"), (F.floor(day / 100) % 100).cast("int"), day % 100, "hour")
        changed = batch.select("estacion", "magnitud", hour.alias("timestamp"), "valor", "snapshot")
        before = read_version(spark, output, BOARD_SCHEMA, latest_version(spark, output, batch_id))
        # Changed lines win over those published before; one without a reading leaves the board.
        both = before.withColumn("changed", F.lit(0)).unionByName(changed.withColumn("changed", F.lit(1)))
        newest = both.groupBy("estacion", "magnitud").agg(F.max_by(F.struct("timestamp", "valor", "snapshot"), "changed").alias("line"))
        write_version(newest.select("estacion", "magnitud", "line.*").where("timestamp IS NOT NULL"), output, batch_id)

    query = (lines.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_live_board(spark: SparkSession, output: str) -> DataFrame:
    """The board published last."""
    return read_version(spark, output, BOARD_SCHEMA, latest_version(spark, output))
