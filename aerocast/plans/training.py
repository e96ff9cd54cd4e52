"""Monthly retraining and hourly scoring jobs.

``retrain``: history → features → chronological split (stored once) →
one forest per modelled station → holdout scores → catalogue overwrite.

``inference``: live hourly table → the same feature steps → each station's
saved model → append to the predictions table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.operators.cleaning import select_series
from aerocast.operators.features import MODEL_INPUTS, SERIES_KEY, chronological_split, feature_table
from aerocast.operators.forest import apply_forests, fit_forests
from aerocast.operators.models import (
    ForestSettings, apply_models, read_catalog, score_stations, split_scores,
    train_station_models, write_catalog,
)
from aerocast.plans.ingest import (
    DEFAULT_AS_OF, HISTORY_MONTHS, TRAFFIC_FEATURES, historical_dataset, hourly_dataset,
)
from aerocast.plans.publish import publish
from aerocast.session import materialize
from aerocast.sources.sinks import append_predictions

TARGET_MAGNITUDE = 12


@dataclass
class RetrainResult:
    """Where one retraining run left its outputs."""

    history_path: str
    split_path: str
    model_dir: str
    catalog_path: str
    models: DataFrame
    scores: DataFrame
    catalog: DataFrame


def modelled_split(history: DataFrame, stations: DataFrame, magnitude: int = TARGET_MAGNITUDE,
                   min_rows: int = 100) -> DataFrame:
    """Feature rows of the listed stations' target series, numbered and split 80/20."""
    feats = select_series(feature_table(history), stations, magnitude)
    return chronological_split(feats, min_rows=min_rows)


def retrain(tables, work_dir: str, as_of=DEFAULT_AS_OF, months: int = HISTORY_MONTHS,
            settings: ForestSettings = ForestSettings(), catalog_path: str | None = None,
            magnitude: int = TARGET_MAGNITUDE) -> RetrainResult:
    """Build the history, fit one model per modelled station and overwrite the catalogue.

    Modelled stations are those of ``tables.station_labels``.  The history
    and the split feature table are written once under ``work_dir`` and
    every fit reads its own station's rows from there.
    """
    spark = tables.spark
    history_path = f"{work_dir}/history"
    split_path = f"{work_dir}/split"
    model_dir = f"{work_dir}/models"
    catalog_path = catalog_path or f"{work_dir}/catalog"
    history = publish(historical_dataset(tables, as_of, months), history_path)
    split = publish(modelled_split(history, tables.station_labels, magnitude), split_path,
                    partition_by=["estacion"])
    models = train_station_models(split, model_dir, settings)
    scored = apply_models(split, models)
    scores = materialize(split_scores(scored))
    catalog = write_catalog(models, scores, catalog_path)
    return RetrainResult(history_path, split_path, model_dir, catalog_path, models, scores,
                         catalog)


def monthly_backtest(features: DataFrame, work_dir: str, months: int = HISTORY_MONTHS,
                     settings: ForestSettings = ForestSettings(), min_rows: int = 100) -> DataFrame:
    """Replays the monthly retraining: each month is forecast by models that knew earlier hours only.

    ``features`` are the feature rows of the modelled series.  A row tests the model of its own month and
    trains those of the next ``months``; models with fewer than ``min_rows`` training rows are left out.  The
    forests of all series and months are grown together and go to ``work_dir``, so those in use and their
    catalogue stay as they are.  Returns ``estacion, magnitud, month, n_train, n_test, rmse`` and
    ``rmse_last``, the error of repeating the last reading.
    """
    key = [*SERIES_KEY, "month"]
    rows = materialize(features.withColumn("month", F.to_date(F.date_trunc("month", "timestamp"))))
    tests = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_test"))
    later = F.explode(F.sequence(F.lit(1), F.lit(months)))
    known = (rows.withColumn("__later", later).withColumn("month", F.add_months("month", F.col("__later"))).drop("__later")
             .join(tests.select(*key), key, "left_semi"))
    sizes = known.groupBy(*key).agg(F.count(F.lit(1)).alias("n_train")).where(F.col("n_train") >= min_rows)
    forests = publish(fit_forests(known.join(sizes.select(*key), key, "left_semi"), key, MODEL_INPUTS, settings=settings),
                      f"{work_dir}/models")
    scored = apply_forests(rows, forests, key, MODEL_INPUTS)
    rmse = lambda guess: F.sqrt(F.avg((F.col("valor") - F.col(guess)) ** 2))
    errors = scored.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_test"), rmse("y_pred").alias("rmse"), rmse("valor_lag1").alias("rmse_last"))
    return errors.join(sizes, key).select(*key, "n_train", "n_test", "rmse", "rmse_last")


def traffic_trial(features: DataFrame, traffic: DataFrame, work_dir: str,
                  settings: ForestSettings = ForestSettings(), min_rows: int = 100) -> DataFrame:
    """Does nearby traffic help?  Forests with and without traffic inputs, fitted on the same hours.

    ``features`` are the feature rows of the modelled series and ``traffic`` the weighted sums by ``estacion`` and
    ``fecha``.  Hours without traffic are left out only here, so lags have seen them.  Models go to
    ``work_dir``.  Returns ``estacion, magnitud, n_train, n_test, rmse_without, rmse_with``.
    """
    rows = features.join(traffic.withColumnRenamed("fecha", "timestamp"), ["estacion", "timestamp"])
    scored = materialize(chronological_split(rows, min_rows=min_rows))
    for name, inputs in (("without", MODEL_INPUTS), ("with", [*MODEL_INPUTS, *TRAFFIC_FEATURES])):
        models = train_station_models(scored, f"{work_dir}/{name}", settings, inputs)
        scored = apply_models(scored, models, prediction_col=f"pred_{name}")
    test = F.col("split") == "test"
    rmse = lambda guess: F.sqrt(F.avg(F.when(test, (F.col("valor") - F.col(guess)) ** 2)))
    return scored.groupBy(*SERIES_KEY).agg(
        F.count_if(~test).alias("n_train"), F.count_if(test).alias("n_test"),
        rmse("pred_without").alias("rmse_without"), rmse("pred_with").alias("rmse_with"))


def live_features(tables, as_of=DEFAULT_AS_OF, magnitude: int = TARGET_MAGNITUDE) -> DataFrame:
    """Feature rows of the live hourly table (traffic dropped) for the target magnitude."""
    hourly = hourly_dataset(tables, as_of)
    return feature_table(hourly).where(F.col("magnitud") == magnitude)


def inference(tables, catalog: DataFrame | str, predictions_path: str, as_of=DEFAULT_AS_OF,
              created_at=None, magnitude: int = TARGET_MAGNITUDE) -> DataFrame:
    """Score the live features with each station's saved model and append them to the log.

    Returns the rows appended by this run.  Stations without a model or
    without rows are skipped.
    """
    spark = tables.spark
    if isinstance(catalog, str):
        catalog = read_catalog(spark, catalog)
    created_at = created_at or as_of
    # Every station's model reads the features, so they are computed once.
    feats = materialize(live_features(tables, as_of, magnitude))
    scored = materialize(score_stations(feats, catalog, created_at).select(
        "estacion", "magnitud", "timestamp", "created_at", "y_real", "y_pred"))
    append_predictions(scored, predictions_path)
    return scored
