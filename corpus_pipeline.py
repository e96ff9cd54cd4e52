"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes the result of each as
Parquet in the cluster's shared folder and reads it again, so a stage never repeats earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from aerocast.llm import decontamination, examples, packing, quality, simhash, toxicity
from aerocast.llm.storage import small_side, stored, unused_name

#: Documents less likely than this to be good text are dropped.
LEAST_QUALITY = 0.5


def _labelled(spark: SparkSession, docs: DataFrame, data_dir: str, label: str, per_class: int) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", label)
    return examples.with_texts(examples.sampled(labels, label, per_class), docs, "doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that show no more toxicity than an empty one."""
    model = toxicity.fit(_labelled(spark, docs, data_dir, "toxic", toxicity.PER_CLASS))
    severity = unused_name(docs, "severity")
    return toxicity.with_severity(docs, model, severity=severity).where(F.col(severity) < model.toxic_from).drop(severity)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likely to be good text."""
    weights = quality.fit(_labelled(spark, docs, data_dir, "quality", quality.PER_CLASS))
    score = unused_name(docs, "score")
    return quality.with_score(docs, weights, score=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Rows are told apart even if they are equal."""
    row = unused_name(docs, "row")
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(docs, key=row)
    return docs.join(groups.where(F.col(row) == F.col("component_id")).select(row), row, "left_semi").drop(row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    digest = unused_name(docs, "digest")
    docs = docs.withColumn(digest, F.md5("text"))
    found = decontamination.find_passages(docs, benchmark, key=digest).select(digest).distinct()
    return docs.join(small_side(stored(found, "contaminated")), digest, "left_anti").drop(digest)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    return packing.pack(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
