"""The text operators as jobs over a folder of tables."""

from __future__ import annotations

import os
import pathlib

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerocast.llm import (
    decontamination, embeddings, examples, language, licences, neighbours, packing, phrases, quality, search, sharding, simhash, toxicity, warc,
    whitening,
)

#: SQL that ranks the documents for each benchmark item, to compare with.
RANKED_DOCUMENTS_SQL = (pathlib.Path(__file__).parent / "ranked_documents.sql").read_text(encoding="utf-8")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text, learnt from three of four folds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    known = examples.sampled(labels.where(~examples.held_out("doc_id", 4, 2)).select("doc_id", "quality"), "quality", quality.PER_CLASS)
    weights = quality.fit(examples.with_texts(known, docs, "doc_id", "text"))
    out = quality.with_score(docs.select("doc_id", "text"), weights)
    return out.select("doc_id", examples.held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of each document and whether it counts as toxic."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    known = examples.sampled(labels.where(~examples.held_out("doc_id", 4, 2)).select("doc_id", "toxic"), "toxic", toxicity.PER_CLASS)
    model = toxicity.fit(examples.with_texts(known, docs, "doc_id", "text"))
    out = toxicity.with_severity(docs.select("doc_id", "text"), model)
    return out.select("doc_id", examples.held_out("doc_id", 4, 2).alias("held_out"), "severity", (F.col("severity") >= model.toxic_from).cast("int").alias("toxic"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of each document, learnt from two of three folds of the known ones."""
    docs = _table(spark, data_dir, "documents")
    learnt = ~examples.held_out("doc_id", 3, 1)
    known = examples.sampled(docs.where(learnt).select("text", "lang"), "lang", language.PER_LANGUAGE)
    out = language.with_language(docs.select("doc_id", "text"), language.fit(known))
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return out.select("doc_id", examples.held_out("doc_id", 3, 1).alias("held_out"),
                      F.when(letter, F.col("language.main")).otherwise(language.UNDETERMINED).alias("lang_pred"), F.col("language.share").alias("score"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each vector to others of its label with a cosine of 0.98 or more, and what to keep."""
    return embeddings.near_duplicates(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and reports what the archives hold when read back."""
    found = warc.read_archives(warc.write_archives(_table(spark, data_dir, "pages")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return found.select("doc_id", "piece", "start", "length", F.col("checksum").alias("ids_crc32"), "sequence_id", "offset")


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffles all documents into 16 shards that their ids decide."""
    found = sharding.shuffle_into_shards(_table(spark, data_dir, "documents"), 16)
    return found.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document: places of the base phrases and all labels."""
    found = licences.scan(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("licences", lambda x: x["label"].isin([n.label for n in licences.BASE]))
    starts = F.flatten(F.transform(base, lambda x: x["places"]))
    names = lambda x: F.array_join(F.array_sort(F.array_distinct(F.transform(x, lambda y: y["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda x: x["likeness"])), F.lit(0.0)).alias("score"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the place."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.rank(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to four whitened components of each usable embedding, fitted on the different vectors.

    Entries count in steps of 1/256. ``deviation`` is null where the exact number exceeds 64 bits.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = _table(spark, data_dir, "embeddings").where(usable).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(256 * c.cast("double"))).alias("vector"))
    model = whitening.fit(rows, "vector")
    off = F.zip_with("vector", F.lit(model.sums.astype(int).tolist()).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n), x), s))
    explained = F.lit((model.variances / (model.total_variance or 1.0)).tolist()).cast("array<double>")
    return (whitening.with_whitened(rows, "vector", model)
            .withColumn("deviation", F.aggregate(off, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x))))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of each document and of a copy whose second half is the start of the next document.

    ``near_edited`` and ``near_next`` say how like the document's fingerprint is to that of the copy and
    of the next document, in falling order of ids.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("bucket").orderBy("guest", F.desc("doc_id"))
    rows = neighbours.in_buckets(docs, "doc_id", "text").withColumn("next", F.lead("text").over(order)).where("not guest")
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "text", F.concat(F.left("text", n - half), F.left("next", half)).alias("edited"), "next")
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), phrases.fingerprints("text", "edited", "next").alias("found"))
    own, edited, following = (F.col("found")[k] for k in range(3))
    return rows.select("doc_id", "n_chars", "edited_sha256", own.alias("fingerprint"), edited.alias("edited_fingerprint"),
                       phrases.likeness(own, edited).alias("near_edited"), phrases.likeness(own, following).alias("near_next"))
