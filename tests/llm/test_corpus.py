"""Licence scan, decontamination, archives, packing, sharding and the whole pipeline on small rows."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerocast.llm import decontamination, licences, packing, sharding, warc


def test_licence_places_and_labels(spark):
    texts = ["All rights reserved.", "x CC BY-NC 4.0; cc-by", "GNU General Public License, version 3. all rights all rights reserved", None, "", "ccby general public", "word " * 20_000 + "cc by"]
    rows = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, licences string")
    got = {r.doc_id: r for r in licences.scan(rows).collect()}
    found = {k: {x.label: x.places for x in r.licences} for k, r in got.items()}
    assert found == {
        0: {"reserved": [0]}, 1: {"cc-by": [1, 6], "cc-by-nc": [1]}, 2: {"gpl": [1], "gpl-3.0": [0], "reserved": [8]},
        3: {}, 4: {}, 5: {}, 6: {"cc-by": [20_000]}}
    assert [got[k].n_words for k in range(7)] == [3, 8, 11, 0, 0, 3, 20_002]


def test_benchmark_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice("abcdefghij") + str(rng.randint(0, 400)) for _ in range(n))
    items = [(k, text(20 + k)) for k in range(30)]
    edited = items[3][1].split()
    edited[-1] = "other"
    docs = [(0, f"{text(50)}, {items[3][1].upper()}! {text(9)}"), (1, text(300)), (2, " ".join(edited)), (3, " ".join(items[3][1].split()[:12])),
            (4, items[5][1]), (4, items[5][1]), (5, None), (6, ""), (7, text(4)), (None, items[7][1]), (8, items[9][1] + " " + items[10][1])]
    got = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*items, (99, "too short"), (98, None)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.item_id, r.start, r.n_words) for r in got if r.doc_id != 0) == [(-1, 7, 0, 27), (2, 3, 0, 23), (4, 5, 0, 25), (8, 9, 0, 29), (8, 10, 29, 30)]
    assert [(r.item_id, r.start, r.similarity) for r in got if r.doc_id == 0] == [(3, 50, 1.0)]


def test_each_place_of_a_benchmark_item_is_found(spark):
    item = " ".join(f"w{k}" for k in range(20))
    edited = item.replace("w19", "other")
    docs = spark.createDataFrame([(1, f"{item} {edited} {'x ' * 30} {item}")], "doc_id long, text string")
    got = decontamination.find_passages(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted((r.start, r.n_words, r.similarity == 1) for r in got) == [(0, 20, True), (20, 20, False), (70, 20, True)]


def test_archives_round_trip_and_random_access(spark):
    long = "é" * 600
    pages = [(1, "u", "short"), (2, "u", "short"), (3, "u", long), (5, "u", long), (4, None, long), (6, "a b\r\nX: y", None), (7, "u", "x\r\n\r\nWARC/1.1\r\n" * 200_000)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items() if r.record_type == "revisit"} == {3: ("revisit", 5), 4: ("revisit", 5)}
    for key, _, html in pages:
        assert got[key].payload_bytes == len((html or "").encode())
        if got[key].record_type == "response":
            assert bytes(got[key].payload).decode() == (html or "")
    place = index.where("page_id = 5").first()
    head, payload = warc.read_record(place.file, place.frame, place.offset)
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", head["WARC-Date"])
    assert head["WARC-Record-ID"] == "<urn:page:5>" and payload.decode() == long
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("remembered", [packing.REMEMBERED, 20])
def test_parts_give_the_ids_of_the_tokenizer(tokenizer, monkeypatch, remembered):
    monkeypatch.setattr(packing, "REMEMBERED", remembered)
    rng = random.Random(9)
    odd = ["it's 'said' \"'s 'LL we'll", "<|EndOfText|> a<|endoftext|>b < <|startoftext|>", "É été, ÀÉ×3÷4 …, é á,b ñandú.", "12.5.2025 3D (1a)", "\x1c a\x1cb \x7f\x00 x",
           "\u00a0a\u2028b\u0085c \u3000", "İΣ ΑΣ, ΟΔΟΣ.", "ß ẞ ﬁ Ⅷ ² ½ ٣", "a\tb\r\nc\x0bd\x0ce", "", None, "Ã̀ ü̈x e\u0301", "x" * 3000, "!!!???...,,,'", "日本語、テスト。 123"]
    marks = ["'", "'", "<", ",", ".", "-", " ", " ", "é", "Ü", "\u0301", "7", "a", "S", "\n", "€"]
    texts = odd + ["".join(rng.choice(marks) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    encode, plain = packing.PartEncoder(open(tokenizer, encoding="utf-8").read()), Tokenizer.from_file(tokenizer)
    for at in range(0, len(texts), 50):
        ids, sizes = encode(pa.array(texts[at : at + 50], pa.string()))
        got = np.split(ids, np.cumsum(sizes)[:-1])
        assert [x.tolist() for x in got] == [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts[at : at + 50]]


def test_packing_keeps_all_tokens_and_fills_sequences(spark, tokenizer):
    rng = random.Random(2)
    texts = [None, "", "It's, A <|EndOfText|> <|endoftext|>", "İΣ ÀÉ…, 12.5.", "long " * 150] + ["ab, Cd." * rng.randint(0, 9) for _ in range(60)]
    rows = packing.pack(spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, length int"), tokenizer, capacity=64).collect()
    encoder = Tokenizer.from_file(tokenizer)
    for k, t in enumerate(texts):
        ids = [*encoder.encode(t or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert b"".join(r.ids for r in pieces) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert all(r.start == 64 * r.piece and r.length == len(r.ids) // 4 and r.checksum == zlib.crc32(r.ids) for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64 and len(sequences) <= 1 + -(-sum(sequences.values()) // 64)


def test_packing_ends_when_no_sequence_can_be_well_filled(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 20)
    docs = spark.createDataFrame([(k, "a " * 39) for k in range(70)] + [(k, "a " * 23) for k in range(70, 80)], "doc_id long, text string")
    rows = packing.pack(docs, tokenizer, capacity=64).collect()
    assert sorted(r.doc_id for r in rows) == list(range(80))
    fill = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert sorted(fill.values()) == [40] * 60 + [64] * 10


def test_local_search_empties_a_bin():
    lengths = np.array([6, 3, 5, 4, 2])
    bins = packing.local_search([[0, 1], [2, 3], [4]], lengths, 10)
    assert sorted(i for b in bins for i in b) == [0, 1, 2, 3, 4]
    assert len(bins) == 2 and max(lengths[b].sum() for b in bins) <= 10


def test_local_search_looks_at_all_bins_and_items():
    # 300 fits nowhere until it changes places with 290 in the fullest bin; 290 then fits beside 710.
    lengths = np.array([300, *range(710, 750), 290, 700])
    assert len(packing.local_search([*([k] for k in range(41)), [41, 42]], lengths, 1000)) == 41
    # 250 short items fit into the room of another bin.
    lengths = np.array([1] * 250 + [740])
    assert len(packing.local_search([list(range(250)), [250]], lengths, 1000)) == 1


def test_shards_hold_every_row_once_and_grow_only_into_the_new_one(spark):
    rows = [(k % 900, f"text {k % 700}", "x") for k in range(1000)] + [(None, None, None), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    got = sharding.shuffle_into_shards(docs, 4).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((a or -1, b or "") for a, b, _ in rows)
    assert all(r.grown_shard in (r.shard, 4) for r in got)
    for shard in range(4):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    again = sharding.shuffle_into_shards(docs.repartition(7), 4)
    assert {(r.doc_id, r.text, r.shard) for r in got} == {(r.doc_id, r.text, r.shard) for r in again.collect()}


def test_other_columns_with_clashing_names_stay(spark, tokenizer):
    names = ["id", "piece_id", "bucket", "draw", "words", "words_", "offset"]
    docs = spark.createDataFrame([(1, "mit license", *names), (2, None, *names)], f"doc_id long, text string, {', '.join(f'{n} string' for n in names)}")
    for found, kept in ((packing.pack(docs, tokenizer), names[:-1]), (sharding.shuffle_into_shards(docs, 2), names), (licences.scan(docs), names)):
        assert len(found.columns) == len(set(found.columns))
        assert [tuple(r) for r in found.select(*kept).collect()] == [tuple(kept)] * 2


def test_pipeline_drops_what_it_should(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    extra = docs.limit(50).withColumn("severity", F.lit("own"))
    copied = stages["near-duplicates"](spark, extra.union(extra), small_dir)
    assert copied.columns == extra.columns and copied.count() <= 50
    planted = benchmark.select(F.col("item_id").alias("doc_id"), "text")
    assert stages["decontamination"](spark, planted.unionByName(docs.select("doc_id", "text").where("doc_id = 1")), small_dir).count() == 1
