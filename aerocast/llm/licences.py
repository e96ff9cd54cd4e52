"""Finds licence notices by an index of the places of their rarest words.

One pass over the texts notes where the words of the notices stand. For each notice, the places of
its rarest words in the corpus are intersected after moving them by their position in the notice;
only where they line up are its other key words looked up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from aerocast.llm.storage import stored, unused_name

#: What separates words. Digits, letters and all non-ASCII characters make up words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A notice: the words that must stand one after the other, and its usual words around them."""

    label: str
    key: str
    before: str = ""
    after: str = ""

    def words(self) -> list[str]:
        return f"{self.before} {self.key} {self.after}".split()


#: Phrases that always give a label, wherever they stand.
BASE = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
#: More exact labels, each with its usual wording.
NOTICES = (
    Notice("agpl", "gnu affero general public license", "licensed under the"),
    Notice("apache-2.0", "apache license version 2 0", "licensed under the"),
    Notice("bsd", "bsd license", "released under the"),
    Notice("cc-by-nc", "cc by nc", "licensed under"),
    Notice("cc-by-nd", "cc by nd", "licensed under"),
    Notice("cc-by-sa", "cc by sa", "licensed under"),
    Notice("gpl-2.0", "gnu general public license version 2", "licensed under the"),
    Notice("gpl-3.0", "gnu general public license version 3", "licensed under the"),
    Notice("lgpl", "gnu lesser general public license", "licensed under the"),
    Notice("mit", "mit license", "released under the"),
    Notice("mpl-2.0", "mozilla public license version 2 0", "subject to the terms of the"),
)


def index(docs: DataFrame, notices: tuple[Notice, ...], text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words`` and ``postings``: word and place of each notice word."""
    vocabulary = sorted({w for n in notices for w in n.words()})
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS), "")
    # A few other letters have ASCII small letters; they are shorter then.
    same = lambda w: F.lower(w).isin(vocabulary) & (F.octet_length(F.lower(w)) == F.octet_length(w))
    noted = lambda w, at: F.when(same(w), F.struct(F.lower(w).alias("word"), at.alias("at")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_words", "postings")]
    held = unused_name(docs, "words")
    rows = docs.select(*kept, words.alias(held))
    return rows.select(*kept, F.size(held).cast("long").alias("n_words"), F.array_compact(F.transform(held, noted)).alias("postings"))


def _starts(word: str, offset: int) -> Column:
    """Where a notice would start if this word of it stood in its place."""
    return F.transform(F.filter("postings", lambda p: p["word"] == word), lambda p: p["at"] - offset)


def _found(notice: Notice, rows: dict[str, int]) -> Column:
    """Label, places and likeness of a notice; null if it is not in the text.

    ``rows`` says how many texts have a word. The rarest key word is looked up first, and most
    texts end there.
    """
    key = sorted(enumerate(notice.key.split()), key=lambda w: (rows.get(w[1], 0), w[0]))
    rarest = F.exists("postings", lambda p: p["word"] == key[0][1])
    places = F.when(rarest, reduce(F.array_intersect, [_starts(w, k) for k, w in key]))
    first, usual = len(notice.before.split()), notice.words()

    def alike(place: Column) -> Column:
        stands = [F.array_contains(_starts(w, k - first), place) for k, w in enumerate(usual)]
        return reduce(lambda n, there: n + there.cast("int"), stands, F.lit(0)) / len(usual)

    def result(at: Column) -> Column:
        return F.when(F.size(at) > 0, F.struct(F.lit(notice.label).alias("label"), F.sort_array(at).alias("places"), F.array_max(F.transform(at, alike)).alias("likeness")))

    return F.transform(F.array(places), result)[0]


def scan(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = BASE + NOTICES) -> DataFrame:
    """``docs`` without the text, with ``n_words`` and ``licences``.

    ``licences`` lists label, places (words from 0) and likeness of each notice found; likeness is
    the share of the notice's usual wording around its best place. Null counts as empty.
    """
    found = stored(index(docs, notices, text), "licence-words")
    counts = found.select(F.explode(F.array_distinct("postings.word")).alias("word")).groupBy("word").count()
    rows = dict(counts.collect())
    return found.withColumn("licences", F.array_compact(F.array(*(_found(n, rows) for n in notices)))).drop("postings")
