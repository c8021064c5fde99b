"""Benchmark decontamination by winnowing, in Spark SQL functions alone.

A benchmark item is matched by its windows of ten consecutive words; a shorter item is one
window. Every window of n words has n - k + 1 hashed k-grams, and the smallest stands for
it. Equal windows have equal smallest hashes, so joining those of the documents with those
of the benchmark misses no shared passage. Neighbouring windows mostly share their
smallest hash, which leaves about one fingerprint for every three words to join. Around
each fingerprint found, the windows themselves are then compared word for word.

Only fingerprints and the documents that matched one are shuffled. A benchmark that Spark
estimates as small is broadcast, a larger one joined by shuffle. Each row is judged by its
own text, also where ids are missing or shared, so rows are numbered and stored first.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

WINDOW = 10
#: The column that numbers the rows.
ROW = "_row"
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The first character of a word.
_START = r"(?<![0-9A-Za-z\x80-\x{10FFFF}])[0-9A-Za-z\x80-\x{10FFFF}]"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, _BREAKS), "")


def _each(count: Column, value) -> Column:
    """``value(i)`` for i from 1 to ``count``; nothing for a count under 1."""
    return F.transform(F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>")), value)


def _over(df: DataFrame, name: str, source: str, width: int, combine) -> DataFrame:
    """Add ``name``: for each run of ``width`` entries of ``source``, all of them combined.
    Runs are built from two shorter ones that may overlap, doubling in width."""
    df, span = df.withColumn(name, F.col(source)), 1
    while span < width:
        step = min(span, width - span)
        count = F.greatest(F.size(name) - step, F.lit(0))
        df = df.withColumn(name, F.zip_with(F.slice(name, 1, count), F.slice(name, 1 + step, count), combine))
        span += step
    return df


def smallest_hashes(df: DataFrame, n: int) -> DataFrame:
    """Add ``least``: for each window of ``n`` of the ``words``, its smallest k-gram hash."""
    k = (n + 1) // 2
    df = df.withColumn("hashed", F.transform("words", lambda w: F.xxhash64(w)))
    df = _over(df, "grams", "hashed", k, lambda a, b: F.xxhash64(a, b))
    return _over(df, "least", "grams", n - k + 1, lambda a, b: F.least(a, b))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window (n words, joined by spaces), its smallest hash and its items."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words"))
    items = items.where("size(words) > 0").withColumn("n", F.least(F.size("words"), F.lit(WINDOW)))
    lengths = [row.n for row in items.select("n").distinct().collect()]  # WINDOW values at most
    found = None
    for n in sorted(lengths) or [WINDOW]:
        own = smallest_hashes(items.where(F.col("n") == n), n)
        own = own.select("item_id", "n", "words", F.posexplode_outer("least").alias("at", "least")).select(
            "item_id", "n", F.array_join(F.slice("words", F.col("at") + 1, n), " ").alias("window"), "least"
        )
        found = own if found is None else found.unionByName(own)
    return found.groupBy("n", "window", "least").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with ``ROW``; stored, so that a row keeps its number when read again."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in each document, one row per document that has any.

    ``docs`` has the distinct numbers ``ROW`` and text, ``benchmark`` item_id and text; null
    texts have no words, and an item without an id counts but isn't named. Gives ``ROW``, ``hits`` (places of the words in passages, from 0)
    and ``items`` (ids as text, sorted).
    """
    docs = docs.select(ROW, "text")
    windows = benchmark_windows(benchmark)
    lengths = [row.n for row in windows.select("n").distinct().collect()]
    split = docs.select(ROW, words(F.col("text")).alias("words"))
    marks = None
    for n in sorted(lengths) or [WINDOW]:
        # A fingerprint is kept where it differs from the one before, with its place.
        changes = F.filter(
            F.transform("least", lambda h, i: F.struct(h.alias("least"), i.alias("at"))),
            lambda mark: (mark["at"] == 0) | (F.get("least", mark["at"] - 1) != mark["least"]),
        )
        picked = smallest_hashes(split, n).select(ROW, "least", changes.alias("marks"), F.size("least").alias("all"))
        ends = F.transform(
            "marks",
            lambda mark, i: F.struct(
                mark["least"].alias("least"),
                mark["at"].alias("first"),
                (F.coalesce(F.get("marks", i + 1)["at"], F.col("all")) - 1).alias("last"),
            ),
        )
        own = picked.select(ROW, F.explode_outer(ends).alias("mark")).select(ROW, F.lit(n).alias("n"), "mark.*")
        marks = own if marks is None else marks.unionByName(own)
    met = marks.join(windows.select("n", "least").distinct(), ["n", "least"])
    places = met.groupBy(ROW).agg(F.collect_list(F.struct("n", "first", "last")).alias("places"))

    near = (
        docs.join(places, ROW)
        .select(ROW, words(F.col("text")).alias("words"), "places")
        .select(ROW, "words", F.explode_outer("places").alias("place"))
        .select(ROW, F.col("place.n").alias("n"), F.col("place.first").alias("first"),
                F.slice("words", F.col("place.first") + 1, F.col("place.last") - F.col("place.first") + F.col("place.n")).alias("words"))
        .select(ROW, "n", "first", F.explode(_each(
            F.size("words") - F.col("n") + 1,
            lambda i: F.struct(i.alias("i"), F.array_join(F.slice("words", i, F.col("n")), " ").alias("window")),
        )).alias("w"))
        .select(ROW, "n", (F.col("first") + F.col("w.i") - 1).alias("at"), F.col("w.window").alias("window"))
    )
    found = near.join(windows.select("n", "window", "items"), ["n", "window"])
    return found.groupBy(ROW).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("n") - 1))))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document its words, those in benchmark passages, and a digest of the items."""
    docs = numbered(docs.select("doc_id", "text"))
    found = overlaps(docs, benchmark)
    counted = docs.select(ROW, "doc_id", F.coalesce(F.regexp_count("text", F.lit(_START)), F.lit(0)).cast("long").alias("n_words"))
    size = lambda name: F.coalesce(F.size(name), F.lit(0)).cast("long")
    return counted.join(found, ROW, "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("hits").isNull(), 0).otherwise(size("hits")).cast("long").alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(size("items")).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        F.col("hits").isNotNull().alias("contaminated"),
    )


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    rows = numbered(docs.select(F.struct("*").alias("doc")))
    return rows.join(overlaps(rows.select(ROW, "doc.text"), benchmark).select(ROW), ROW, "left_anti").select("doc.*")
