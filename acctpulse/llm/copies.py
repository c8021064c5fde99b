"""Exact duplicates by chunk recipes, in Spark SQL functions alone.

Texts are equal if they are identical after A-Z became lower case. Each text is cut where
its own bytes say so, which gives the same chunks wherever the same passage stands. A
chunk is known by an identifier of 128 bits, and the recipe of a text is the ordered list
of its identifiers. Chunks are shuffled once, each distinct one a single time, to verify
that no two of them share an identifier. If some do, all identifiers become longer. From
there on only recipes move, about 2% of the text, and texts are equal if their recipes are.

A null text counts as an empty one. Of equal texts, the row with the largest doc_id stays;
a null doc_id is the smallest, and of rows with the same doc_id exactly one stays. Other
columns play no part and may have any name. An empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .groups import with_totals
from .tables import stored

#: Least and most bytes of a chunk. Only the last chunk of a text may be shorter.
CHUNK_BYTES = (512, 8_192)


def _bytes(modulus: int, remainder: int) -> str:
    """A character class of all bytes with this remainder."""
    return "[" + "".join(f"\\x{b:02X}" for b in range(remainder, 256, modulus)) + "]"


#: A chunk ends after the first three bytes in a row that belong to these classes.
_END = _bytes(8, 5) + _bytes(8, 4) + _bytes(8, 0)
_CHUNK = "(?s).{%d,%d}?(?<=%s)|.{1,%d}" % (*CHUNK_BYTES, _END, CHUNK_BYTES[1])


def folded(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def chunks(text: Column) -> Column:
    """The text's UTF-8 bytes as a list of chunks, each byte written as one character."""
    return F.regexp_extract_all(F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(_CHUNK), F.lit(0))


def identifier(chunk: Column, words: int) -> Column:
    """``words`` independent hashes of 64 bits."""
    return F.array(*(F.xxhash64(F.lit(word), chunk) for word in range(words)))


def _shared_identifiers(cut: DataFrame, words: int) -> DataFrame:
    """Identifiers that stand for more than one chunk."""
    each = cut.select(F.explode("chunks").alias("chunk")).withColumn("id", identifier(F.col("chunk"), words))
    return each.groupBy("id").agg(F.count_distinct("chunk").alias("n")).where("n > 1")


def recipes(rows: DataFrame) -> DataFrame:
    """Add text_sha256 (of the folded text) and recipe to row, doc_id and text."""
    texts = rows.select("row", "doc_id", folded(F.col("text")).alias("text"))
    cut = texts.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"), chunks(F.col("text")).alias("chunks"))
    words = 2
    while True:
        recipe = F.flatten(F.transform("chunks", lambda chunk: identifier(chunk, words)))
        cut = stored(cut.withColumn("recipe", recipe), "recipes")
        if _shared_identifiers(cut, words).isEmpty():
            return cut.drop("chunks")
        words += 1


def _judged(rows: DataFrame) -> DataFrame:
    """row, doc_id, keep_id, group_size, kept and text_sha256 of every row."""
    known = recipes(rows)
    best = F.max(F.struct("doc_id", "row")).alias("best")
    copies = with_totals(
        known.select("row", "doc_id", "recipe"), ["recipe"], F.col("row"),
        [best, F.count("*").alias("size")], [F.max("best").alias("best"), F.sum("size").alias("size")],
        least=2,
    )
    found = known.join(copies.select("row", "best", "size"), "row", "left")
    alone = F.col("best").isNull()
    return found.select(
        "row",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """For each document, the one that stays of its group of equal texts: doc_id, keep_id,
    group_size, kept and text_sha256."""
    return _judged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")).drop("row")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    gone = _judged(rows.select("row", "doc.doc_id", "doc.text")).where("not kept").select("row")
    return rows.join(gone, "row", "left_anti").select("doc.*")
