"""Search for benchmark items inside documents, with DataFrame functions only.

MinHash containment search: the shingle of an item with the smallest hash lies
in a document with a probability equal to the share of the item's shingles that
the document has, however long the document is.  Items are partitioned by size,
and each partition keeps so many smallest shingles of an item that no document
with the wanted share can miss them all.  Documents are streamed past these
signatures; what hits one is verified by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import text as tx
from cardwatch.llm.tables import settled, small


def _words(text: str) -> Column:
    """Lower-case runs of letters, marks and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(n: int, join: bool) -> Column:
    """All runs of n words, as text or as hashes."""
    places = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - (n - 1))).otherwise(F.array().cast("array<int>"))
    if join:
        return F.transform(places, lambda i: F.array_join(F.slice("words", i, n), " "))
    return F.transform(places, lambda i: F.xxhash64(*(F.get("words", i + (k - 1)) for k in range(n))))


def find_leaks(documents: DataFrame, benchmark: DataFrame, shingle: int = 5, share: float = 0.8, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least
    ``share`` of the different shingles of ``shingle`` words.

    Returns doc_id, ``tag`` (a short hash of the text, to tell rows with one
    doc_id apart), item_id, n_shingles of the item, n_shared and containment.
    Case, punctuation and line breaks don't count.  All words of a shorter item
    are its only shingle; items without words, null texts included, match
    nothing.  Long texts are searched whole.  Exactly repeated rows of either
    table give one pair.  Other columns are ignored; an empty table on either
    side gives an empty result.
    """
    items = (
        benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
        .select(F.xxhash64("item_id", "text").alias("item"), "item_id", _words("text").alias("words"))
        .withColumn("n", F.least(F.size("words"), F.lit(shingle)))
        .where("n > 0")
    )
    # the lengths of runs to look for: as a rule one, at most ``shingle``
    lengths = sorted(r["n"] for r in items.select("n").distinct().collect()) or [shingle]
    own = lambda join: F.array_distinct(F.coalesce(*(F.when(F.col("n") == n, _shingles(n, join)) for n in lengths)))
    items = items.select("item", "item_id", own(False).alias("hashes"), own(True).alias("shingles"))
    runs = lambda join: F.explode(F.concat(*(_shingles(n, join) for n in lengths)))
    # sizes are partitioned by powers of two; the largest size of a partition sets its number of smallest hashes
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    signature = F.slice(F.array_sort("hashes"), F.lit(1), (F.floor(largest * (1 - share) + 1e-9) + 1).cast("int"))
    signatures = items.select("item", F.explode(signature).alias("hash"))

    whole = tx.keyed(documents)
    hits = whole.select("doc", "tag", _words("text").alias("words")).select("doc", "tag", runs(False).alias("hash"))
    candidates = settled(hits.join(small(signatures, broadcast_rows), "hash").select("doc", "tag", "item").distinct())

    found = (
        whole.join(small(candidates.select("doc", "tag").distinct(), broadcast_rows), ["doc", "tag"], "left_semi")
        .select("doc", "tag", _words("text").alias("words"))
        .select("doc", "tag", runs(True).alias("shingle"))
        .join(small(items.select("item", F.explode("shingles").alias("shingle")), broadcast_rows), "shingle")
        .distinct()
        .groupBy("doc", "tag", "item")
        .agg(F.count("*").alias("n_shared"))
        .join(candidates, ["doc", "tag", "item"])
    )
    sizes = items.select("item", "item_id", F.size("shingles").cast("long").alias("n_shingles"))
    return (
        found.join(sizes, "item")
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= share)
        .select(tx.doc_id(), "tag", "item_id", "n_shingles", "n_shared", "containment")
    )
