"""Mixing sources to target weights in blocks of equal token counts.

Every source's documents, in a seeded order, form shards of tokens that are cut
into equal blocks.  Sainte-Laguë apportionment hands the blocks of the whole mix
to the sources by the highest quotients of their targets, and each source's
blocks to its shards by their sizes.  Each shard then takes its integer quota
of blocks, spread over the shard from a seeded starting point.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm import text as tx
from cardwatch.llm.tables import settled


def apportion(sizes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: seats go one by one to the highest size / (2 * own + 1).
    A common divisor gives nearly all of them at once, the rest follow singly."""
    sizes = np.asarray(sizes, float)
    if seats <= 0 or not sizes.sum():
        return np.zeros(len(sizes), np.int64)
    low, high = 0.0, 2 * sizes.sum()
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if np.floor(sizes / middle + 0.5).sum() > seats else (low, middle)
    own = np.floor(sizes / high + 0.5).astype(np.int64)
    for _ in range(seats - int(own.sum())):
        own[np.argmax(sizes / (2 * own + 1))] += 1
    return own


def targets(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Shares of the sum of sizes by weight, but at most ``most`` times the own
    size; what is above goes to the others by weight."""
    out, free, rest = np.zeros(len(sizes)), np.ones(len(sizes), bool), float(np.sum(sizes))
    while free.any():
        share = rest * weights[free] / weights[free].sum()
        over = np.flatnonzero(free)[share > most * sizes[free]]
        if not len(over):
            out[free] = share
            break
        out[over] = most * sizes[over]
        rest -= out[over].sum()
        free[over] = False
    return out


def _sized(documents: DataFrame, size: Column | None, seed: int, *more: Column) -> DataFrame:
    """The key, source, size and seeded place of every row, and ``more``."""
    size = F.regexp_count("text", F.lit(tx.WORD)) if size is None else size
    rows = documents.select(*tx.key(), F.col("source").cast("string").alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), *more)
    return rows.withColumn("place", F.xxhash64(F.lit(seed), "doc", "tag"))


def _chosen(before: Column) -> Column:
    """Extra blocks among the first ``before`` ones of the shard."""
    return F.floor((before * F.col("extra") + F.col("start")) / F.col("blocks"))


def _place(sizes: DataFrame, rows: DataFrame, weights: Sequence[float] | Mapping[str | None, float], most: int, block: int, shard_words: int, seed: int) -> DataFrame:
    """Plans the mix from ``sizes`` and adds to ``rows``, which are the same with
    or without more columns, the plan of their shard, their words' places in it
    (``from``, ``to``) and how many words the extra blocks take (``part``)."""
    spark = rows.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    words = np.array([r.words for r in totals], np.int64)
    weight = np.array([weights[r.source] if isinstance(weights, Mapping) else weights[i % len(weights)] for i, r in enumerate(totals)], float)
    target = targets(words, weight, most)
    blocks = apportion(target, round(target.sum() / block))
    shard_words = max(shard_words, int(words.sum()) // 100_000)
    shards = [max(r.words // shard_words, r.rows // 100_000) + 1 for r in totals]

    plan = F.broadcast(spark.createDataFrame([(r.source, int(n)) for r, n in zip(totals, shards)], "name string, shards long"))
    sharded = lambda df: df.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn("shard", F.pmod("place", "shards")).drop("name", "shards")
    parts: dict[str | None, list] = {}
    for r in sharded(sizes).groupBy("source", "shard").agg(F.sum("size").alias("words")).orderBy("source", "shard").collect():
        parts.setdefault(r.source, []).append((r.shard, r.words))
    quotas = []
    for r, goal, own in zip(totals, target, blocks):
        for (shard, held), quota in zip(parts[r.source], apportion(np.array([w for _, w in parts[r.source]]), int(own)).tolist()):
            there = max(1, -(-held // block))
            quota = min(quota, most * there)
            start = zlib.crc32(f"{seed} {r.source} {shard}".encode()) % there
            quotas.append((r.source, shard, r.words, float(goal), quota // there, quota % there, there, start))
    quota = F.broadcast(spark.createDataFrame(quotas, "name string, part_of long, source_size long, target double, whole long, extra long, blocks long, start long"))

    def words_before(end: str) -> Column:
        full = F.floor(F.col(end) / block)
        return _chosen(full) * block + (_chosen(full + 1) - _chosen(full)) * (F.col(end) - full * block)

    order = Window.partitionBy("source", "shard").orderBy("place", "doc", "tag").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sharded(rows)
        .withColumn("to", F.sum("size").over(order))
        .withColumn("from", F.col("to") - F.col("size"))
        .join(quota, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("part_of")))
        .withColumn("part", (words_before("to") - words_before("from")).cast("long"))
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float] = (1, 2, 3),
    most: int = 3,
    block: int = 20,
    shard_words: int = 5_000_000,
    seed: int = 42,
    size: Column | None = None,
) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``weights`` maps sources to weights, or repeats over the sources in order
    of code points, null last.  Together they share the size of all documents;
    no source and no document is taken more than ``most`` times.  A document is
    taken in parts where a block ends inside it.

    Returns doc_id, ``tag`` (a short hash of the text, to tell rows with one
    doc_id apart), size, source_size, target (of the source) and taken.  The
    size is the number of words unless a column is given; null and empty texts
    have none.  Reruns give the same result.  Other columns are ignored; an
    empty table gives an empty result.  Only one row per source and shard goes
    through the driver; above 100,000 shards of ``shard_words`` they get larger.
    """
    rows = settled(_sized(documents, size, seed))
    placed = _place(rows, rows, weights, most, block, shard_words, seed)
    return placed.select(tx.doc_id(), "tag", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("part")).alias("taken"))


def take_mix(
    documents: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float] = (1, 2, 3),
    most: int = 3,
    block: int = 20,
    shard_words: int = 5_000_000,
    seed: int = 42,
) -> DataFrame:
    """The text that the mix of :func:`mix_sources` takes, in words.

    Returns all columns of the documents and ``taken``, the number of words in
    the row's text.  A document taken more than once has a row for each time.
    Where the mix takes only some blocks of it, the text has their words, with a
    line break for what is left out between them.  ``n_chars``, if there is one,
    follows the new text.  Documents of which nothing is taken are left out;
    those without words stay as they are.  ``documents`` is read twice and must
    give the same rows.
    """
    rows = _sized(documents, None, seed, F.struct(*documents.columns).alias("row"))
    placed = _place(settled(rows.drop("row")), rows, weights, most, block, shard_words, seed)
    text, start, end = F.col("row.text"), F.col("from"), F.col("to")
    is_chosen = lambda k: _chosen(k + 1) > _chosen(k)

    def passage(words: Column, k: Column) -> Column:
        """The document's words in block ``k``, after a line break if the block before is left out."""
        first = F.greatest(k * block, start)
        own = F.array_join(F.slice(words, (first - start + 1).cast("int"), (F.least((k + 1) * block, end) - first).cast("int")), "")
        return F.when((first > start) & ~is_chosen(k - 1), F.concat(F.lit("\n"), own)).otherwise(own)

    held = F.filter(F.sequence(F.floor(start / block), F.floor((end - 1) / block)), is_chosen)
    # as the variable of a function the words are split once, not for each block
    cut = F.transform(F.array(F.regexp_extract_all(text, F.lit(f"{tx.WORD}(?:{tx.WORD_BREAKS})?"), F.lit(0))), lambda words: F.array_join(F.transform(held, lambda k: passage(words, k)), ""))[0]
    piece = lambda text, taken: F.struct(text.alias("text"), taken.alias("taken"))
    once = piece(text, F.col("size"))
    some = F.when(F.col("part") == 0, F.array().cast("array<struct<text: string, taken: bigint>>")).when(F.col("part") == F.col("size"), F.array(once)).otherwise(F.array(piece(cut, F.col("part"))))
    pieces = F.when(F.col("size") == 0, F.array(once)).otherwise(F.concat(F.array_repeat(once, F.col("whole").cast("int")), some))
    taken = placed.select("row", F.explode(pieces).alias("piece")).select("row.*", F.col("piece.text").alias("_text"), F.col("piece.taken").alias("_taken"))
    new = {"text": F.col("_text")}
    if "n_chars" in documents.columns:
        cut_short = ~F.col("_text").eqNullSafe(F.col("text"))
        new["n_chars"] = F.when(cut_short, F.length("_text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return taken.select(*(new.get(c, F.col(c)).alias(c) for c in documents.columns), F.col("_taken").alias("taken"))
