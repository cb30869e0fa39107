"""Hard negatives: for an anchor and a row of the same label, rows of other
labels that score nearly as high.

Scores are inner products.  With one more coordinate that gives all candidates
the same norm, the highest product is the smallest distance, so a cover tree can
search them: each node has a centre and a radius that covers its rows, smaller
from level to level, and no row's product differs from the centre's by more than
the radius times the anchor's norm.

Queries (an anchor, and the range in which scores count) are cut into blocks, and
each block meets all candidates.  A task holds one block and reads candidates
batch by batch: it builds a tree of each, goes down it and keeps the best rows
found so far, whose scores rule out ever more nodes of later batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import settled

#: Queries in a block, rows in a leaf and how radii shrink from level to level.
BLOCK, LEAF, SHRINK = 20_000, 256, 1.2
#: Radii are rounded up by this share of the norm.
_SLACK = 1e-6


class CoverTree:
    """``levels`` of nodes, each with the centres' vectors, the radii and the
    nodes' parents; a node that isn't divided is its own child.  ``leaves`` has
    the rows of the nodes of the last level."""

    def __init__(self, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        norm = np.sqrt(squares.max())
        self.points = np.column_stack([vectors, np.sqrt(norm**2 - squares)])
        self.slack, radius = norm * _SLACK, 2 * norm
        nodes = [(np.arange(len(vectors)), radius, len(vectors) > LEAF)]
        self.levels = []
        while not self.levels or any(divide for *_, divide in nodes):
            radius /= SHRINK
            parents, before, nodes = [], nodes, []
            for parent, (rows, reach, divide) in enumerate(before):
                parts = (divide and self._cover(rows, radius)) or [(rows, reach, False)]
                parents += [parent] * len(parts)
                nodes += parts
            self.levels.append((vectors[[rows[0] for rows, *_ in nodes]], np.array([reach for _, reach, _ in nodes]), np.array(parents)))
        self.leaves = [rows for rows, *_ in nodes]

    def _cover(self, rows: np.ndarray, radius: float) -> list[tuple[np.ndarray, float, bool]] | None:
        """Deals rows out to centres that are further apart than the radius.
        Gives nothing if that would leave only a few rows to each: such rows are
        spread too evenly for nodes to rule any of them out."""
        parts, left = [], rows
        while len(left):
            if len(parts) > len(rows) / 8:
                return None
            center = self.points[left[0]]
            away = np.sqrt(np.maximum(2 * (center @ center - self.points[left] @ center), 0))
            away[0] = 0
            near = away <= radius
            reach = float(away[near].max()) + self.slack
            parts.append((left[near], reach, near.sum() > LEAF and reach > 2 * self.slack))
            left = left[~near]
        return parts


class Best:
    """The ``k`` best rows of each query so far, and the score that a further row
    must reach."""

    def __init__(self, low: np.ndarray, k: int):
        self.low, self.k = low.copy(), k
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = np.append(self.query, query), np.append(self.id, ids), np.append(self.score, score)
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.id, self.score = (x[rank < self.k] for x in (query, ids, score))
        last = rank == self.k - 1
        self.low[query[last]] = score[last]


def search(tree: CoverTree, rows: dict, queries: dict, best: Best) -> None:
    """Goes down the tree with all queries at once, leaving out nodes that can't
    hold a score in the query's range.  Leaves are read best first, in waves of
    growing size, each with the limits that the ones before have left."""
    norms = np.sqrt(np.einsum("ij,ij->i", queries["vector"], queries["vector"]))[:, None]
    inside = np.ones((len(norms), 1), bool)
    for centers, radii, parents in tree.levels:
        product, reach = queries["vector"] @ centers.T, norms * radii
        highest = product + reach
        inside = inside[:, parents] & (highest >= best.low[:, None]) & (product - reach <= queries["high"][:, None])
    highest[~inside] = -np.inf
    turn = np.argsort(np.argsort(-highest, axis=1), axis=1)
    done, wave = 0, 1
    while done < len(tree.leaves):
        now = (turn >= done) & (turn < done + wave) & (highest >= best.low[:, None]) & inside
        found = []
        for leaf in np.flatnonzero(now.any(axis=0)):
            query, members = np.flatnonzero(now[:, leaf]), tree.leaves[leaf]
            score = queries["vector"][query] @ rows["vector"][members].T
            q, m = np.nonzero((score >= best.low[query, None]) & (score <= queries["high"][query, None]))
            score, q, m = score[q, m], query[q], members[m]
            fits = ((rows["label"][m] == queries["label"][q]) == queries["same"][q]) & (rows["id"][m] != queries["id"][q])
            found.append((q[fits], rows["id"][m[fits]], score[fits]))
        if found:
            best.add(*(np.concatenate(column) for column in zip(*found)))
        done, wave = done + wave, wave * 4


def _columns(batch: pa.RecordBatch) -> dict:
    columns = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names if name != "vector"}
    return columns | {"vector": batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)}


def _best_rows(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``id``, ``pair``, ``match``, ``score`` and ``rank`` of the k best candidates
    of each query (known by id and pair): those with the query's label or those
    with others (``same``), without its id, and with scores from low to high."""
    partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-queries.count() // BLOCK) or 1
    # Few blocks leave tasks idle, so each then reads the candidates in slices.
    slices = -(-partitions // blocks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, queries, best = [], None, None
        for batch in batches:
            rows = _columns(batch)
            asks = rows["asks"]
            if asks.any():
                asked.append({name: column[asks] for name, column in rows.items()})
            if asks.all() or not asked:
                continue
            if not best:
                queries = {name: np.concatenate([part[name] for part in asked]) for name in rows}
                best = Best(queries["low"], k)
            rows = {name: column[~asks] for name, column in rows.items()}
            search(CoverTree(rows["vector"]), rows, queries, best)
        if best:
            yield pa.RecordBatch.from_pydict({"id": queries["id"][best.query], "pair": queries["pair"][best.query], "match": best.id, "score": best.score.astype(np.int64)})

    deal = lambda rows, column, n: rows.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    asked = deal(queries, "slice", slices).withColumn("block", F.pmod(F.xxhash64("id", "pair"), F.lit(blocks))).withColumn("asks", F.lit(True))
    offered = deal(candidates, "block", blocks).withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices))).withColumn("asks", F.lit(False))
    met = asked.unionByName(offered, allowMissingColumns=True).fillna(0, ["pair", "low", "high"]).fillna(False, ["same"])
    task = (F.col("block") * slices + F.col("slice")).cast("int")
    met = met.repartitionById(blocks * slices, task).drop("block", "slice").sortWithinPartitions(F.desc("asks"))
    found = met.mapInArrow(read, "id long, pair long, match long, score long")
    order = Window.partitionBy("id", "pair").orderBy(F.desc("score"), "match")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows
    of other labels whose score is within ``percent`` of the positive's.

    ``rows`` has id, label and vector (whole numbers as double, all of one length;
    products must stay below 2^53); ``anchor`` tells which rows are anchors.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; equal scores are ordered by id.  Rows with a null in any of the
    three columns, or a vector with a null or with no finite value somewhere, take
    no part.  Pairs without a negative in the range give no row, nor does an empty
    table.  Ids must differ; equal vectors are fine.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), anchor.alias("anchor"))
    rows = settled(rows.where("id is not null and label is not null and vector is not null").where(whole))
    anchors, candidates = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    every = {"pair": F.lit(0).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf")), "same": F.lit(True)}
    best = _best_rows(anchors.withColumns(every), candidates, positives)
    pairs = settled(best.select("id", F.col("match").alias("pair"), F.col("score").alias("positive_score")))
    low, high = (F.col("positive_score") * part / 100 for part in percent)
    ranges = {"low": F.ceil(low).cast("double"), "high": F.floor(high).cast("double"), "same": F.lit(False)}
    asked = anchors.join(pairs, "id").withColumns(ranges).where("low <= high").drop("positive_score")
    found = pairs.join(_best_rows(asked, candidates, negatives), ["id", "pair"])
    return found.selectExpr("id anchor_id", "pair positive_id", "rank", "match negative_id", "positive_score", "score negative_score")
