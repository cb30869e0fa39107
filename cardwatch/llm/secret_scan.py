"""Search for credentials, judged by how many owners have the same one.

A string in the documentation or in a template is copied from repository to
repository; a live password belongs to one owner.  So every candidate's hash is
counted over the corpus by distinct repositories and owners.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm import text as tx
from cardwatch.llm.tables import settled, small

#: Patterns that make a finding by themselves, with the least size of the
#: secret part (the last group, or the whole match).
PATTERNS = {
    "assign": (re.compile(rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(rb"[0-9a-f]{24,}"), 24),
}
#: Long strings of mixed characters: findings only if one owner has them.
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_-]{20,}={0,2}")
KINDS = [*PATTERNS, "owned"]
#: The letter pairs that make nine tenths of those in English, German, French
#: and Spanish words, but only a sixth of those in random strings.
_COMMON_PAIRS = frozenset(
    b"""
    aa ac ad ae ai al an ao ar as at au be bl bo ch ci co da de di do ea eb ec ed ee ei el em en eo er
    es et eu ez ga ge ha hb he hh hi ho hs ht ia ic ie in io ir is it ja ke la le li ll ly me mi na nb
    nc nd ne ng nh ni nl nm no nr ns nt of oi on or os ou pa pf qu ra rb re ri ro rr rs rt sa sc se sh
    sr st su ta te th ti to tr tt tz ua ue un uo ur ux ve vi wh zu
    """.split()
)
_SPANS = "array<struct<start: long, rank: int, stop: long, value: long>>"


def _looks_random(value: bytes) -> bool:
    """Three digits among other characters are enough; with fewer, at least half
    of the letter pairs must be rare in words, which names in code seldom reach."""
    digits = sum(48 <= c < 58 for c in value)
    if len(value) - digits < 3 or len(set(value)) < 10:
        return False
    pairs = [pair for pair in (value[i : i + 2] for i in range(len(value) - 1)) if pair.isalpha()]
    return digits >= 3 or 2 * sum(pair.lower() in _COMMON_PAIRS for pair in pairs) <= len(pairs)


def _union(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans that neither overlap nor touch, in order."""
    out = []
    for start, stop in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1] = out[-1][0], max(out[-1][1], stop)
        else:
            out.append((start, stop))
    return out


def find(text: bytes) -> list[dict]:
    """All candidates of a text, with places in code points."""
    found = []
    for rank, (pattern, least) in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text):
            value = match[match.re.groups]
            if len(value) >= least:
                found.append((match.start(), rank, match.end(), value))
    taken = _union((a, b) for a, _, b, _ in found)
    at = 0
    for match in CANDIDATE.finditer(text):
        a, b = match.span()
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        if (at == len(taken) or taken[at][0] >= b) and _looks_random(match[0]):
            found.append((a, len(PATTERNS), b, match[0]))
    found.sort(key=lambda f: f[:2])
    out, byte, point = [], 0, 0
    for start, rank, stop, value in found:
        point += len(text[byte:start].decode())
        byte = start
        out.append({"start": point, "rank": rank, "stop": point + stop - start, "value": xxhash.xxh64_intdigest(value) - 2**63})
    return out


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("stop", pa.int64()), ("value", pa.int64())]))
    for batch in batches:
        found = pa.array([find(t.as_py().encode()) for t in batch.column("text")], kind)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc", "tag", "repository", "owner")), found], names=["doc", "tag", "repository", "owner", "found"])


def scan_secrets(documents: DataFrame, repository: Column | None = None, owner: Column | None = None, owners: int = 2, corpus: DataFrame | None = None) -> DataFrame:
    """The credentials in every document.

    Returns doc_id, ``tag`` (a short hash of the text, to tell rows with one
    doc_id apart) and ``spans``, sorted by start and kind: start, kind, stop (in
    code points, end exclusive), the number of repositories and owners that
    have the same string, and ``live``: at most ``owners`` have it.  Matches of
    the named patterns are always listed, other candidates (kind ``owned``)
    only if live.

    By default the repository is the column ``source``, and the owner its part
    before the first slash.  Null ones count as one more repository and owner.
    They are counted over ``corpus``, by default the documents themselves; give
    the table from before copies were dropped if that was done.  Long texts are
    searched whole, in time proportional to their length.
    A null or empty text has no spans; exactly repeated rows get equal results;
    an empty table gives an empty result.
    """
    repository = F.col("source") if repository is None else repository
    owner = F.split_part(repository.cast("string"), F.lit("/"), F.lit(1)) if owner is None else owner
    named = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for c, name in ((repository, "repository"), (owner, "owner"))]
    search = lambda table: table.mapInArrow(_find, f"doc long, tag int, repository string, owner string, found {_SPANS}")
    found = settled(search(tx.keyed(documents, *named)))
    values = found.select("doc", "tag", F.inline("found"))
    everywhere = found if corpus is None else search(tx.keyed(corpus, *named))
    spread = (
        everywhere.select("repository", "owner", F.inline("found"))
        .groupBy("value", "owner", "repository")
        .agg(F.lit(1))
        .groupBy("value", "owner")
        .agg(F.count("*").alias("n"))
        .groupBy("value")
        .agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
    )
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1).alias("kind")
    judged = (
        values.select("doc", "tag", "start", "rank", "stop", "value")
        .distinct()
        .join(spread, "value", "left")
        .fillna(1, ["repositories", "owners"])
        .withColumn("live", F.col("owners") <= owners)
        .where(F.col("live") | (F.col("rank") < len(PATTERNS)))
        .groupBy("doc", "tag")
        .agg(F.array_sort(F.collect_list(F.struct("start", "rank", kind, "stop", "repositories", "owners", "live"))).alias("spans"))
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    return found.select("doc", "tag").join(judged, ["doc", "tag"], "left").select(tx.doc_id(), "tag", F.coalesce("spans", none).alias("spans"))


def _redact(text: str, spans: Iterable[Iterable[int]], mark: str) -> str:
    """Cuts the text once at all edges and puts the mark between the parts."""
    parts, at = [], 0
    for start, stop in _union(map(tuple, spans)):
        parts.append(text[at:start])
        at = stop
    return mark.join([*parts, text[at:]])


def redact_secrets(documents: DataFrame, mark: str = "[secret]", **settings) -> DataFrame:
    """The documents, all columns and rows, with ``mark`` in place of every
    live credential.  ``n_chars``, if there is one, follows the new text."""
    spans = scan_secrets(documents, **settings)
    live = (
        spans.select(*(F.coalesce("doc_id", F.lit(tx.NULL_ID)).alias("_doc"), F.col("tag").alias("_tag")), F.transform(F.filter("spans", lambda s: s.live), lambda s: F.array(s.start, s.stop)).alias("_live"))
        .where(F.size("_live") > 0)
        .dropDuplicates(["_doc", "_tag"])
    )
    live = small(settled(live), 100_000)

    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if found is None else _redact(text, found, mark) for text, found in zip(texts, spans)], dtype=object)

    doc, tag = tx.key()
    joined = documents.join(live, (doc == F.col("_doc")) & (tag == F.col("_tag")), "left")
    joined = joined.withColumn("text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(clean(F.when(F.col("_live").isNotNull(), F.col("text")), "_live")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        joined = joined.withColumn("n_chars", F.when(F.col("_live").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return joined.select(documents.columns)
