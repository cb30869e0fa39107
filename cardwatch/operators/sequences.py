"""Event sequences per card and per person, expressed with windows.

* ``number_by_card``: position of each transaction in its card's time order.
* ``flag_guessing``: the amount-guessing rule.  A chain is a run of
  consecutive rows of one card, each amount strictly below the previous one,
  whose last row is at most ``span`` after its first.  A chain qualifies with
  ``min_rows`` rows, ``min_rejects`` rejects and a final success.  For every
  start, its longest qualifying chain flags its rejects and its last row.
  Runs are labelled with ``lag`` and a running sum; within a run, a forward
  range frame finds each start's last success, and a backward range frame finds
  for each success the earliest start that can reach it.  Rows are identified
  by row number, so rows tied in time are never confused.
* ``flag_city_changes``: a row is flagged when a row of the same person with
  another city lies within ``window``.  Sorting by ``(time, city)``, the
  nearest row with another city before a row is the last row of the previous
  run of equal cities, and after it the first row of the next run; so ``lag``,
  ``lead`` and running extremes replace a sliding frame.  Each person's
  timeline is cut into ``bucket``-long pieces with ``window`` overlap, so one
  very busy person is spread over many tasks.
* ``city_pairs``: the pairs themselves, by a band join on time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import seconds_between, to_micros, trim_key
from cardwatch.schemas import REJECT, SUCCESS

MICROS = 1_000_000


def number_by_card(fact: DataFrame) -> DataFrame:
    """``trans_id, card, rn``: rn counts from 1 per trimmed card number in
    order of ``trans_date`` (nulls last), then ``trans_id``."""
    day = F.coalesce(F.to_date("trans_date"), F.lit("9999-12-31").cast("date"))
    rows = fact.select("trans_id", trim_key("card_num").alias("card"), "trans_date", day.alias("day"))
    # A busy card is numbered day by day; only its daily counts meet in one place.
    earlier = Window.partitionBy("card").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("card", "day").count().select(
        F.col("card").alias("_card"), F.col("day").alias("_day"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("card", "day").orderBy(F.col("trans_date").asc_nulls_last(), "trans_id")
    numbered = rows.withColumn("n", F.row_number().over(within))
    return numbered.join(days, F.col("card").eqNullSafe(F.col("_card")) & (F.col("day") == F.col("_day"))).select(
        "trans_id", "card", (F.col("before") + F.col("n")).cast("int").alias("rn"))


def in_pieces(rows: DataFrame, reach_us: int, piece_us: int) -> DataFrame:
    """Cuts every timeline into pieces (``_bucket``) that also hold the rows up
    to ``reach_us`` before and after; ``_home`` marks a row's own piece."""
    timed = rows.withColumn("_t", to_micros("trans_date"))
    first, last = (F.floor((F.col("_t") + shift) / piece_us) for shift in (-reach_us, reach_us))
    return timed.withColumn("_bucket", F.explode(F.sequence(first, last))).withColumn("_home", F.col("_bucket") == F.floor(F.col("_t") / piece_us))


def chain_positions(tx: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row number, falling-amount run and running reject count per sequence.

    ``tx`` has ``keys`` plus ``trans_id, trans_date, amt, oper_result``; rows
    are ordered by ``(trans_date, trans_id)``.  A row starts a new run unless
    its amount is strictly below the previous row's."""
    w = Window.partitionBy(*keys).orderBy("trans_date", "trans_id")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    falling = F.coalesce(F.col("amt") < F.lag("amt").over(w), F.lit(False))
    return (
        tx.withColumn("rn", F.row_number().over(w))
        .withColumn("is_reject", (F.col("oper_result") == REJECT).cast("int"))
        .withColumn("is_reject", F.coalesce("is_reject", F.lit(0)))
        .withColumn("run", F.sum((~falling).cast("int")).over(running))
        .withColumn("cum_rejects", F.sum("is_reject").over(running))
        .withColumn("t_us", to_micros("trans_date"))
    )


def _span_windows(keys: Sequence[str], span_us: int):
    part = Window.partitionBy(*keys, "run")
    return (
        part.orderBy("t_us").rangeBetween(0, span_us),
        part.orderBy("t_us").rangeBetween(-span_us, 0),
        part.orderBy("rn").rowsBetween(Window.unboundedPreceding, 0),
        part.orderBy(F.desc("rn")).rowsBetween(Window.unboundedPreceding, -1),
    )


def guessing_starts(
    positioned: DataFrame,
    keys: Sequence[str],
    span_seconds: int = 20 * 60,
    min_rows: int | Column = 4,
    min_rejects: int | Column = 3,
) -> DataFrame:
    """Adds, per row as a chain start, the end of its longest qualifying chain
    (``end_rn``, null when none) with that chain's ``rows`` and ``rejects``."""
    fwd, _, _, _ = _span_windows(keys, span_seconds * MICROS)
    success = F.col("oper_result") == SUCCESS
    e = F.max(F.when(success, F.struct(F.col("rn").alias("rn"), F.col("cum_rejects").alias("cum")))).over(fwd)
    out = positioned.withColumn("_e", e)
    rows = F.col("_e.rn") - F.col("rn") + 1
    rejects = F.col("_e.cum") - F.col("cum_rejects") + F.col("is_reject")
    kept = F.col("_e").isNotNull() & (F.col("_e.rn") >= F.col("rn")) & (rows >= min_rows) & (rejects >= min_rejects)
    return (
        out.withColumn("end_rn", F.when(kept, F.col("_e.rn")))
        .withColumn("chain_rows", F.when(kept, rows).cast("bigint"))
        .withColumn("chain_rejects", F.when(kept, rejects).cast("bigint"))
        .drop("_e")
    )


def flag_guessing(
    tx: DataFrame,
    keys: Sequence[str],
    span_seconds: int = 20 * 60,
    min_rows: int = 4,
    min_rejects: int = 3,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Rows of ``tx`` flagged by the amount-guessing rule, with ``keys``.  A
    chain never exceeds the span, so each card is judged in pieces that overlap
    by it, and a busy card spreads over many tasks."""
    tx, keys = in_pieces(tx, span_seconds * MICROS, bucket_seconds * MICROS), [*keys, "_bucket"]
    # Few pieces have enough rejects for a chain; the others need no more sorting.
    enough = F.sum("is_reject").over(Window.partitionBy(*keys)) >= min_rejects
    pos = chain_positions(tx, keys).withColumn("_enough", enough).where("_enough").drop("_enough")
    return flag_placed(pos, keys, span_seconds, min_rows, min_rejects).drop("_bucket")


def flag_placed(pos: DataFrame, keys: Sequence[str], span_seconds: int, min_rows: int | Column, min_rejects: int | Column) -> DataFrame:
    """The same for rows that ``chain_positions`` has placed in pieces, one of
    ``keys``; whole runs may be missing.  The minima may be columns that are keys."""
    span_us = span_seconds * MICROS
    pos = guessing_starts(pos, keys, span_seconds, min_rows, min_rejects)
    _, bwd, upto, after = _span_windows(keys, span_us)
    success = F.col("oper_result") == SUCCESS
    covered = F.max("end_rn").over(upto) >= F.col("rn")
    first = F.min(
        F.struct(
            F.col("rn").alias("rn"),
            (F.col("cum_rejects") - F.col("is_reject")).alias("cum_before"),
            F.col("t_us").alias("t_us"),
        )
    ).over(bwd)
    next_success = F.min(F.when(success, F.col("t_us"))).over(after)
    pos = pos.withColumn("_first", first).withColumn("_next", next_success).withColumn("_covered", covered)
    rows = F.col("rn") - F.col("_first.rn") + 1
    rejects = F.col("cum_rejects") - F.col("_first.cum_before")
    reaches = F.col("_next").isNull() | (F.col("_next") > F.col("_first.t_us") + F.lit(span_us))
    is_end = success & (rows >= min_rows) & (rejects >= min_rejects) & reaches
    flagged = ((F.col("is_reject") == 1) & F.coalesce(F.col("_covered"), F.lit(False))) | F.coalesce(is_end, F.lit(False))
    return pos.where(flagged & F.col("_home")).drop("_first", "_next", "_covered", "_t", "_home")


def flag_city_changes(
    rows: DataFrame,
    keys: Sequence[str],
    window_seconds: int = 3600,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Rows of ``rows`` (``keys``, ``trans_date``, non-null ``city``) that
    have a row of the same keys with another city at most ``window_seconds``
    away, earlier or later."""
    return city_distances(rows, keys, window_seconds, bucket_seconds).drop("away_us")


def city_distances(rows: DataFrame, keys: Sequence[str], window_seconds: int, bucket_seconds: int = 86400) -> DataFrame:
    """The same rows with ``away_us``, the time to the nearest row in another
    city."""
    w_us, b_us = window_seconds * MICROS, bucket_seconds * MICROS
    copies = in_pieces(rows, w_us, b_us)
    part = Window.partitionBy(*keys, "_bucket")
    fwd = part.orderBy("_t", "city")
    # A piece holds such rows only if two neighbours in it do; the others need no more sorting.
    moved = (F.lag("city").over(fwd) != F.col("city")) & (F.col("_t") - F.lag("_t").over(fwd) <= w_us)
    copies = copies.withColumn("_moved", moved).withColumn("_moved", F.max("_moved").over(part)).where("_moved").drop("_moved")
    rev = part.orderBy(F.desc("_t"), F.desc("city"))
    upto = fwd.rowsBetween(Window.unboundedPreceding, 0)
    back = rev.rowsBetween(Window.unboundedPreceding, 0)
    prev_city, next_city = F.lag("city").over(fwd), F.lead("city").over(fwd)
    starts = F.when(prev_city.isNull() | (prev_city != F.col("city")), F.lag("_t").over(fwd))
    ends = F.when(next_city.isNull() | (next_city != F.col("city")), F.lead("_t").over(fwd))
    marked = copies.withColumn("_start_lag", starts).withColumn("_end_lead", ends)
    marked = marked.withColumn("_prev_other", F.max("_start_lag").over(upto)).withColumn(
        "_next_other", F.min("_end_lead").over(back)
    )
    away = F.least(F.col("_t") - F.col("_prev_other"), F.col("_next_other") - F.col("_t"))
    # Of rows tied in time and city only the outermost see the other city.
    tied = Window.partitionBy(*keys, "_bucket", "_t", "city")
    marked = marked.withColumn("away_us", F.min(away).over(tied))
    return marked.where(F.col("_home") & (F.col("away_us") <= w_us)).drop(
        "_t", "_bucket", "_home", "_start_lag", "_end_lead", "_prev_other", "_next_other"
    )


def city_pairs(rows: DataFrame, key: str = "passport", window_seconds: int = 3600) -> DataFrame:
    """Every unordered pair of distinct rows of one key, in different cities,
    at most ``window_seconds`` apart; ``rows`` has ``key, trans_id,
    trans_date, city, in_scope``.  Rows without a partner are left out first, and
    few are not.  The others meet in a band join on time buckets of the window's
    width: each row meets only its own and the two neighbouring buckets."""
    w_us = window_seconds * MICROS
    base = flag_city_changes(rows, [key], window_seconds).withColumn("_t", to_micros("trans_date")).withColumn("_b", F.floor(F.col("_t") / w_us))
    a = base.select(*[F.col(c).alias(c + "_a") for c in (key, "trans_id", "trans_date", "city", "in_scope", "_t", "_b")])
    b = base.withColumn("_nb", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1))).select(
        *[F.col(c).alias(c + "_b") for c in (key, "trans_id", "trans_date", "city", "in_scope", "_t")], F.col("_nb")
    )
    cond = (
        (a[key + "_a"] == b[key + "_b"])
        & (a["_b_a"] == b["_nb"])
        & (a["trans_id_a"] < b["trans_id_b"])
        & (a["city_a"] != b["city_b"])
        & (F.abs(a["_t_a"] - b["_t_b"]) <= w_us)
        & (a["in_scope_a"] | b["in_scope_b"])
    )
    return a.join(b, cond, "inner").select(
        F.col(key + "_a").alias(key),
        "trans_id_a", "trans_id_b", "city_a", "city_b",
        seconds_between("trans_date_a", "trans_date_b").alias("seconds_apart"),
    )
