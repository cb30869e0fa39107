"""Questions that fraud analysts ask of a loaded month: where cards were copied,
and what other thresholds would flag."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import trim_key
from cardwatch.operators import sequences
from cardwatch.plans import rules
from cardwatch.plans.jobs import MONTH_START
from cardwatch.plans.warehouse import Warehouse
from cardwatch.schemas import LABEL_CITIES, LABEL_GUESSING


def terminal_lift(fact: DataFrame, first_hits: DataFrame) -> DataFrame:
    """For each terminal, how many cards used it, how many of them were struck
    later, and how far their share exceeds that of all cards (``lift``, null if no
    card was struck after use).  ``first_hits`` has one row per struck ``card`` with
    its ``first_hit``.

    Repeated use is folded into one row per terminal and card before anything is
    joined, so a busy terminal or card is counted in parts."""
    used = fact.where("trans_date is not null and card_num is not null and terminal is not null")
    used = used.groupBy("terminal", trim_key("card_num").alias("card")).agg(F.min("trans_date").alias("first_use"))
    struck = F.coalesce(F.col("first_use") < F.col("first_hit"), F.lit(False)).cast("int")
    used = used.join(first_hits, "card", "left").withColumn("struck", struck)
    usual = used.groupBy("card").agg(F.max("struck").alias("struck")).agg(F.nullif(F.avg("struck"), F.lit(0.0))).scalar()
    counts = used.groupBy("terminal").agg(F.count("*").alias("cards"), F.sum("struck").alias("struck_cards"))
    return counts.withColumn("lift", F.col("struck_cards") / F.col("cards") / usual)


def compromised_terminals(spark: SparkSession, folder: str, cutoff: dt.datetime = MONTH_START) -> DataFrame:
    """Terminals by the cards that used them before someone guessed amounts on
    those cards; a high ``lift`` with many struck cards points to a copying device."""
    wh = Warehouse.from_folder(spark, folder)
    hits = rules.guessing_hits(rules.at_cutoffs(wh.transactions, [cutoff]), wh.owners, keep=["card_num"])
    return terminal_lift(wh.transactions, hits.groupBy(trim_key("card_num").alias("card")).agg(F.min("event_dt").alias("first_hit")))


CITY_MINUTES = (15, 30, 60, 120)
GUESSING_MINUTES = (10, 20, 40)
GUESSING_REJECTS = (2, 3, 4)
#: The settings in use: event type, minutes, rejects.
PRESENT = ((LABEL_CITIES, 60, 0), (LABEL_GUESSING, 20, 3))
_SETTING = ["event_type", "window_minutes", "min_rejects"]
_FLAG = [*_SETTING, "trans_id", "passport_num"]


def city_flags(tx: DataFrame, owners: DataFrame, terminals: DataFrame, minutes: Sequence[int] = CITY_MINUTES) -> DataFrame:
    """What the cities rule flags for each window.  The time to the nearest
    transaction in another city is found once and compared with all windows."""
    rows = rules.city_rows(tx, owners, terminals).select("passport_num", "trans_id", "trans_date", "city", "in_scope")
    near = sequences.city_distances(rows, ["passport_num"], max(minutes) * 60).where("in_scope")
    reached = F.filter(F.array(*map(F.lit, minutes)), lambda m: F.col("away_us") <= m.cast("long") * 60 * sequences.MICROS)
    return near.select("*", F.lit(LABEL_CITIES).alias("event_type"), F.explode(reached).alias("window_minutes"), F.lit(0).alias("min_rejects")).select(*_FLAG)


def guessing_flags(tx: DataFrame, owners: DataFrame, minutes: Sequence[int] = GUESSING_MINUTES, rejects: Sequence[int] = GUESSING_REJECTS) -> DataFrame:
    """What the amount-guessing rule flags for each pair of settings.  Runs of
    falling amounts are found once, and only those that the loosest setting may flag
    are judged further."""
    rows = tx.where("in_scope").withColumn("card_key", trim_key("card_num")).join(owners.select("card_key").distinct(), "card_key", "left_semi")
    rows = rows.select("card_key", "trans_id", "trans_date", "amt", "oper_result")
    keys = ["card_key", "_bucket"]
    placed = sequences.chain_positions(sequences.in_pieces(rows, max(minutes) * 60 * sequences.MICROS, 86400 * sequences.MICROS), keys)
    placed = placed.withColumn("_rejects", F.sum("is_reject").over(Window.partitionBy(*keys, "run"))).where(F.col("_rejects") >= min(rejects))
    placed = placed.withColumn("min_rejects", F.explode(F.array(*map(F.lit, rejects)))).where(F.col("_rejects") >= F.col("min_rejects"))
    flagged = None
    for window in minutes:
        part = sequences.flag_placed(placed, [*keys, "min_rejects"], window * 60, F.col("min_rejects") + 1, F.col("min_rejects"))
        part = part.select("card_key", "trans_id", "min_rejects", F.lit(window).alias("window_minutes"))
        flagged = part if flagged is None else flagged.unionByName(part)
    return flagged.join(owners, "card_key").withColumn("event_type", F.lit(LABEL_GUESSING)).select(*_FLAG)


def compare_settings(flags: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per setting: transactions and passports flagged, and transactions
    gained and lost against the present setting of the rule."""
    present = F.struct(*_SETTING).isin(*(F.struct(*map(F.lit, setting)) for setting in PRESENT))
    known = F.max(present).over(Window.partitionBy("event_type", "trans_id"))
    counts = flags.withColumn("_known", known).groupBy(*_SETTING).agg(
        F.count_distinct("trans_id").alias("flagged"), F.count_distinct("passport_num").alias("passports"),
        F.count_distinct(F.when(~F.col("_known"), F.col("trans_id"))).alias("gained"))
    counts = settings.join(counts, _SETTING, "left").fillna(0, ["flagged", "passports", "gained"])
    today = F.max(F.when(present, F.col("flagged"))).over(Window.partitionBy("event_type"))
    return counts.withColumn("lost", today - (F.col("flagged") - F.col("gained")))


def backtest_thresholds(spark: SparkSession, folder: str, cutoff: dt.datetime = MONTH_START) -> DataFrame:
    """How many transactions and people other thresholds of the two behaviour rules
    would flag, and how that differs from today's."""
    wh = Warehouse.from_folder(spark, folder)
    # partners of the cities rule may precede the cutoff by its longest window
    tx = wh.transactions.where(F.col("trans_date") >= rules._ts(cutoff - dt.timedelta(minutes=max(CITY_MINUTES))))
    tx = tx.withColumn("in_scope", F.col("trans_date") >= rules._ts(cutoff)).withColumn("asof_date", F.lit(None).cast("date"))
    settings = [(LABEL_CITIES, m, 0) for m in CITY_MINUTES] + [(LABEL_GUESSING, m, n) for m in GUESSING_MINUTES for n in GUESSING_REJECTS]
    flags = city_flags(tx, wh.owners, wh.terminals).unionByName(guessing_flags(tx, wh.owners))
    return compare_settings(flags, spark.createDataFrame(settings, "event_type string, window_minutes int, min_rejects int"))
