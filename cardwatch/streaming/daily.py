"""The daily job, driven by files as they land.

A stream reads the listings of landed files.  Each micro-batch is one arrival:
its files are loaded and reported by the ordinary daily job, whose commit also
notes the number of the micro-batch.  After a stop at any point the stream
repeats the last micro-batch; if that was committed, nothing happens, else it is
as if it had never run.  So every file is loaded and every hit reported once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.daily import run_daily
from cardwatch.plans.warehouse import RawInputs
from cardwatch.streaming.ingest import listing_stream


def run_on_arrival(spark: SparkSession, raw: RawInputs, arrivals: str, root: str, checkpoint: str,
                   report_dt: dt.datetime | None = None, stream: str = "landing", at_once: int = 1) -> None:
    """Load and report every arrival in ``arrivals`` that the warehouse under
    ``root`` lacks, then stop; call again for what has come since.

    ``raw`` holds the lines of the landed files and the bank extracts; its own
    listing isn't used.  A backlog is taken ``at_once`` arrivals at a time.  Hits are stamped with ``report_dt``, by default midnight
    of the day on which the arrival's last file landed.  A file that comes after
    the batches of later dates is loaded then: what it adds is reported from the
    cutoff of that night on."""

    def load(arrival: DataFrame, number: int) -> None:
        # one row for each file of a night
        listing = spark.createDataFrame(arrival.collect(), arrival.schema)
        landed = max((r["modified_at"] for r in listing.collect()), default=None)
        if landed:
            night = dt.datetime.combine(landed.date(), dt.time())
            run_daily(spark, replace(raw, landed=listing), root, report_dt or night, stream=(stream, number))

    query = listing_stream(spark, arrivals, at_once).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
