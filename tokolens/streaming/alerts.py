"""Alerts for listings that have not been scraped for a while, raised as scrapes stream in.

Between batches a small table keeps, for each listing, the scrapes whose following pause is not decided yet. A
pause is decided when no late scrape can fall into it any more, so an alert needs no further scrape of the
listing. Decided scrapes leave the table, which therefore holds a few weeks of scrapes however long the job runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokolens.operators.series import KEY
from tokolens.plans.stages import StageStore
from tokolens.streaming.jobs import run_available

ALERT = "shop_id long, item_id long, last_seen timestamp, alert_at timestamp"
DAY = 24 * 3600 * 1_000_000  # in microseconds


def decided_pauses(times: np.ndarray, pause: int, decided_until: int) -> tuple[np.ndarray, np.ndarray]:
    """The times that no other follows within ``pause``, and the times whose pause is not decided yet.

    ``times`` are distinct and ascending. A pause that ends by ``decided_until`` is decided.
    """
    ends = times + pause
    silent = np.append(times[1:], np.iinfo(np.int64).max) > ends
    done = ends <= decided_until
    return times[silent & done], times[~done]


def _judged(scrapes: DataFrame, pause: int, decided_until: int) -> DataFrame:
    """Per listing, its times that a decided pause follows (``silent``) and those that may still get another scrape."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [decided_pauses(times.values.to_numpy(), pause, decided_until) for times in batch["times"]]
            lists = (pa.array([own[side] for own in found], pa.list_(pa.int64())) for side in (0, 1))
            yield pa.record_batch([*(batch[c] for c in KEY), *lists], [*KEY, "silent", "undecided"])

    listings = scrapes.groupBy(*KEY).agg(F.sort_array(F.collect_set("at")).alias("times"))
    return listings.mapInArrow(run, "shop_id long, item_id long, silent array<long>, undecided array<long>")


def silent_listing_alerts_stream(
    spark: SparkSession, source_dir: str, state_dir: str, silent_days: int = 45, late_days: int = 30, files_per_batch: int | None = None
) -> DataFrame:
    """Every pause of more than ``silent_days`` in a listing's scrapes, once it is certain.

    Scrapes come in the order of their arrival, at most ``late_days`` after they were made; a pause is certain
    when it passed ``silent_days`` at least ``late_days`` before the latest scrape received. Processes the files
    that are there and stops; started again on the same folders it goes on where it stopped. Returns all
    alerts so far. Repeated scrapes change nothing.
    """
    pause, late = silent_days * DAY, late_days * DAY
    store = StageStore(spark, f"{state_dir}/pauses", resume=True)

    def complete(kind: str) -> list[str]:
        return [name for name in store.folders(store.root) if name.startswith(kind) and store.complete_path(name)]

    def judge(new: DataFrame, number: int) -> None:
        name = f"judged={number:012d}"
        earlier = [other for other in complete("judged=") if other < name][-1:]
        scrapes = new.filter("scraper_timestamp is not null").select(*KEY, F.unix_micros("scraper_timestamp").alias("at"))
        for other in earlier:
            table = new.sparkSession.read.parquet(store.complete_path(other))
            undecided = table.select(*KEY, F.explode("undecided").alias("at"))
            decided_until = undecided.agg(F.max("at")).first()[0] - late  # the latest scrape is always among them
            scrapes = scrapes.filter(F.col("at") + pause > decided_until).unionByName(undecided)
        latest = scrapes.agg(F.max("at")).first()[0]
        if latest is None:
            return
        silent = store.put(name, _judged(scrapes, pause, latest - late)).select(*KEY, F.explode("silent").alias("at"))
        times = [F.timestamp_micros(F.col("at") + wait).alias(c) for c, wait in (("last_seen", 0), ("alert_at", pause))]
        store.put(f"alerts={number:012d}", silent.select(*KEY, *times))
        store.discard(*earlier)

    run_available(spark, source_dir, f"{state_dir}/checkpoint", judge, files_per_batch)
    alerts = [store.complete_path(name) for name in complete("alerts=")]
    return spark.read.schema(ALERT).parquet(*alerts) if alerts else spark.createDataFrame([], ALERT)
