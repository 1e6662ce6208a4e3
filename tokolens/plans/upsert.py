"""A stored monthly roll-up that newly ingested scrapes are merged into, batch by batch.

Received scrapes are kept in folders by scrape month. Applying a batch recomputes every listing-month
(shop, listing, month) that it touches from all scrapes received so far, and reads only the months
that occur in the batch, however late its scrapes are. Batches are applied in the order of their
numbers (an ingestion date as ``yyyyMMdd``, or a stream's batch number); applying one again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokolens.functions.calendar import month_key
from tokolens.operators.sales import clean_snapshots, monthly_rollup
from tokolens.operators.series import KEY
from tokolens.plans.stages import StageStore
from tokolens.session import prepare
from tokolens.streaming.changelog import BatchTable, latest_rows

LISTING_MONTH = [*KEY, "yearmonth"]
MONTH = "scrape_month"


def with_touching_batches(scrapes: DataFrame, new: DataFrame) -> DataFrame:
    """Each of ``scrapes`` once for every batch of ``new`` (as ``as_of``) that has scrapes of its listing-month.

    Scrapes meet the batches by listing, so they are already where the roll-up needs them.
    """
    pairs = F.collect_set(F.struct(month_key("scraper_timestamp").alias("month"), "batch")).alias("pairs")
    touched = new.filter("scraper_timestamp is not null").groupBy(*KEY).agg(pairs)
    batches = F.transform(
        F.array_distinct("pairs.month"), lambda month: F.struct(month, F.filter("pairs", lambda pair: pair["month"] == month)["batch"])
    )
    touched = touched.select(*KEY, F.map_from_entries(batches).alias("touched"))
    return scrapes.join(touched, KEY).withColumn("as_of", F.explode(F.col("touched")[F.col("yearmonth")])).drop("touched")


class RollupTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = prepare(spark)
        self.rollup = BatchTable(spark, f"{path.rstrip('/')}/rollup", latest_rows(LISTING_MONTH))
        self.received = StageStore(spark, f"{path.rstrip('/')}/received", resume=True)

    def _months(self, name: str) -> dict[str, str]:
        """The month folders of a received batch."""
        done = self.received.complete_path(name)
        return {f: f"{done}/{f}" for f in self.received.folders(done) if f.startswith(MONTH)} if done else {}

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of scrapes (no change when ``batch_id`` has been applied before)."""
        self.apply_batches(batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    def apply_batches(self, scrapes: DataFrame, last_id: int) -> None:
        """Merge many batches at once, as when the table is set up or a job has missed some days.

        ``scrapes`` has a column ``batch`` with numbers up to ``last_id``. What is stored is the same as after
        applying them one after another: a listing-month has its rows as of every batch that touched it.
        """
        if last_id <= self.rollup.latest():
            return
        name = f"batch={last_id:012d}"
        by_month = scrapes.drop("ingested_at").withColumn(MONTH, month_key("scraper_timestamp"))  # no roll-up reads it
        self.received.put(name, by_month.repartition(MONTH, F.pmod(F.xxhash64("item_id"), F.lit(16))), partition_by=(MONTH,))
        own = self._months(name)
        if not own:
            return
        earlier = [self._months(other) for other in self.received.folders(self.received.root) if other < name]
        paths = [found[month] for found in [own, *earlier] for month in own if month in found]
        new = self.spark.read.parquet(*own.values())
        so_far = with_touching_batches(clean_snapshots(self.spark.read.parquet(*paths)), new).filter("batch <= as_of")
        # The roll-up sees a listing's month as of each batch as a month of its own.
        rows = monthly_rollup(so_far.withColumn("yearmonth", F.concat_ws("/", "yearmonth", "as_of")))
        month, as_of = (F.split_part("yearmonth", F.lit("/"), F.lit(part)) for part in (1, 2))
        self.rollup.write_batch(rows.withColumns({"yearmonth": month, "batch": as_of.cast("long")}), last_id)

    def current(self) -> DataFrame:
        return self.rollup.current().drop("batch")
