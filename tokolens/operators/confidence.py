"""Error ranges of shop turnovers, by a bootstrap that passes once over the listings.

A shop's turnover rests on the listings that happened to be scraped and to pass the screens. Every replicate
draws a weight for each listing from the Poisson distribution with mean 1 and sums the weighted turnovers; the
spread of the sums is the error range. Weights come from hashes of the listing and the replicate, so no order
of rows and no retry changes them, and sums over parts of a shop can be added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolens.operators.series import KEY

# Weight for each value of 16 random bits: as many zeros, ones, ... as the distribution has.
_UP_TO = np.cumsum([exp(-1) / factorial(k) for k in range(10)])
WEIGHTS = np.searchsorted(_UP_TO, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


def listing_weights(hashes: np.ndarray, replicates: int) -> np.ndarray:
    """Weights of listings (rows) in each replicate (columns)."""
    steps = np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = hashes.view(np.uint64)[:, None] + steps
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return WEIGHTS[mixed >> np.uint64(48)]


def _part_totals(listings: DataFrame, replicates: int, rows_at_once: int = 2048) -> DataFrame:
    """The weighted sums of each (shop, part); ``listings`` comes with all rows of a part together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shop = part = None
        totals = np.zeros(replicates)
        pieces = (batch.slice(at, rows_at_once) for batch in batches for at in range(0, batch.num_rows, rows_at_once))
        for piece in chain(pieces, [None]):
            shops, parts, sums = [], [], []
            if piece is None:
                if shop is not None:
                    shops, parts, sums = [shop], [part], [totals]
            else:
                weighted = listing_weights(piece["hash"].to_numpy(), replicates) * piece["turnover"].to_numpy()[:, None]
                ids, numbers = piece["shop_id"].to_numpy(), piece["part"].to_numpy()
                first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (numbers[1:] != numbers[:-1])]))
                for at, own in zip(first, np.add.reduceat(weighted, first)):
                    if (ids[at], numbers[at]) == (shop, part):
                        totals = totals + own
                        continue
                    if shop is not None:
                        shops.append(shop), parts.append(part), sums.append(totals)
                    shop, part, totals = ids[at], numbers[at], own
            values = pa.array(np.concatenate([*sums, np.empty(0)]))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sums) + 1, dtype=np.int32) * replicates), values)
            yield pa.record_batch([pa.array(shops, pa.int64()), pa.array(parts, pa.int64()), lists], ["shop_id", "part", "totals"])

    return listings.mapInArrow(run, "shop_id long, part long, totals array<double>")


def _bound(totals: Column, probability: float, replicates: int) -> Column:
    """A total that occurred: the smallest that at least ``probability`` of the replicates don't exceed."""
    return F.element_at(F.sort_array(totals), int(np.ceil(probability * replicates)))


def listing_turnovers(sales: DataFrame, part_size: int = 100_000) -> DataFrame:
    """Turnover per listing, with the number of ``parts`` that its shop's listings are dealt into."""
    listings = sales.groupBy(*KEY).agg(F.sum("omset").alias("turnover"))
    sizes = listings.groupBy("shop_id").agg(F.ceil(F.count(F.lit(1)) / part_size).alias("parts"))
    return listings.join(sizes, "shop_id")


def turnover_confidence(listings: DataFrame, replicates: int = 1000, coverage: float = 0.95) -> DataFrame:
    """Turnover of each shop with the bounds that ``coverage`` of its resampled turnovers lie between.

    ``listings`` come from ``listing_turnovers``; they are read three times, so store them first. The bounds are
    totals that a replicate had. With 1000 replicates their true probabilities are off by about half a
    percentage point. A listing without a turnover adds nothing.
    """
    hashed = listings.select(
        "shop_id", F.xxhash64(*KEY).alias("hash"), F.coalesce("turnover", F.lit(0.0)).alias("turnover"), "parts"
    ).withColumn("part", F.pmod("hash", "parts"))

    def totals(rows: DataFrame) -> DataFrame:
        return _part_totals(rows.repartition("shop_id", "part").sortWithinPartitions("shop_id", "part", "hash"), replicates)

    whole = totals(hashed.filter("parts = 1")).select("shop_id", "totals")
    split = totals(hashed.filter("parts > 1")).select("shop_id", F.posexplode("totals").alias("replicate", "total"))
    split = split.groupBy("shop_id", "replicate").agg(F.sum("total").alias("total"))
    split = split.groupBy("shop_id").agg(F.collect_list("total").alias("totals"))
    tail = (1 - coverage) / 2
    bounds = whole.unionByName(split).select(
        "shop_id",
        _bound(F.col("totals"), tail, replicates).alias("turnover_low"),
        _bound(F.col("totals"), 1 - tail, replicates).alias("turnover_high"),
    )
    shops = listings.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n_items"), F.sum("turnover").alias("annual_turnover"))
    return shops.join(bounds, "shop_id")
