"""Price levels over time: an index over listings seen in both months, and lasting changes per listing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import inf, log
from statistics import median

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokolens.config import DEFAULT, JobConfig
from tokolens.operators.series import KEY


def _month_number(month: str | Column, config: JobConfig) -> Column:
    """Months in a row, counted without the outage month."""

    def number(key: Column) -> Column:
        return (F.substring(key, 1, 4).cast("int") * 12 + F.substring(key, 5, 2).cast("int")).cast("int")

    key = F.col(month) if isinstance(month, str) else month
    return number(key) - F.when(key > config.gap_month, 1).otherwise(0)


def matched_price_index(medians: DataFrame, lives: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Monthly price index per category, 100 in the first month, over listings with a price in both months.

    ``medians`` has the median price of each listing and month, ``lives`` each listing's category. Each
    month multiplies the index by the geometric mean of the matched listings' price ratios, so listings that
    come or go don't move it. The outage month is passed over. ``medians`` is read twice: store it first.
    """
    prices = medians.filter((F.col("price_agg") > 0) & (F.col("yearmonth") != config.gap_month))
    first, last = prices.agg(F.min("yearmonth"), F.max("yearmonth")).first()
    month = _month_number("yearmonth", config)
    by_month = Window.partitionBy(*KEY).orderBy("yearmonth")
    follows = month == F.lag(month).over(by_month) + 1
    ratio = F.when(follows, F.ln(F.col("price_agg") / F.lag("price_agg").over(by_month)))
    steps = prices.select(*KEY, "yearmonth", ratio.alias("step")).join(lives.select(*KEY, "category"), KEY, "left")
    steps = steps.groupBy("category", "yearmonth").agg(F.count("step").alias("n_matched"), F.avg("step").alias("step"))

    dates = F.sequence(*[F.to_date(F.lit(m), "yyyyMM") for m in (first, last)], F.make_ym_interval(months=F.lit(1)))
    months = F.filter(F.transform(dates, lambda d: F.date_format(d, "yyyyMM")), lambda m: m != config.gap_month)
    grid = steps.select("category").distinct().select("category", F.explode(months).alias("yearmonth"))
    grid = grid.withColumns({"n_matched": F.lit(0).cast("bigint"), "step": F.lit(None).cast("double")})
    full = steps.unionByName(grid).groupBy("category", "yearmonth").agg(F.sum("n_matched").alias("n_matched"), F.max("step").alias("step"))
    so_far = F.sum(F.coalesce("step", F.lit(0.0))).over(Window.partitionBy("category").orderBy("yearmonth"))
    return full.select("category", "yearmonth", "n_matched", (100 * F.exp(so_far)).alias("price_index"))


def _run_costs(prices: list[float], logs: list[float], start: int) -> Iterator[float]:
    """For each run that begins at ``start``, by length: the distances of its prices from their median."""
    low: list[tuple[float, float]] = []  # the smaller half (negated) and the larger half, as heaps
    high: list[tuple[float, float]] = []
    low_sum = high_sum = 0.0
    for price, value in zip(prices[start:], logs[start:]):
        if low and price > -low[0][0]:
            heapq.heappush(high, (price, value))
            high_sum += value
        else:
            heapq.heappush(low, (-price, value))
            low_sum += value
        if len(high) > len(low):
            price, value = heapq.heappop(high)
            heapq.heappush(low, (-price, value))
            low_sum, high_sum = low_sum + value, high_sum - value
        elif len(low) > len(high) + 1:
            price, value = heapq.heappop(low)
            heapq.heappush(high, (-price, value))
            low_sum, high_sum = low_sum - value, high_sum + value
        level = -low[0][0] if len(low) > len(high) else (high[0][0] - low[0][0]) / 2
        # All of the smaller half lie at or below the level, all of the larger half at or above it.
        yield high_sum - low_sum + log(level) * (len(low) - len(high))


def price_runs(prices: list[float], min_run: int = 3, penalty: float = 1.0, tolerance: float = 1e-9) -> list[tuple[int, float]]:
    """First position and level of each run of the cheapest split.

    A split costs the distances (in logarithms) of prices from their run's median, and ``penalty`` for each
    run after the first. Among splits within ``tolerance`` of the cheapest the one with fewest runs holds, then the
    one whose first differing run starts earlier.
    """
    n, logs = len(prices), [log(p) for p in prices]

    def costs(start: int) -> np.ndarray:
        """Costs of the runs that begin at ``start``, from the shortest one allowed."""
        return np.array(list(_run_costs(prices, logs, start))[min_run - 1 :])

    whole = costs(0)[-1]
    most = max(1, min(n // min_run, 1 + int(whole / penalty)))  # more runs would cost more than a single one
    best = np.full((most + 1, n + 1), inf)  # best[k, i]: cost of prices[i:] in k runs, without penalties
    best[0, n] = 0
    for i in range(n - min_run, -1, -1):
        best[1:, i] = (costs(i) + best[:-1, i + min_run :]).min(axis=1)
    totals = best[1:, 0] + penalty * np.arange(most)
    budget = totals.min() + tolerance
    runs = int(np.argmax(totals <= budget)) + 1

    budget, start, found = budget - penalty * (runs - 1), 0, []
    for left in range(runs - 1, -1, -1):
        run = costs(start)
        length = int(np.argmax(run + best[left, start + min_run :] <= budget)) if left else len(run) - 1
        budget -= run[length]
        end = start + min_run + length
        found.append((start, median(prices[start:end])))
        start = end
    return found


SHIFT = "shop_id long, item_id long, shifted_at timestamp, old_level double, new_level double, n_rows long"


def price_level_shifts(snapshots: DataFrame, min_run: int = 3) -> DataFrame:
    """Lasting changes of each listing's price level, one row for each.

    A listing's positive prices, in the order of their scrapes, are split into runs of at least ``min_run``
    around a level; a short offer or a wrong price costs less than a run of its own. Exact repeats of a
    scrape count once. Only listings whose prices lie far enough from their median for a split to pay off
    leave Spark's own functions; their time grows with the square of a listing's scrapes.
    """
    scrapes = snapshots.filter((F.col("price") > 0) & (F.col("price") < inf)).distinct()
    ordered = F.array_sort(F.collect_list(F.struct(F.unix_micros("scraper_timestamp").alias("at"), "price")))
    series = scrapes.groupBy(*KEY).agg(ordered.alias("scrapes"), F.percentile("price", 0.5).alias("median"))
    away = F.aggregate("scrapes", F.lit(0.0), lambda total, s: total + F.abs(F.ln(s["price"] / F.col("median"))))
    series = series.filter((F.size("scrapes") >= 2 * min_run) & (away > 1)).select(*KEY, "scrapes.at", "scrapes.price")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for listing in batch.to_pylist():
                runs = price_runs(listing["price"], min_run)
                starts = [start for start, _ in runs] + [len(listing["price"])]
                for i in range(1, len(runs)):
                    at, size = listing["at"][starts[i]], starts[i + 1] - starts[i]
                    rows.append((listing["shop_id"], listing["item_id"], at, runs[i - 1][1], runs[i][1], size))
            types = [pa.int64(), pa.int64(), pa.timestamp("us", "UTC"), pa.float64(), pa.float64(), pa.int64()]
            names = ["shop_id", "item_id", "shifted_at", "old_level", "new_level", "n_rows"]
            yield pa.record_batch([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)], names)

    return series.mapInArrow(run, SHIFT)
