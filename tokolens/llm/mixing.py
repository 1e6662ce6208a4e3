"""Order documents so that every stretch of the stream holds the sources in their target shares.

Each source's documents are cut into blocks, and each slot of the stream takes one block. With
share w of the slots, block j of a source may be released at slot j/w and is due by slot (j+1)/w;
taking the released block with the earliest deadline meets every window, so at any slot each source
is less than one block away from its share. Shares are whole numbers, so the schedule repeats after
as many slots as they sum to, and only that one cycle is worked out: the plan's size depends on the
sources, not on the documents.

No document is left out. When a source has no block left, the others go on in the same proportions
(a new phase with its own cycle). Documents without a source form a source of their own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolens.functions.skew import numbered


def schedule_cycle(shares: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each source in one cycle of ``sum(shares)`` slots, earliest deadline first."""
    slots = sum(shares.values())
    released: list[list[tuple[int, str]]] = [[] for _ in range(slots)]
    for source, share in shares.items():
        for block in range(share):
            due = -(-(block + 1) * slots // share)
            released[block * slots // share].append((due, source))
    ready: list[tuple[int, str]] = []
    taken: dict[str, list[int]] = {source: [] for source in shares}
    for slot, blocks in enumerate(released):
        for block in blocks:
            heappush(ready, block)
        taken[heappop(ready)[1]].append(slot)
    return taken


def plan_phases(blocks: Mapping[str, int], shares: Mapping[str, int]) -> list[tuple]:
    """Rows (source, first_block, end_block, first_slot, cycle, turns) that place every block in a slot."""
    left = {source: n for source, n in blocks.items() if n}
    rows, first_slot = [], 0
    while left:
        turns = schedule_cycle({source: shares[source] for source in left})
        cycle = sum(map(len, turns.values()))
        last = {s: (n - 1) // len(turns[s]) * cycle + turns[s][(n - 1) % len(turns[s])] for s, n in left.items()}
        end = min(last.values()) + 1  # the first source to run out ends the phase
        for source, own in turns.items():
            placed = end // cycle * len(own) + bisect_left(own, end % cycle)
            first = blocks[source] - left[source]
            rows.append((source, first, first + placed, first_slot, cycle, own))
            left[source] -= placed
        left = {source: n for source, n in left.items() if n}
        first_slot += end
    return rows


def smoothed_shares(counts: Mapping[str, int], power: float = 0.5, total: int = 1000) -> dict[str, int]:
    """Target shares in parts of about ``total``: sizes to the ``power``, which lifts small sources."""
    scale = sum(n**power for n in counts.values())
    return {source: max(1, round(total * n**power / scale)) for source, n in counts.items()}


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("none"))


def _placed(rows: DataFrame, row_id: str, shares: Mapping[str | None, int] | None, block_rows: int) -> DataFrame:
    """``rows`` (with a source ``key``) and their ``block``, ``slot`` and ``position``."""
    counts = {r.key: r["count"] for r in rows.groupBy("key").count().collect()}
    wanted = smoothed_shares(counts) if shares is None else {"none" if s is None else f"={s}": n for s, n in shares.items()}
    if missing := counts.keys() - wanted.keys():
        raise ValueError(f"no share is given for sources {sorted(missing)}")
    plan = plan_phases({key: -(-n // block_rows) for key, n in counts.items()}, wanted)
    schema = "key string, first_block long, end_block long, first_slot long, cycle long, turns array<long>"
    phases = rows.sparkSession.createDataFrame(plan, schema)
    rows = numbered(rows, "key", row_id, "number").withColumn("block", F.floor(F.col("number") / block_rows))
    in_phase = (rows.key == phases.key) & (F.col("block") >= F.col("first_block")) & (F.col("block") < F.col("end_block"))
    placed = rows.join(F.broadcast(phases), in_phase).withColumn("turn", F.col("block") - F.col("first_block"))
    own = F.size("turns")
    slot = F.col("first_slot") + F.floor(F.col("turn") / own) * F.col("cycle") + F.get("turns", (F.col("turn") % own).cast("int"))
    return placed.withColumn("slot", slot).withColumn("position", F.col("slot") * block_rows + F.col("number") % block_rows)


def mix_sources(docs: DataFrame, shares: Mapping[str | None, int] | None = None, *, block_rows: int = 64) -> DataFrame:
    """Per document its ``source``, ``block`` of that source, ``slot`` in the stream and ``position``.

    ``shares`` gives each source a whole positive number; by default sizes are smoothed. Documents
    are sorted by ``position``, which is unique and grows along the stream; the last block of a
    source may be short. Within a source the order is a fixed shuffle. Sources are counted on the
    driver, so there should be thousands of them at most. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", "source", _source_key().alias("key"))
    return _placed(rows, "doc_id", shares, block_rows).select("doc_id", "source", "block", "slot", "position")


def in_mixed_order(docs: DataFrame, shares: Mapping[str | None, int] | None = None, *, block_rows: int = 64) -> DataFrame:
    """All rows of ``docs``, sorted into the mixed order; a ``doc_id`` may be null or stand in several rows."""
    row_id = F.coalesce("doc_id", F.xxhash64("text")).alias("row_id")
    rows = docs.select(F.struct("*").alias("doc"), row_id, _source_key().alias("key"))
    return _placed(rows, "row_id", shares, block_rows).orderBy("position").select("doc.*")
