"""Mixing: every source stays within a block of its share, nothing is lost, odd sources are kept."""

from collections import Counter

from tokolens.llm.mixing import in_mixed_order, mix_sources, plan_phases, schedule_cycle


def test_every_slot_is_within_one_block_of_the_shares():
    shares = {"a": 333, "b": 1, "c": 17, "d": 249, "e": 400}
    turns = schedule_cycle(shares)
    order = {slot: source for source, slots in turns.items() for slot in slots}
    assert sorted(order) == list(range(1000))
    seen = Counter()
    for slot in range(1000):
        seen[order[slot]] += 1
        assert all(abs(seen[s] - n * (slot + 1) / 1000) < 1 for s, n in shares.items())


def test_phases_place_every_block_once():
    blocks = {"a": 57, "b": 1, "c": 200, "d": 0, "e": 33}
    slots = []
    for source, first, end, first_slot, cycle, turns in plan_phases(blocks, {"a": 5, "b": 2, "c": 1, "d": 9, "e": 5}):
        slots += [first_slot + i // len(turns) * cycle + turns[i % len(turns)] for i in range(end - first)]
    assert sorted(slots) == list(range(sum(blocks.values())))


def test_documents(spark):
    rows = [(i, f"text {i}", "big" if i % 3 else None if i % 2 else "", "clash") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")
    placed = mix_sources(docs, {"big": 2, None: 1, "": 1}, block_rows=10).orderBy("position").collect()
    assert sorted(r.doc_id for r in placed) == list(range(3000))
    assert len({r.position for r in placed}) == 3000
    seen = Counter()
    for i, r in enumerate(placed[:1900], 1):
        seen[r.source] += 1
        assert abs(seen["big"] - i / 2) <= 10 and abs(seen[None] - i / 4) <= 10
    ordered = in_mixed_order(docs, {"big": 2, None: 1, "": 1}, block_rows=10)
    assert ordered.columns == docs.columns
    assert [r.doc_id for r in ordered.collect()] == [r.doc_id for r in placed]


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    rows = [(None, "a", "x"), (None, "b", None), (1, "c", "x"), (1, "c", "x"), (1, "d", None), (2, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(str, map(tuple, in_mixed_order(docs).collect()))) == sorted(map(str, rows))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 0 and in_mixed_order(docs).count() == 0
