"""Connected components: chains in any id order, hubs, self links and empty input."""

import random

from tokolens.operators.components import connected_components


def _labels(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    rows = connected_components(df).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def _expected(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def test_long_chain_with_second_smallest_id_in_the_middle(spark):
    order = [1, *range(3, 502), 2, *range(502, 1001)]
    links = list(zip(order, order[1:]))
    assert set(_labels(spark, links).values()) == {1}


def test_random_graph_with_hub_repeats_and_self_links(spark):
    rnd = random.Random(5)
    links = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(220)]
    links += [(900, x) for x in range(500, 560)] + [(7000, 7000), (900, 500), (500, 900)]
    assert _labels(spark, links) == _expected(links)


def test_no_links(spark):
    assert _labels(spark, []) == {}
