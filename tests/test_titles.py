"""Title groups against a brute-force union-find, and the category model's held-out accuracy."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests import builders as b
from tests.conftest import sf_dir
from tokolens.operators.titles import connected_listings, shared_title_listing_groups, title_category_model, title_key
from tokolens.plans import queries
from tokolens.sources import read_listing_history, read_reseller_listings


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title = {}
    for item, title in edges:
        find(item)
        if title in by_title:
            ra, rb = find(item), find(by_title[title])
            parent[max(ra, rb)] = min(ra, rb)
        else:
            by_title[title] = item
    return {x: min(y for y in parent if find(y) == find(x)) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = sorted({(rng.randrange(60), f"t{rng.randrange(45)}") for _ in range(80)})
    edges += [(100 + i, f"chain{i}") for i in range(12)] + [(101 + i, f"chain{i}") for i in range(12)]
    df = spark.createDataFrame(edges, "item_id bigint, title string")
    got = {r["item_id"]: r["label"] for r in connected_listings(df).collect()}
    assert got == _union_find(edges)


def test_title_key_links_case_and_space_variants(spark):
    # Made-up titles: the first three normalise to the same key, the fourth differs.
    rows = [
        {"shop_id": 1, "item_id": 1, "name": "Baju  Bayi", "scraper_timestamp": b.ts("2020-01-01 00:00:00")},
        {"shop_id": 2, "item_id": 2, "name": " baju bayi ", "scraper_timestamp": b.ts("2020-01-01 00:00:00")},
        {"shop_id": 2, "item_id": 3, "name": "BAJU BAYI", "scraper_timestamp": b.ts("2020-01-01 00:00:00")},
        {"shop_id": 3, "item_id": 4, "name": "baju bayii", "scraper_timestamp": b.ts("2020-01-01 00:00:00")},
        {"shop_id": 3, "item_id": 5, "name": "", "scraper_timestamp": b.ts("2020-01-01 00:00:00")},
    ]
    got = {r["item_id"]: tuple(r)[1:] for r in shared_title_listing_groups(b.history(spark, rows)).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2)}


def test_category_model_held_out_accuracy(spark):
    pred = title_category_model(read_listing_history(spark, sf_dir("sf0.01")))
    held = pred.filter((F.pmod("item_id", F.lit(5)) == 0) & F.col("known_parent").isNotNull())
    acc = held.agg(F.avg((F.col("predicted_parent") == F.col("known_parent")).cast("double"))).first()[0]
    assert acc >= 0.85
    assert pred.count() == pred.select("item_id", "name").distinct().count()


def test_groups_across_sellers_and_resellers(spark):
    base = sf_dir("sf0.001")
    rows = read_listing_history(spark, base).unionByName(read_reseller_listings(spark, base))
    found = {r.item_id: r for r in queries.shared_title_listing_groups(spark, base).collect()}
    rows = rows.select("item_id", "shop_id", title_key("name").alias("title")).distinct().toPandas()
    labels = _union_find(rows.dropna()[["item_id", "title"]].itertuples(index=False))
    sizes = Counter(labels.values())
    shops = {}
    for row in rows.itertuples():
        shops.setdefault(labels.get(row.item_id), set()).add(row.shop_id)
    expected = {item: (item, group, sizes[group], len(shops[group])) for item, group in labels.items() if sizes[group] > 1}
    assert expected and {item: tuple(row) for item, row in found.items()} == expected
