"""Listing titles: the title at each scrape, listings linked by identical titles, and category from title words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokolens.functions.skew import salted_join
from tokolens.functions.text import squeezed
from tokolens.operators.components import connected_components
from tokolens.operators.series import KEY


def title_key(name: Column | str) -> Column:
    """Comparable title: white space runs made one space, ends trimmed, lower case; '' becomes NULL."""
    key = squeezed(name)
    return F.when(key != "", key)


def title_links(history: DataFrame) -> DataFrame:
    """Distinct (item_id, title key) edges of the listing-title graph."""
    return (
        history.select("item_id", title_key("name").alias("title"))
        .filter(F.col("title").isNotNull())
        .distinct()
    )


def connected_listings(edges: DataFrame) -> DataFrame:
    """Label every item with the smallest item id it is linked to, through any number of titles.

    Every listing of a title is linked to the title's smallest item id, so a title that very many
    listings share takes one link for each of them.
    """
    lowest = edges.groupBy("title").agg(F.min("item_id").alias("first_item"))
    links = salted_join(edges, lowest, "title", F.col("item_id")).select("item_id", "first_item")
    return connected_components(links).withColumnsRenamed({"node": "item_id", "component": "label"})


def shared_title_listing_groups(history: DataFrame) -> DataFrame:
    """Listings connected through identical titles (however long the chain), in groups of two or more."""
    labels = connected_listings(title_links(history))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    shops = (
        history.select("item_id", "shop_id")
        .join(labels, "item_id")
        .groupBy("label")
        .agg(F.count_distinct("shop_id").alias("n_shops"))
    )
    return (
        labels.join(sizes, "label")
        .join(shops, "label")
        .select("item_id", F.col("label").alias("group_id"), "group_size", "n_shops")
    )


def title_at_scrape(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Each scrape with the title its listing had: the latest one seen at or before the scrape, else NULL.

    An as-of join in one pass: titles and scrapes of a listing are put in one order by time, and each scrape
    takes the last title before it. Titles that are NULL or only white space are passed over; of several
    at the same time the smallest holds. Every scrape stays, repeats included.
    """
    title = F.struct(F.min("name").alias("title"), F.col("scraper_timestamp").alias("title_seen_at"))
    titles = history.filter(title_key("name").isNotNull()).groupBy(*KEY, "scraper_timestamp").agg(title.alias("seen"))
    scrapes = snapshots.select(*KEY, "scraper_timestamp", F.struct("price", "sold").alias("scrape"))
    # At the same time titles come first, as they have no scrape and NULLs sort first.
    both = titles.unionByName(scrapes, allowMissingColumns=True)
    order = Window.partitionBy(*KEY).orderBy("scraper_timestamp", "scrape").rowsBetween(Window.unboundedPreceding, 0)
    dated = both.withColumn("seen", F.last("seen", ignorenulls=True).over(order)).filter("scrape is not null")
    return dated.select(*KEY, "scraper_timestamp", "scrape.*", "seen.*")


# Full-width forms U+FF01..U+FF5E fold to ASCII U+0021..U+007E (same order, fixed offset).
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
_ASCII = "".join(chr(c) for c in range(0x21, 0x7F))


def title_category_model(history: DataFrame, holdout_mod: int = 5, num_features: int = 1 << 18) -> DataFrame:
    """Predict the top-level category of every distinct (item_id, title) from the title's words.

    A complement Naive Bayes model (Spark MLlib) is trained on hashed word unigrams and bigrams
    of titles whose category is known, leaving out listings with ``item_id % holdout_mod == 0`` so
    that accuracy can be measured on them. Training and scoring are distributed; only the model
    (one weight per hashed feature and category) is held by the driver.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer

    named = history.filter(F.col("name").isNotNull() & (F.length("name") > 0)).withColumn(
        "folded", F.translate("name", _FULL_WIDTH, _ASCII)
    )
    pairs = named.groupBy("item_id", "name", "folded").agg(F.max("parent_name").alias("known_parent"))
    training = (
        named.filter(F.col("parent_name").isNotNull() & (F.pmod("item_id", F.lit(holdout_mod)) != 0))
        .select("item_id", "name", "folded", "parent_name")
        .distinct()
    )
    indexer = StringIndexer(inputCol="parent_name", outputCol="label").fit(training)
    # Titles lead with the product type ("baju bayi ...", "oli mesin ..."); brand and marketing
    # words follow. All words and word pairs are features, and the first word counts once more.
    features = [
        RegexTokenizer(inputCol="folded", outputCol="words", pattern=r"(?U)[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(
            statement="SELECT *, concat(words, bigrams, transform(slice(words, 1, 1), w -> concat('^', w))) AS terms FROM __THIS__"
        ),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
    ]
    classifier = NaiveBayes(featuresCol="features", labelCol="label", modelType="complement", smoothing=0.5)
    model = Pipeline(stages=[*features, classifier]).fit(indexer.transform(training))
    decode = IndexToString(inputCol="prediction", outputCol="predicted_parent", labels=indexer.labels)
    scored = decode.transform(model.transform(pairs))
    return scored.select("item_id", "name", "predicted_parent", "known_parent")
