"""Basket analytics: product popularity, basket sizes, product pairs and frequent sets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.codes import normalise_product_codes


def basket_product_counts(baskets: DataFrame) -> DataFrame:
    """Per normalised code: element occurrences and distinct baskets holding it."""
    items = baskets.select("basket_id", F.explode(normalise_product_codes("products")).alias("product"))
    return items.groupBy("product").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("basket_id").alias("baskets")
    )


def basket_size_distribution(baskets: DataFrame) -> DataFrame:
    """Baskets per array size; a NULL array has size NULL (independent of ANSI settings)."""
    size = F.when(F.col("products").isNotNull(), F.size("products")).cast("int")
    return baskets.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("baskets"))


def basket_item_sets(baskets: DataFrame) -> DataFrame:
    """``(basket_id, items)``: sorted distinct normalised codes; empty sets are dropped."""
    items = F.array_sort(F.array_distinct(normalise_product_codes("products")))
    return baskets.select("basket_id", items.alias("items")).where(F.size("items") > 0)


def product_pair_counts(baskets: DataFrame) -> DataFrame:
    """Baskets per unordered pair of different products.

    Each item of a basket's sorted, distinct codes becomes a row with the codes after it, and those
    then become rows: k(k-1)/2 pairs for k items without a join or an array of all pairs.
    """
    items = F.col("items")
    firsts = basket_item_sets(baskets).select(F.posexplode("items").alias("at", "product_a"), items)
    rest = F.slice(items, F.col("at") + 2, F.size(items))
    pairs = firsts.select("product_a", F.explode(rest).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def frequent_itemsets(baskets: DataFrame, min_share: float = 0.01, min_baskets: int = 2) -> DataFrame:
    """All item sets held by at least max(min_baskets, ceil(min_share * B)) baskets.

    Uses Spark ML's parallel FP-growth, which shards the conditional trees by item across
    the cluster instead of enumerating candidate sets.
    """
    from pyspark.ml.fpm import FPGrowth

    sets = basket_item_sets(baskets).select("items")
    n = sets.count()
    if n == 0:
        return sets.select("items", F.lit(0).alias("size"), F.lit(0).cast("bigint").alias("baskets")).limit(0)
    need = max(min_baskets, math.ceil(min_share * n))
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0).fit(sets)
    found = model.freqItemsets.where(F.col("freq") >= need)
    return found.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
    )
