"""Association rules between the product categories that customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.sources.tables import staged


def customer_baskets(purchases: DataFrame) -> DataFrame:
    """``(cust_id, category)``: the distinct categories that each known customer paid for.

    Categories are compared in lower case and without outer white space.  Refunds, empty
    categories and customer 0, who stands for everyone without a card, are left out.
    """
    name = F.lower(F.regexp_replace("category", r"^\s+|\s+$", ""))
    return (purchases.filter("amount > 0 and cust_id <> 0").select("cust_id", name.alias("category"))
            .filter("category <> ''").distinct())


def basket_rules(purchases: DataFrame, min_support: float = 0.05, min_confidence: float = 0.5) -> DataFrame:
    """``(antecedent, consequent, n_customers, confidence, lift)`` for one or two categories that lead to another.

    Only categories in enough baskets are combined, of which a basket holds few.  Equal baskets are
    counted before they are taken apart, and a third category joins frequent pairs only.
    """
    bought = staged(customer_baskets(purchases), "baskets")
    total = bought.select("cust_id").distinct().count()
    often = F.col("n") / F.lit(float(max(total, 1))) >= min_support
    count = lambda sets: sets.groupBy("items").agg(F.sum("n").alias("n")).filter(often)

    single = staged(bought.groupBy("category").agg(F.count(F.lit(1)).alias("n")).filter(often), "categories")
    baskets = bought.join(single.select("category"), "category").groupBy("cust_id").agg(F.sort_array(F.collect_set("category")).alias("basket"))
    baskets = staged(baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("n")), "equal-baskets")
    ones = baskets.select("basket", "n", F.explode("basket").alias("a"))
    twos = ones.select("basket", "n", "a", F.explode(F.expr("filter(basket, x -> x > a)")).alias("b")).withColumn("items", F.array("a", "b"))
    pairs = staged(count(twos), "pairs")
    threes = (twos.join(pairs.select("items"), "items", "left_semi")
              .select("n", "a", "b", F.explode(F.expr("filter(basket, x -> x > b)")).alias("c")).withColumn("items", F.array("a", "b", "c")))
    together = pairs.union(count(threes))

    rules = together.select(F.col("n").alias("n_customers"), "items", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.expr("filter(items, x -> x <> consequent)"))
    before = single.select(F.array("category").alias("antecedent"), F.col("n").alias("n_before")).union(pairs)
    after = single.select(F.col("category").alias("consequent"), F.col("n").alias("n_after"))
    return (rules.join(before, "antecedent").join(after, "consequent")
            .withColumn("confidence", F.col("n_customers") / F.col("n_before")).filter(F.col("confidence") >= min_confidence)
            .select("antecedent", "consequent", "n_customers", "confidence",
                    (F.col("confidence") / (F.col("n_after") / F.lit(float(max(total, 1))))).alias("lift")))
