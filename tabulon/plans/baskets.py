"""Products bought by the same customers.

Pairs of products grow with the square of a customer's assortment, so a
customer who bought nearly everything would keep one task busy for long.  Such
an assortment is therefore dealt into parts of bounded size, and each pair of
parts is a task's work of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.numbers import round_half_up
from tabulon.plans.orders import current_orders, read_feed

#: Products of one customer that are paired with each other by one key of the join.
PART_SIZE = 64


def product_pairs(baskets: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Per pair of different products (one < other) the number of customers who bought both.

    ``baskets`` holds distinct (customer_id, product) rows.  A customer with n
    products has ``ceil(n / part_size)`` parts; the first product of a pair is
    sent to every pair of parts that its own one opens, the second to every
    pair that its own one closes.
    """
    parts = baskets.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts")).where("parts > 0")
    dealt = baskets.join(parts, "customer_id").withColumn("part", F.pmod(F.xxhash64("product"), "parts").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    opening = dealt.select("customer_id", F.col("part").alias("i"), every.alias("j"), F.col("product").alias("one"))
    closing = dealt.select("customer_id", every.alias("i"), F.col("part").alias("j"), F.col("product").alias("other"))
    met = opening.join(closing, ["customer_id", "i", "j"]).where("one < other")
    return met.groupBy("one", "other").agg(F.count(F.lit(1)).alias("shared_buyers"))


def product_companions(feed: DataFrame, k: int = 5, *, part_size: int = PART_SIZE) -> DataFrame:
    """Per product the ``k`` others that most of its buyers also bought.

    Every customer counts once per product.  Orders without a customer or a
    product are left out.  Equal numbers are ordered by the companion's name;
    ``buyer_share`` is the share of the product's buyers.
    """
    bought = current_orders(feed, ["customer_id", "product"]).select("customer_id", "product").dropna()
    baskets = bought.distinct()
    pairs = product_pairs(baskets, part_size)
    both = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("one").alias("product"), F.col("other").alias("companion"), "shared_buyers"),
                F.struct(F.col("other").alias("product"), F.col("one").alias("companion"), "shared_buyers"),
            )
        )
    )
    order = Window.partitionBy("product").orderBy(F.desc("shared_buyers"), "companion")
    top = both.withColumn("companion_rank", F.row_number().over(order)).where(F.col("companion_rank") <= k)
    buyers = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    share = F.col("shared_buyers").cast("decimal(18,0)") / F.col("buyers").cast("decimal(18,0)")
    return top.join(buyers, "product").select(
        "product", "companion", "companion_rank", "shared_buyers", round_half_up(share, 4).alias("buyer_share")
    )


def product_companions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_companions(read_feed(spark, data_dir))
