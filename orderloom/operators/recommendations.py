"""Recommend the products that a customer is likely to order next.

A product's score is the number of the customer's orders that contain it, plus a popularity prior:
its share of all orders, weighted by `PRIOR_ORDERS`. Repeat customers therefore get their favourites
and new customers get the best sellers. Of the products a customer has never ordered, only the best
sellers can rank, so they are the only candidates scored beyond the customer's purchase history.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    posexplode,
    row_number,
    struct,
)

from orderloom.algorithms.skew import broadcast_or_salted_join
from orderloom.functions.messages import decode_items
from orderloom.functions.time import timestamp_literal
from orderloom.session import checkpoint

PRODUCTS_PER_CUSTOMER = 5
PRIOR_ORDERS = 10


def recommend(
    orders: DataFrame, cutoff: datetime, top_n: int = PRODUCTS_PER_CUSTOMER
) -> DataFrame:
    """Return the `top_n` products, ranked by score, per customer who ordered before `cutoff`."""
    products = posexplode(array_distinct("product_id_list")).alias(
        "place", "product_id"
    )
    history = checkpoint(
        decode_items(orders.filter(col("created_at") < timestamp_literal(cutoff)))
        .select("customer_id", products)
        .groupBy("customer_id", "product_id")
        .agg(count("*").alias("orders"), count_if(col("place") == 0).alias("opened"))
    )
    total_orders = history.agg(F.sum("opened")).first()[0] or 1
    popularity = checkpoint(
        history.groupBy("product_id").agg(
            (F.sum("orders") * PRIOR_ORDERS / total_orders).alias("prior")
        )
    )
    best_sellers = (
        popularity.orderBy(desc("prior"), "product_id")
        .limit(top_n)
        .agg(collect_list(struct("product_id", col("prior").alias("score"))))
    )
    history_scores = broadcast_or_salted_join(
        history, popularity, ["product_id"]
    ).selectExpr("customer_id", "product_id", "orders + prior as score")
    customers = (
        history.select("customer_id")
        .distinct()
        .withColumn("best", best_sellers.scalar())
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        history_scores.unionByName(customers.select("customer_id", inline("best")))
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .select(
            "customer_id",
            row_number().over(rank_window).alias("product_rank"),
            "product_id",
        )
        .filter(col("product_rank") <= top_n)
    )
