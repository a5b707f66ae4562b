"""Products to offer each customer, learned from customers with similar taste.

Customers are grouped by what they bought. Within a group, products are ranked by
how many of its members bought them, drawn towards the whole clientele where a
group has little to say. A customer is offered the best of their group's list
that they have not bought.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_star.operators import sales as S
from retail_star.session import cut_lineage

TASTES = 24  # groups at most; a group should have about a hundred customers to tell noise from taste
GROUP_SIZE = 100
FEATURES = 512
PRIOR = 50  # customers whose average purchases are added to each group's own
SEED = 7


def purchases(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Each product a known customer has bought, once: customer_id, product_id."""
    headers = S.distinct_tickets(tickets).where(F.col("customer_id").isNotNull()).select("ticket_id", "customer_id")
    sold = S.distinct_lines(lines, "product_id").where(F.col("product_id").isNotNull())
    return sold.join(headers, "ticket_id").select("customer_id", "product_id").distinct()


def with_taste(baskets: DataFrame, groups: int) -> DataFrame:
    """Customers with the group, below ``groups``, that their purchases put them in; ``baskets`` has customer_id and products.

    Rare products tell more about taste than those everyone buys, so they weigh more.
    """
    steps = [HashingTF(inputCol="products", outputCol="counts", numFeatures=FEATURES, binary=True), IDF(inputCol="counts", outputCol="weighed"),
             Normalizer(inputCol="weighed", outputCol="features"), KMeans(k=groups, seed=SEED, maxIter=10, predictionCol="taste")]
    return Pipeline(stages=steps).fit(baskets).transform(baskets)


def product_recommendations(tickets: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products each customer is most likely to buy next among those they have not bought, ranked from 1.

    A list is shorter only where a customer has bought nearly everything. Someone with b
    purchases finds k others among the first k + b of any ranking, so only those are
    looked up, however many products there are.
    """
    bought = cut_lineage(purchases(tickets, lines))
    if bought.isEmpty():
        return bought.select("customer_id", F.lit(1).alias("rank"), "product_id")
    baskets = cut_lineage(bought.groupBy("customer_id").agg(F.sort_array(F.collect_list("product_id")).alias("products")))
    total = baskets.count()
    groups = max(2, min(TASTES, total // GROUP_SIZE))
    customers = cut_lineage(with_taste(baskets, groups).select("customer_id", "taste", F.size("products").alias("b")))

    members = customers.groupBy("taste").agg(F.count("*").alias("members"))
    everyone = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    own = bought.join(customers, "customer_id").groupBy("taste", "product_id").agg(F.count("*").alias("own"))
    # a few lists, each of every product
    lists = everyone.select("product_id", "buyers", F.explode(F.array(*(F.lit(t) for t in range(groups)))).alias("taste"))
    liked = (F.coalesce("own", F.lit(0)) + PRIOR * F.col("buyers") / total) / (F.col("members") + PRIOR)
    scored = lists.join(F.broadcast(members), "taste").join(own, ["taste", "product_id"], "left").withColumn("liked", liked)
    order = Window.partitionBy("taste").orderBy(F.desc("liked"), "product_id")
    ranked = scored.select("taste", "product_id", F.row_number().over(order).alias("place"))

    places = customers.select("customer_id", "taste", F.explode(F.sequence(F.lit(1), F.col("b") + k)).alias("place"))
    offers = places.join(ranked, ["taste", "place"]).join(bought, ["customer_id", "product_id"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy("place")
    return offers.select("customer_id", F.row_number().over(best).alias("rank"), "product_id").where(F.col("rank") <= k)
