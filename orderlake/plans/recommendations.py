"""Products that each customer is likeliest to buy next.

A product's score is its number of buyers, weighted by how much the customer leans to its
category. How far such leanings can be trusted is learnt from all customers: if two products of
one customer share a category hardly more often than two random purchases do, tastes
say little and the scores stay close to the number of buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.models import delivered_only
from orderlake.plans.staged import staged_all
from orderlake.schemas import CATEGORIES
from orderlake.sources.tables import stored

OTHER = "other"
KINDS = [*CATEGORIES, OTHER]

# Customers with no more products than this of any category choose from short lists of the best-selling ones.
LISTED = 50


def purchases(orders: DataFrame, lines: DataFrame, as_of: str) -> DataFrame:
    """``customer_id, product_id`` of every line that a customer had delivered from an order placed before ``as_of``."""
    known = delivered_only(orders).where(F.col("placed_at") < F.lit(as_of).cast("timestamp_ntz"))
    return known.select("order_id", "customer_id").join(lines.select("order_id", "product_id"), "order_id").select("customer_id", "product_id")


def shoppers(customers: DataFrame, catalogue: DataFrame, bought: DataFrame) -> DataFrame:
    """One row per customer: if they are in ``customers``, the products they bought, and how many of each of ``KINDS``."""
    sold = bought.join(catalogue, "product_id").select("customer_id", F.lit(False).alias("known"), F.struct("category", "product_id").alias("product"))
    everyone = customers.select("customer_id", F.lit(True).alias("known")).unionByName(sold, allowMissingColumns=True)
    grouped = everyone.groupBy("customer_id").agg(F.bool_or("known").alias("known"), F.collect_set("product").alias("products"))
    counts = [F.size(F.filter("products", lambda p: p["category"] == kind)) for kind in KINDS]
    return grouped.select("customer_id", "known", F.col("products.product_id").alias("products"), F.array(*counts).alias("counts"))


def ranking(catalogue: DataFrame, people: DataFrame) -> DataFrame:
    """The active products with their number of buyers and their place in their category, most buyers first."""
    buyers = people.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("buyers"))
    best_first = Window.partitionBy("category").orderBy(F.desc("buyers"), "product_id")
    return (
        catalogue.where("is_active")
        .join(buyers, "product_id", "left")
        .select("product_id", "category", F.coalesce("buyers", F.lit(0)).alias("buyers"))
        .withColumn("place", F.row_number().over(best_first))
    )


def taste_strength(same: int, pairs: int, usual: list[int]) -> float:
    """Purchases of a customer that weigh as much as what all customers buy; infinite if tastes can't be told from chance.

    Of the ``pairs`` of products that one customer bought, ``same`` share a category; ``usual`` is
    what all bought of each. The more often they do so beyond chance, the fewer of a customer's
    purchases are needed to trust them (Dirichlet prior).
    """
    if not pairs:
        return float("inf")
    chance = sum((n / sum(usual)) ** 2 for n in usual)
    beyond = same / pairs - chance
    return max(0.0, (1 - chance) / beyond - 1) if beyond > 0 else float("inf")


def with_leanings(people: DataFrame) -> DataFrame:
    """Adds ``leanings``: how much each customer leans to each of ``KINDS``, 1 being no more than everyone."""
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n)
    same = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n.cast("bigint") * (n - 1))
    sums = people.select("counts", total.alias("total"), same.alias("same")).agg(
        F.sum("same"), F.sum(F.col("total") * (F.col("total") - 1)), *[F.sum(F.col("counts")[i]) for i in range(len(KINDS))]
    )
    same_kind, pairs, *usual = [n or 0 for n in sums.first()]
    strength = taste_strength(same_kind, pairs, usual)
    if strength == float("inf"):
        return people.withColumn("leanings", F.array(*[F.lit(1.0) for _ in KINDS]))
    shares = [n / max(1, sum(usual)) for n in usual]
    weight = F.nullif(total + strength, F.lit(0.0))
    leanings = [F.coalesce((F.try_divide(F.col("counts")[i], F.lit(share)) + strength) / weight, F.lit(1.0)) for i, share in enumerate(shares)]
    return people.withColumn("leanings", F.array(*leanings))


def best_listed(people: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """``customer_id, rank, product_id`` for customers with at most ``LISTED`` products of each category.

    Everything they can be recommended is in the first places of each category. These few go
    along with the query, so each customer's row is enough to choose and no candidates are sent around.
    """
    first = {kind: [] for kind in KINDS}
    for r in ranked.where(F.col("place") <= k + LISTED).orderBy("place").collect():
        first[r["category"]].append(r)
    choices = [F.array().cast("array<struct<score: double, product_id: string>>")]
    for i, rows in enumerate(first.values()):
        places = F.arrays_zip(F.lit([r["buyers"] for r in rows]).alias("buyers"), F.lit([r["product_id"] for r in rows]).alias("product_id"))
        if rows:
            new = F.filter(F.slice(places, 1, F.col("counts")[i] + k), lambda p: ~F.array_contains("products", p["product_id"]))
            choices.append(F.transform(new, lambda p: F.struct((-p["buyers"] * F.col("leanings")[i]).alias("score"), p["product_id"].alias("product_id"))))
    best = F.slice(F.sort_array(F.concat(*choices)), 1, k)
    return people.select("customer_id", F.posexplode(best).alias("rank", "best")).select("customer_id", (F.col("rank") + 1).alias("rank"), "best.product_id")


def best_ranked(people: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """The same for any number of purchases, by joining each customer to as many places as they may need."""
    kinds = F.arrays_zip(F.lit(KINDS).alias("category"), F.col("counts").alias("n"), F.col("leanings").alias("leaning"))
    places = F.explode(F.sequence(F.lit(1), F.col("n") + k)).alias("place")
    candidates = (
        people.select("customer_id", F.inline(kinds))
        .select("customer_id", "category", "leaning", places)
        .join(ranked, ["category", "place"])
        .join(people.select("customer_id", F.explode("products").alias("product_id")), ["customer_id", "product_id"], "left_anti")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc(F.col("buyers") * F.col("leaning")), "product_id")
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("customer_id", "rank", "product_id")


def recommend(customers: DataFrame, products: DataFrame, bought: DataFrame, k: int = 10) -> DataFrame:
    """``customer_id, rank, product_id``: per customer, the ``k`` best active products not bought yet, ties by id.

    In each category the best ones left are among the first ``k`` and as many more as the customer
    has bought there, so only those are looked at, not every product for every customer.
    """
    category = F.when(F.col("category").isin(CATEGORIES), F.col("category")).otherwise(OTHER).alias("category")
    catalogue = products.select("product_id", category, "is_active").dropDuplicates(["product_id"])
    people = stored(shoppers(customers, catalogue, bought), "recommendations")
    ranked = stored(ranking(catalogue, people), "recommendations")
    people = with_leanings(people).where("known")
    few = F.array_max("counts") <= LISTED
    best = best_listed(people.where(few), ranked, k).union(best_ranked(people.where(~few), ranked, k))
    return best.select("customer_id", F.col("rank").cast("bigint").alias("rank"), "product_id")


def product_recommendations(spark: SparkSession, source_dir: str, as_of: str = "2024-01-31 00:00:00", k: int = 10) -> DataFrame:
    """Recommend ``k`` products to every customer registered before ``as_of``, from what was ordered until then."""
    s = staged_all(spark, source_dir, ["customers", "products", "orders", "order_lines"])
    customers = s["customers"].where(F.col("registered_at") < F.lit(as_of).cast("timestamp_ntz"))
    return recommend(customers, s["products"], purchases(s["orders"], s["order_lines"], as_of), k)
