"""Which customer ids belong to one person, so that repeat buyers and retention count people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.components import component_roots
from orderlake.plans.staged import staged
from orderlake.sources.tables import stored

# First letters of the two kinds of nodes: a person's lowest node is then always a customer.
CUSTOMER, EMAIL = "c", "e"


def link_customers(customers: DataFrame) -> DataFrame:
    """``customer_id, person_id, customer_ids``: customers linked through shared e-mail addresses.

    Addresses are compared lower-cased and without blanks around them; missing
    and blank ones link nothing. Chains of any length count: if A and B share
    one address and B and C another, all three are one person, named by the
    smallest of their ids.
    """
    email = F.trim(F.lower("email"))
    links = customers.where(F.length(email) > 0).select(
        F.concat(F.lit(EMAIL), email).alias("high"), F.concat(F.lit(CUSTOMER), "customer_id").alias("low")
    )
    roots = component_roots(links).where(F.col("node").startswith(CUSTOMER))
    roots = roots.select(F.substring("node", 2, 2**31 - 1).alias("customer_id"), F.substring("root", 2, 2**31 - 1).alias("root"))
    people = stored(
        customers.select("customer_id")
        .distinct()
        .join(roots, "customer_id", "left")
        .select("customer_id", F.coalesce("root", "customer_id").alias("person_id")),
        "people",
    )
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("customer_ids"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "customer_ids")


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer id with the person it belongs to and how many ids that person has."""
    return link_customers(staged(spark, source_dir, "customers"))
