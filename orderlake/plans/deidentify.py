"""Copies of the extracts without customers' names, e-mail addresses and ids, for development and analysis.

Replacements are keyed hashes (HMAC-SHA256): the same secret gives the same ones in every table and
run, so all relations hold, and without the secret nobody can work them out from a known customer.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.marts import dim_customers
from orderlake.schemas import EXTRACT_NAMES, RATES_NAME
from orderlake.session import new_run_dir
from orderlake.sources.extracts import read_extracts, read_rates
from orderlake.sources.tables import export_entities

BLOCK = 64  # bytes that SHA-256 takes in at a time


class Pseudonyms:
    """Invented values that depend on a secret. NULL stays NULL."""

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("the secret is empty, so anyone could work out the replacements")
        key = secret.encode()
        key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
        pads = [bytearray(b ^ flip for b in key) for flip in (0x36, 0x5C)]
        # Read from a one-row table, the key never shows in query plans and event logs, as a literal would.
        table = spark.createDataFrame([pads], "inner binary, outer binary")
        self._inner, self._outer = table.select("inner").scalar(), table.select("outer").scalar()

    def digest(self, kind: str, value: Column) -> Column:
        """64 hex digits for ``value``; the same value of another ``kind`` has others."""
        message = F.encode(F.concat(F.lit(f"{kind}:"), value), "UTF-8")
        inner = F.unhex(F.sha2(F.concat(self._inner, message), 256))
        return F.sha2(F.concat(self._outer, inner), 256)

    def customer_id(self, value: Column) -> Column:
        """An id of the usual form, 8-4-4-4-12 hex digits."""
        return F.regexp_replace(
            F.left(self.digest("customer_id", value), F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"
        )

    def email(self, value: Column) -> Column:
        """An address for each one that differs by more than case and outer blanks."""
        return F.concat(F.left(self.digest("email", F.lower(F.btrim(value, F.lit(" ")))), F.lit(32)), F.lit("@example.com"))

    def name(self, kind: str, value: Column, owner: Column) -> Column:
        """Sixteen letters. Customers of one name get different ones, or common names would give themselves away."""
        digest = self.digest(kind, F.concat(F.coalesce(owner, F.lit("")), F.lit(":"), value))
        return F.initcap(F.translate(F.left(digest, F.lit(16)), "0123456789", "ghijklmnop"))


def deidentified(frames: dict[str, DataFrame], names: Pseudonyms) -> dict[str, DataFrame]:
    """Every entity's rows with invented customer ids, names and e-mail addresses; all else as it was."""
    new = {
        "customer_id": names.customer_id(F.col("customer_id")),
        "email": names.email(F.col("email")),
        "first_name": names.name("first_name", F.col("first_name"), F.col("customer_id")),
        "last_name": names.name("last_name", F.col("last_name"), F.col("customer_id")),
    }
    return {
        entity: df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns]) for entity, df in frames.items()
    }


def deidentified_copy(
    spark: SparkSession, source_dir: str, secret: str | None = None, target_dir: str | None = None
) -> DataFrame:
    """Write the five extracts without customers' identities; return the customer dimension built on the copy.

    The copy and the rate table go to ``target_dir`` (a new folder under the shared one by default), which can then
    stand in for ``source_dir``. Without a ``secret`` a random one is used and forgotten, so that later
    copies can't be linked with this one. The extracts and the stored marts stay as they are.
    """
    target = (target_dir or new_run_dir(spark, "deidentified")).rstrip("/")
    if target == source_dir.rstrip("/"):
        raise ValueError("the copy needs a folder of its own")
    copies = deidentified(read_extracts(spark, source_dir), Pseudonyms(spark, secret or secrets.token_hex(32)))
    tables = {EXTRACT_NAMES[entity]: df for entity, df in copies.items()}
    export_entities(tables | {RATES_NAME: read_rates(spark, source_dir)}, target)
    return dim_customers(spark, target, store=False)
