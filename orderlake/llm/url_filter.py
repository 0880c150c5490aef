"""Decide from its URL alone whether a page may enter the corpus.

Explicit host and path rules come first. All other URLs are judged by a logistic
regression on hashed character n-grams of host and path, trained from a small
labelled table. Everything runs as DataFrame expressions and Spark ML stages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import new_run_dir

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for anything without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits.

    A rule such as ``("example.com/de/", "block")`` fits its host and all
    subdomains if the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of ``text``, with its ends marked, apart from those of other parts by ``mark``."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(marked, i, F.lit(n))))

    return F.concat(*map(of_size, GRAM_SIZES))


def _with_features(parts: DataFrame) -> DataFrame:
    grams = F.concat(_grams(F.col("host"), "h"), _grams(F.lower("path"), "p"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(parts.withColumn("grams", grams)).drop("grams")


def train_url_model(labelled: DataFrame, regularisation: float = 0.01) -> LogisticRegressionModel:
    """Fit on ``url, blocked`` rows (1: block, 0: allow); rows with a null in either are left out.

    The model comes back from the shared folder. A freshly fitted one keeps its training
    summary and with it the session, which can't be sent to executors.
    """
    host, path = url_parts(F.col("url"))
    rows = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL").select(
        host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label")
    )
    path = new_run_dir(labelled.sparkSession, "url-model")
    LogisticRegression(regParam=regularisation, maxIter=100).fit(_with_features(rows)).save(path)
    return LogisticRegressionModel.load(path)


def judge_urls(
    pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[tuple[str, str]] = (), threshold: float = 0.5
) -> DataFrame:
    """Verdict on the ``url`` of every page.

    Returns one row per input row: ``page_id, host, path, rule`` (null if none
    fits), ``verdict`` (``allow`` or ``block``) and ``block_score`` (the model's
    probability of a block, also where a rule decides). A url that is null or
    has no ``://`` has an empty host and path and is judged by the model.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col("page_id"), host.alias("host"), path.alias("path"))
    scored = model.transform(_with_features(parts))
    rule, decision = matching_rule(F.col("host"), F.col("path"), rules)
    score = vector_to_array("probability")[1]
    by_model = F.when(score >= threshold, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(decision, by_model).alias("verdict"),
        score.alias("block_score"),
    )
