"""URL filter: explicit host and path rules first, then a logistic regression on hashed character n-grams.

The regression is trained on a small table of labelled URLs.  All pages are
judged with built-in column functions only.
"""

from __future__ import annotations

import csv
import json
from importlib import resources

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Number of hash slots for n-grams, and the n-gram lengths.
SLOTS = 4096
LENGTHS = (3, 4, 5)
#: URLs whose probability of being blocked reaches this are blocked.
THRESHOLD = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host separator."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _slots_of(text: Column, part: str, n: int) -> Column:
    starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1)))
    slots = F.transform(starts, lambda i: F.pmod(
        F.xxhash64(F.lit(part), F.substring(text, i, F.lit(n))), F.lit(SLOTS)).cast("int"))
    return F.coalesce(slots, F.array().cast("array<int>"))


def gram_slots(host: Column, path: Column) -> Column:
    """Distinct hash slots of the character n-grams of host and path, ends marked and all digits alike."""
    host, path = (F.regexp_replace(text, "[0-9]+", "0") for text in (host, path))
    parts = {"host": F.concat(F.lit("^"), host, F.lit("$")), "path": F.concat(F.lit("^"), path, F.lit("$"))}
    return F.array_distinct(F.concat(*[_slots_of(text, part, n) for part, text in parts.items() for n in LENGTHS]))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The URLs (invented ones, on reserved domains) that come with the library: ``url``, ``blocked`` (0 or 1)."""
    text = resources.files("farebox.llm").joinpath("labelled_urls.csv").read_text(encoding="utf-8")
    rows = [{"url": r["url"], "blocked": int(r["blocked"])} for r in csv.DictReader(text.splitlines())]
    kind = "array<struct<url: string, blocked: int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind)))


def train(labelled: DataFrame, regularisation: float = 0.0005) -> list[float]:
    """Weights of the hash slots, then the intercept.  ``labelled`` is a small table of ``url``, ``blocked``."""
    slots = gram_slots(host_of(F.col("url")), path_of(F.col("url")))
    size = F.sqrt(F.size("slots"))
    table = labelled.where("blocked is not null").select("blocked", slots.alias("slots")).select(
        F.col("blocked").cast("double").alias("label"),
        array_to_vector(F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.when(
            F.array_contains("slots", i), 1 / size).otherwise(0.0))).alias("features"))
    model = LogisticRegression(regParam=regularisation, standardization=False, maxIter=100).fit(table.coalesce(1))
    return [*map(float, model.coefficients), float(model.intercept)]


def blocked_probability(host: Column, path: Column, weights: list[float]) -> Column:
    slots = gram_slots(host, path)
    table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
    total = F.aggregate(slots, F.lit(0.0), lambda acc, slot: acc + F.get(table, slot))
    return 1 / (1 + F.exp(-(total / F.sqrt(F.greatest(F.size(slots), F.lit(1))) + F.lit(weights[-1]))))


def rule_for(host: Column, path: Column, patterns: list[str]) -> Column:
    """The longest pattern like ``example.com/en/`` that covers the URL, else NULL.

    A pattern covers its host and every subdomain, where the path starts with
    the pattern's path.  Of equally long patterns the first in text order wins.
    """
    cases = []
    for pattern in sorted(patterns, key=lambda p: (-len(p), p)):
        name, slash, rest = pattern.partition("/")
        covers = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        cases.append(F.when(covers, F.lit(pattern)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def judge(pages: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allows or blocks every row's ``url``.

    ``rules`` maps patterns to ``allow`` or ``block``.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (the deciding pattern or NULL), ``verdict`` and
    ``score``, the regression's probability that the URL should be blocked.  A
    NULL URL or one without ``://`` has an empty host and path, which no rule
    covers and which the regression judges like any other; repeated rows are
    judged alike, other columns are ignored, an empty table gives no rows.
    """
    weights = train(labelled)
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    scored = parts.select("*", rule_for(host, path, list(rules)).alias("rule"),
                          blocked_probability(host, path, weights).alias("score"))
    by_rule = [F.when(F.col("rule") == pattern, F.lit(verdict)) for pattern, verdict in rules.items()]
    by_score = F.when(F.col("score") >= THRESHOLD, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce(*by_rule, by_score).alias("verdict"), "score")
