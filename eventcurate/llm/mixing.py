"""Mixing a corpus to target domain weights with soft memberships.

A classifier learned from labelled documents gives each document a probability
for every domain.  Projected gradient steps on a least-squares problem then find
how often to use each document, so that the expected tokens of every domain
match the targets.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcurate.llm.shared import written

MAX_LABELLED = 1000  # documents of each domain that the classifier learns from
TERMS = 60  # words of each domain that it knows
BYTES_PER_TOKEN = 4
STEPS = 40
TOLERANCE = 1e-4  # largest deviation of a domain's share of all tokens


def _words(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), " ")


def _classifier(docs: DataFrame, labelled: DataFrame, id_col: str, text_col: str) -> tuple[list[str], dict[str, list[float]], list[float]]:
    """Domains, log-likelihoods of the telling words in each domain, and log shares of the domains."""
    usable = labelled.select(F.col(id_col).alias("id"), F.col("domain").cast("string").alias("domain")).dropna()
    shares = {r["domain"]: r["count"] for r in usable.groupBy("domain").count().collect()}
    domains = sorted(shares)
    if not domains:
        return [], {}, []
    of_domain = lambda values: F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("domain")]
    # The lowest hashes are taken; those that cannot be among them go before any domain is sorted.
    ceiling = {d: min((1 << 63) - 1, int(3 * MAX_LABELLED / n * (1 << 64)) - (1 << 63)) for d, n in shares.items()}
    usable = usable.where(F.xxhash64("id") <= of_domain(ceiling))
    nth = F.row_number().over(Window.partitionBy("domain").orderBy(F.xxhash64("id"), "id"))
    chosen = usable.withColumn("nth", nth).where(F.col("nth") <= MAX_LABELLED).drop("nth")
    # Up to a million ids are sent to all executors; more, from very many domains, are joined as a table.
    chosen = F.broadcast(chosen) if len(domains) * MAX_LABELLED <= 1_000_000 else chosen
    texts = docs.select(F.col(id_col).alias("id"), F.array_distinct(_words(text_col)).alias("words")).join(chosen, "id")
    counts = written(texts.select("domain", F.explode("words").alias("word")).groupBy("domain", "word").count(), "mixing_words")
    sizes = {d: min(n, MAX_LABELLED) for d, n in shares.items()}
    none = {d: 0.5 / (n + 1) for d, n in sizes.items()}  # rate of a word that no document of the domain has
    # How much more often a word occurs in its domain than in the others on average.
    rated = counts.withColumn("rate", (F.col("count") + 0.5) / (of_domain(sizes) + 1)).withColumn("more", F.col("rate") - 0.5 / (of_domain(sizes) + 1))
    rated = rated.withColumn("all", F.sum("more").over(Window.partitionBy("word")) + sum(none.values()))
    others = (F.col("all") - F.col("rate")) / max(1, len(domains) - 1)
    gain = rated.where((F.col("rate") > others) & F.lit(len(domains) > 1)).withColumn("gain", (F.col("rate") - others) * F.log(F.col("rate") / others))
    best = F.row_number().over(Window.partitionBy("domain").orderBy(F.desc("gain"), "word"))
    words = gain.withColumn("nth", best).where(F.col("nth") <= TERMS).select("word").distinct()
    telling: dict[str, list[float]] = {}
    number = {d: k for k, d in enumerate(domains)}
    for row in rated.join(words, "word", "left_semi").select("word", "domain", "rate").collect():
        telling.setdefault(row["word"], [math.log(none[d]) for d in domains])[number[row["domain"]]] = math.log(row["rate"])
    telling = dict(sorted(telling.items()))
    total = sum(shares.values())
    return domains, telling, [math.log(shares[d] / total) for d in domains]


def _log_posteriors(text_col: str, terms: dict[str, list[float]], priors: list[float]) -> Column:
    """Log-probabilities of the domains, up to a constant, from the telling words that a text holds."""
    found = F.array_intersect(_words(text_col), F.lit(list(terms)) if terms else F.array().cast("array<string>"))
    zero = F.array(*[F.lit(p) for p in priors])
    if terms:
        table = F.from_json(F.lit(json.dumps(terms)), "map<string,array<double>>")  # one constant, however many domains
        scores = F.aggregate(found, zero, lambda total, word: F.zip_with(total, table[word], lambda a, b: a + b))
    else:
        scores = zero
    return scores


def domain_posteriors(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, list[str]]:
    """``docs`` with ``posteriors``, one probability for each of the returned domains.

    ``labelled`` has an id and a ``domain``; of conflicting rows each counts.  A
    text without any telling word, an empty or null one included, gets the
    domains' shares among the labelled rows.
    """
    domains, terms, priors = _classifier(docs, labelled, id_col, text_col)
    if not domains:
        return docs.withColumn("posteriors", F.array().cast("array<double>")), []
    scored = docs.withColumn("posteriors", _log_posteriors(text_col, terms, priors))
    scored = scored.withColumn("posteriors", F.transform("posteriors", lambda s: F.exp(s - F.array_max("posteriors"))))
    total = F.aggregate("posteriors", F.lit(0.0), lambda a, b: a + b)
    return scored.withColumn("posteriors", F.transform("posteriors", lambda s: F.round(s / total, 3))), domains


def _rate(steps: list[list[float]], least: float, most: float) -> Column:
    """A document's rate after all gradient steps, each projected back into [least, most]."""
    start = F.lit(float(min(max(1.0, least), most)))
    if not steps:
        return start
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    along = lambda step: F.aggregate(F.zip_with("posteriors", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(moves, start, lambda rate, step: F.greatest(F.lit(least), F.least(F.lit(most), rate - along(step))))


def mix_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    least: float = 0.0,
    most: float = 8.0,
    tokens_col: str | None = None,
) -> DataFrame:
    """Each document as ``row``, with ``tokens``, ``posteriors`` (by domain), ``rate`` and ``copies``.

    ``targets`` gives each domain's share of all tokens; domains without one
    keep their share.  ``tokens_col`` names a column with each document's number
    of tokens; without one, a token counts as four bytes in every language, which
    misses the targets as far as languages differ.  Rates lie between ``least`` and ``most`` and the total
    stays as it is, unless ``least`` is 1: then no document is dropped and the
    total grows as far as the targets need.  ``copies`` is the whole number of
    uses, rounded up or down by a hash of the row so that it is right on
    average.  Domains that cannot be told apart or do not occur are met as
    closely as least squares allow.  Without labelled rows every rate is 1.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        (F.col(tokens_col).cast("long") if tokens_col else F.ceil(F.octet_length(text_col) / BYTES_PER_TOKEN)).alias("tokens"),
    )
    scored, domains = domain_posteriors(rows, labelled.select(F.col(id_col).alias("id"), "domain"), "id", "text")
    tokens = F.coalesce("tokens", F.lit(0)).cast("long")
    scored = written(scored.select("row", tokens.alias("tokens"), "posteriors"), "mixing_posteriors")
    # Documents with equal posteriors move alike, so the steps run on their summed tokens.
    profiles = written(scored.groupBy("posteriors").agg(F.sum("tokens").alias("tokens")), "mixing_profiles")
    steps: list[list[float]] = []
    if domains and (total := profiles.agg(F.sum("tokens")).first()[0]):
        each = profiles.select("posteriors", (F.col("tokens") / F.lit(float(total))).alias("weight"))

        def shares(weight: Column) -> np.ndarray:
            """Each domain's expected share of all tokens when documents count with ``weight``."""
            parts = each.select((F.col("weight") * weight).alias("weight"), F.posexplode("posteriors").alias("k", "p")).where("p > 0")
            out = np.zeros(len(domains))
            for row in parts.groupBy("k").agg(F.sum(F.col("p") * F.col("weight")).alias("share")).collect():
                out[row["k"]] = row["share"]
            return out

        now, curvature = shares(F.lit(1.0)), np.zeros((len(domains), len(domains)))
        pairs = each.select("posteriors", "weight", F.posexplode("posteriors").alias("j", "p")).where("p > 0")
        pairs = pairs.select("j", (F.col("p") * F.col("weight")).alias("weight"), F.posexplode("posteriors").alias("k", "q")).where("q > 0")
        for row in pairs.groupBy("j", "k").agg(F.sum(F.col("weight") * F.col("q")).alias("sum")).collect():
            curvature[row["j"], row["k"]] = row["sum"]
        wanted = np.array([targets.get(d, n) for d, n in zip(domains, now)])
        wanted = wanted * now.sum() / wanted.sum()
        if least >= 1:
            wanted = wanted * max(1.0, float((now[wanted > 0.001] / wanted[wanted > 0.001]).max()))
        scale = np.linalg.pinv(curvature, rcond=1e-6)
        for _ in range(STEPS):
            gap = shares(_rate(steps, least, most)) - wanted
            if np.abs(gap).max() <= TOLERANCE:
                break
            steps.append((scale @ gap).tolist())
    uniform = F.pmod(F.xxhash64("row"), F.lit(1_000_003)) / 1_000_003
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("posteriors")) if domains else F.create_map().cast("map<string,double>")
    return scored.withColumn("rate", _rate(steps, float(least), float(most))).select(
        "row", "tokens", named.alias("posteriors"), "rate", F.floor(F.col("rate") + uniform).cast("int").alias("copies")
    )
