"""Document quality from text evidence and the record of the document's site.

A logistic model reads the surface of a text: how much of it is symbols,
capitals or digits, how often words and lines repeat.  That evidence is
combined with what is known of where the document comes from.  The mean
quality of a host is shrunk towards the global mean and the mean quality of
a section within the host towards its host (empirical Bayes), so that a host
with three documents hardly moves a verdict and one with millions does.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from retailstar.llm.scratch import saved

FEATURES = (
    "symbol runs per word",
    "bars per word",
    "capital words per word",
    "characters per word",
    "digits per character",
    "distinct words per word",
    "distinct lines per line",
    "log of words",
)
#: Labelled documents that the text model is fitted on, at most.
MAX_LABELLED = 20_000
_SYMBOL_RUN = re.compile(rb"[!-/:-@\[-`{-~]{2,}(?!\S)")


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES``; all zero for a text without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    n, raw = len(words), text.encode("utf-8", "surrogatepass")
    lines = [line for line in raw.split(b"\n") if line.strip()]
    capitals = sum(len(w) > 1 and w.isupper() for w in words)
    return [
        len(_SYMBOL_RUN.findall(raw)) / n,
        raw.count(b"|") / n,
        capitals / n,
        len(text) / n / 6,
        1 - len(raw.translate(None, b"0123456789")) / len(raw),
        len(set(words)) / n,
        len(set(lines)) / max(1, len(lines)),
        float(np.log1p(n)) / 5,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _text_features(texts: pd.Series) -> pd.Series:
    return texts.map(text_features)


# Declared so that the planner never computes it a second time for a row.
_features = _text_features.asNondeterministic()


def fit_text_model(features: np.ndarray, good: np.ndarray, ridge: float = 0.1) -> list[float]:
    """Intercept and weights of a ridge logistic regression by Newton steps.

    Without labelled rows every weight is zero: the text then says nothing.
    """
    x = np.c_[np.ones(len(features)), features] if len(features) else np.zeros((0, len(FEATURES) + 1))
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(w))
        w = w + np.linalg.solve(hessian, x.T @ (good - p) - ridge * w)
    return [float(v) for v in w]


def _text_probability(weights: Sequence[float], text: Column) -> Column:
    terms = F.zip_with(_features(text), F.array(*map(F.lit, weights[1:])), lambda a, b: a * b)
    score = F.aggregate(terms, F.lit(weights[0]), lambda a, b: a + b)
    bounded = F.greatest(F.lit(-12.0), F.least(F.lit(12.0), score))
    return 1 / (1 + F.exp(-bounded))


def _concentration(mean: float, spread: float, groups: int, rows: float) -> float:
    """How many documents a group needs for its own mean to weigh as much as
    its parent's, by the method of moments.

    ``spread`` is the document-weighted variance of the group means about
    the parents' means; what chance alone gives is taken off first.
    """
    chance = mean * (1 - mean)
    between = spread - chance * groups / max(rows, 1.0)
    return min(1000.0, max(1.0, chance / between - 1)) if between > 0 else 1000.0


def site_priors(scored: DataFrame, host: str, section: str, p: str) -> tuple[DataFrame, float]:
    """Per (host, section): the documents ``n``, their summed evidence
    ``good``, and the host's shrunken mean with its weight; and the global
    mean.  ``p`` is the column with a document's own evidence."""
    sites = saved(
        scored.groupBy(F.col(host).alias("host"), F.col(section).alias("section")).agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.sum(p).alias("good")
        ),
        "quality-sites",
    )
    hosts = sites.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    total = hosts.agg(
        F.count(F.lit(1)).alias("k"), F.sum("host_n").alias("n"), F.sum("host_good").alias("good")
    ).first()
    rows = total["n"] or 0.0
    mean = min(0.999, max(0.001, total["good"] / rows)) if rows else 0.5

    def spread(groups: DataFrame, n: str, good: str, parent: Column) -> float:
        off = F.col(n) * F.pow(F.col(good) / F.col(n) - parent, 2)
        return (groups.agg(F.sum(off)).first()[0] or 0.0) / max(rows, 1.0)

    k_host = _concentration(mean, spread(hosts, "host_n", "host_good", F.lit(mean)), total["k"], rows)
    both = sites.withColumnRenamed("host", "site_host").join(
        hosts, F.col("site_host").eqNullSafe(F.col("host"))
    ).drop("site_host")
    own = F.col("host_good") / F.col("host_n")
    k_section = _concentration(mean, spread(both, "n", "good", own), sites.count(), rows)
    shrunk = (k_host * mean + F.col("host_good")) / (k_host + F.col("host_n"))
    return (
        both.select("host", "section", "n", "good", shrunk.alias("host_mean"), F.lit(k_section).alias("weight")),
        mean,
    )


def with_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str = "source",
    section: str = "lang",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """``docs`` with ``text_quality``, ``site_quality``, ``quality`` (each a
    probability) and ``keep`` (``quality`` of at least one half).

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); the text
    model is fitted on at most ``max_labelled`` of them, chosen by a hash of
    the id.  ``site_quality`` is the mean of the section's other documents
    shrunk towards its host, and that towards all documents.

    A NULL or wordless text is judged by its site alone.  NULL hosts and
    sections form groups of their own.  Repeated rows are judged alike.  An
    empty table gives an empty result.  Columns of ``docs`` that bear a name
    of the new ones are replaced.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select(F.col("doc_id").alias("_q_id"), F.col("quality").cast("double").alias("_q_good"))
        .orderBy(F.xxhash64("_q_id"), "_q_id", "_q_good")
        .limit(max_labelled)
    )
    # Broadcast: at most ``max_labelled`` pairs of numbers.
    known = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_q_id"))
    # One row for each chosen id, so at most ``max_labelled`` come here.
    known = (
        known.select("_q_id", _features("text").alias("x"), F.col("_q_good").alias("y"))
        .groupBy("_q_id")
        .agg(F.any_value("x").alias("x"), F.max("y").alias("y"))
        .toPandas()
    )
    weights = fit_text_model(np.array(known["x"].tolist()), known["y"].to_numpy(float))

    wordless = ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    names = [c for c in docs.columns if c not in ("text_quality", "site_quality", "quality", "keep")]
    scored = docs.select(*names, _text_probability(weights, F.col("text")).alias("_q_text"), wordless.alias("_q_none"))
    priors, mean = site_priors(scored.where("NOT _q_none"), host, section, "_q_text")
    priors = priors.select(*[F.col(c).alias(f"_q_{c}") for c in priors.columns])
    joined = scored.join(
        priors,
        F.col(host).eqNullSafe(F.col("_q_host")) & F.col(section).eqNullSafe(F.col("_q_section")),
        "left",
    )
    # A document's own evidence counts once, so it is left out of its site's.
    own = F.when(F.col("_q_none"), 0.0).otherwise(1.0)
    others = F.greatest(F.lit(0.0), F.col("_q_good") - own * F.col("_q_text"))
    site = (F.col("_q_weight") * F.col("_q_host_mean") + others) / (F.col("_q_weight") + F.col("_q_n") - own)
    site = F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), F.coalesce(site, F.lit(mean))))
    text = F.when(F.col("_q_none"), F.lit(mean)).otherwise(F.col("_q_text"))
    odds = text / (1 - text) * (1 - mean) / mean * F.col("site_quality") / (1 - F.col("site_quality"))
    return (
        joined.withColumn("site_quality", site)
        .withColumn("text_quality", text)
        .withColumn("quality", odds / (1 + odds))
        .withColumn("keep", F.col("quality") >= 0.5)
        .select(*names, "text_quality", "site_quality", "quality", "keep")
    )
