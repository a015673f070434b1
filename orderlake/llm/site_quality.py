"""Document quality from its own writing and from the company it keeps.

A small logistic classifier turns the measures of a text into evidence. Grouped
sums of that evidence give each site, and each section of a site, a posterior
quality that is shrunk towards the level above it: the fewer documents a section
has, the more it looks like its site, and a sparse site looks like the corpus.
A document's final odds are its own evidence, moved by how its section compares
with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.measures import measure_texts
from orderlake.session import materialize

#: Labelled documents that the classifier is fitted on, about; chosen by hash over the whole table.
TRAINING_DOCUMENTS = 20_000

#: Measure for each word of the text.
_RATES = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations", "n_stuttered")


@dataclass(frozen=True)
class Evidence:
    """Log odds of good quality as a linear function of the measures' rates."""

    bias: float
    weights: tuple[float, ...]

    def log_odds(self) -> Column:
        total = F.lit(self.bias)
        for weight, rate in zip(self.weights, _rates(), strict=True):
            total = total + F.lit(weight) * rate
        return F.least(F.greatest(total, F.lit(-12.0)), F.lit(12.0))


def _rates() -> list[Column]:
    return [F.least(F.col(c) / F.greatest("n_words", F.lit(1)), F.lit(20.0)) for c in _RATES]


def fit_evidence(measured: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> Evidence:
    """Fit the classifier on about ``sample`` labelled documents (quality 0 or 1).

    The sample has a few numbers a document and is fitted on the driver. Null
    labels are left out. Without both classes the evidence is 0 for every text.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = np.array(
        measured.join(chosen, "doc_id").select(F.col("quality").cast("double"), *_rates()).collect(), float
    ).reshape(-1, len(_RATES) + 1)
    good = rows[:, 0]
    if len(rows) == 0 or good.min() == good.max():
        return Evidence(0.0, (0.0,) * len(_RATES))
    mean, spread = rows[:, 1:].mean(0), rows[:, 1:].std(0) + 1e-9
    x = np.column_stack([np.ones(len(rows)), (rows[:, 1:] - mean) / spread])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[0, 0] = 1e-6
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (good - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    weights = w[1:] / spread
    return Evidence(float(w[0] - weights @ mean), tuple(map(float, weights)))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame) -> float:
    """How many documents the prior of a level counts as: the method of moments
    on the spread of the groups' means beyond what chance gives."""
    mean = F.col("good") / F.col("n")
    row = groups.where("n > 1").agg(
        (F.sum("good") / F.sum("n")).alias("m"), F.avg(1 / F.col("n")).alias("chance"), F.var_pop(mean).alias("v")
    ).first()
    if row["m"] is None or row["v"] is None:
        return 10.0
    within = row["m"] * (1 - row["m"])
    between = row["v"] - within * row["chance"]
    return 1000.0 if between <= within / 1000 else min(1000.0, max(1.0, within / between))


def score_quality(
    documents: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", least: float = 0.5
) -> DataFrame:
    """One row per document: doc_id, evidence, site_quality, section_quality,
    quality (0 to 1) and kept (quality of at least ``least``).

    The document itself is left out of its site's and section's posterior. A
    null site or section is a group of its own; an empty or null text has no
    words and gets the classifier's verdict on that. Repeated rows are scored
    alike; an empty table gives an empty one.
    """
    measured = materialize(measure_texts(documents.select("doc_id", "text", F.col(site).alias("site"), F.col(section).alias("section")), "site", "section"))
    odds = fit_evidence(measured, labels).log_odds()
    scored = measured.select(
        "doc_id",
        *[F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(c) for c in ("site", "section")],
        odds.alias("evidence"),
        (1 / (1 + F.exp(-odds))).alias("p"),
    )
    sections = materialize(scored.groupBy("site", "section").agg(F.sum("p").alias("good"), F.count("*").alias("n")))
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    whole = sites.agg(F.sum("good"), F.sum("n")).first()
    prior = min(max((whole[0] or 0.5) / (whole[1] or 1), 1e-3), 1 - 1e-3)
    of_site, of_section = _strength(sites), _strength(sections)

    groups = sections.join(
        sites.select("site", F.col("good").alias("site_good"), F.col("n").alias("site_n")), "site"
    )
    p = F.col("p")
    site_quality = (F.col("site_good") - p + of_site * prior) / (F.col("site_n") - 1 + of_site)
    section_quality = (F.col("good") - p + of_section * F.col("site_quality")) / (F.col("n") - 1 + of_section)
    safe = F.least(F.greatest("section_quality", F.lit(1e-3)), F.lit(1 - 1e-3))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _logit(safe) - float(np.log(prior / (1 - prior))))))
    return (
        scored.join(groups, ["site", "section"])
        .withColumn("site_quality", site_quality)
        .withColumn("section_quality", section_quality)
        .withColumn("quality", quality)
        .select("doc_id", "evidence", "site_quality", "section_quality", "quality", (F.col("quality") >= least).alias("kept"))
    )
