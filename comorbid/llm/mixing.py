"""Mixing documents to target weights when their domains are known only for some.

A classifier learns domains from labelled documents and gives every document a probability for
each.  A document then belongs to all domains in part, and its rate, the number of times it
appears in the mixture, has to serve them together.  The rates solve a least-squares problem:
expected tokens of each domain, summed over documents as rate x tokens x probability, should
equal the targets, and no rate may fall below a floor.

Projected gradient descent solves it.  Gradients of all rates follow from the few domain totals,
so a step is one aggregate over a thin table, and a rate is a fold over the steps taken.  Steps
are scaled by the domains' Gram matrix over the rates above the floor, which leaves a handful.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comorbid.llm.common import free_name, packed, stored, unpacked, words_of

#: Labelled documents that the classifier is fitted on, about; more are sampled down to this.
MAX_LABELLED = 20_000
#: Terms the classifier knows: the most frequent ones of the labelled documents.
VOCABULARY = 4_000
STEPS = 25
#: Largest difference from the targets, as a share of all tokens, that ends the steps.
TOLERANCE = 1e-5


def _terms(text: Column) -> Column:
    """Lower-case words and runs of marks, each at most once."""
    runs = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[^\s\p{L}\p{N}]+"), F.lit(0))
    return F.array_distinct(runs)


@dataclass
class DomainModel:
    """Gives documents a probability for each of ``domains``; without labels, the same for all."""

    domains: list[str]
    model: PipelineModel | None

    def posteriors(self, documents: DataFrame, name: str = "posteriors") -> DataFrame:
        """``documents`` with an array of probabilities, in the order of ``domains``."""
        if self.model is None:
            return documents.withColumn(name, F.array(*[F.lit(1 / len(self.domains))] * len(self.domains)))
        scored = self.model.transform(documents.withColumn("_terms", _terms(F.col("text"))))
        kept = [F.col(f"`{c}`") for c in documents.columns if c != name]
        return scored.select(*kept, vector_to_array("_posteriors").alias(name))


def sample_labels(labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """About ``max_labelled`` rows at most, few enough to send to every task."""
    n = labels.count()
    return F.broadcast(labels.sample(max_labelled / n, seed=1) if n > max_labelled else labels)


def fit_domains(labelled: DataFrame, domains: list[str], max_labelled: int = MAX_LABELLED) -> DomainModel:
    """Fit the classifier on ``labelled`` (``text``, ``domain``); rows of other domains are left out."""
    position = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    rows = labelled.select("text", position.cast("double").alias("_label")).where("_label >= 0")
    n = rows.count()
    if not n:
        return DomainModel(domains, None)
    if n > max_labelled:
        rows = rows.sample(max_labelled / n, seed=1)
    rows = stored(rows.select("_label", _terms(F.col("text")).alias("_terms")), "labelled")
    stages = [
        CountVectorizer(inputCol="_terms", outputCol="_features", vocabSize=VOCABULARY, minDF=2.0 if n > 100 else 1.0),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_posteriors", predictionCol="_domain",
                           rawPredictionCol="_raw", family="multinomial", regParam=0.01, maxIter=40),
    ]
    if rows.select("_label").distinct().count() == 1:
        return DomainModel(domains, None)  # nothing to tell apart
    return DomainModel(domains, Pipeline(stages=stages).fit(rows))


def rate(posteriors: Column, steps: list[list[float]], floor: float) -> Column:
    """A document's rate after ``steps``, from a rate of one."""
    def step(r: Column, s: Column) -> Column:
        along = F.aggregate(F.zip_with(posteriors, s, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)
        return F.greatest(F.lit(floor), r + along)

    taken = F.array(*[F.array(*map(F.lit, s)) for s in steps]) if steps else F.lit([]).cast("array<array<double>>")
    return F.aggregate(taken, F.lit(max(1.0, floor)), step)


def fit_rates(weighted: DataFrame, weights: list[float], floor: float = 0.0, budget: float | None = None) -> list[list[float]]:
    """Steps that bring the domains' expected tokens to ``weights`` x ``budget``.

    ``weighted`` has ``n_tokens`` and ``posteriors``.  Without a budget, the mixture is as large
    as it must be for the scarcest target to need no document dropped: domains are repeated,
    not thinned.  If the targets cannot be met above the floor, the steps come as near as they can.
    """
    k = len(weights)
    weights = np.array(weights, float) / sum(weights)
    p, n, r = F.col("posteriors"), F.col("n_tokens"), F.col("r")
    kept: list[list[float]] = []
    tried, target, best, scale = kept, None, np.inf, 1.0
    for _ in range(STEPS):
        free = F.when((r > floor) | F.lit(not tried), n).otherwise(0)
        rated = weighted.select("n_tokens", "posteriors", rate(p, tried, floor).alias("r"))
        row = rated.agg(*[F.sum(r * n * p[i]) for i in range(k)],
                        *[F.sum(free * p[i] * p[j]) for i in range(k) for j in range(k)]).first()
        totals = np.array([x or 0.0 for x in row[:k]])
        if target is None:
            if not totals.sum():
                return []
            wanted = (totals > 1e-9 * totals.sum()) & (weights > 0)
            target = weights * (budget or max(totals[wanted] / weights[wanted]))
        error = np.linalg.norm(target - totals) / target.sum()
        if error < best - TOLERANCE / 10:
            kept, best, scale = tried, error, 1.0
            gram = np.array([x or 0.0 for x in row[k:]]).reshape(k, k)
            step = np.linalg.solve(gram + 1e-6 * (np.trace(gram) or 1.0) * np.eye(k), target - totals)
        else:
            scale /= 4  # the floor made the step too long
        if best < TOLERANCE or scale < 1e-3:
            break
        tried = [*kept, (scale * step).tolist()]
    return kept


def _n_tokens(tokens: str | None) -> Column:
    """The column ``tokens``, null as zero, or else the number of words."""
    return (F.coalesce(F.col(f"`{tokens}`"), F.lit(0)) if tokens else F.size(words_of(F.col("text")))).cast("long")


def document_rates(documents: DataFrame, model: DomainModel, weights: list[float], floor: float = 0.0,
                   budget: float | None = None, tokens: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, posteriors, rate)`` for each row of ``documents``.

    ``tokens`` names a column with token counts; without one, tokens are words.

    A null or empty text has no tokens and counts for no target; it still gets a rate.  Repeated
    rows get equal rates; an empty table gives no rows.
    """
    words = documents.select("doc_id", "text", _n_tokens(tokens).alias("n_tokens"))
    thin = stored(model.posteriors(words).drop("text"), "posteriors")
    return thin.withColumn("rate", rate(F.col("posteriors"), fit_rates(thin, weights, floor, budget), floor))


def mix(documents: DataFrame, model: DomainModel, weights: list[float], floor: float = 0.0, budget: float | None = None,
        seed: int = 0, tokens: str | None = None) -> DataFrame:
    """``documents`` with each row repeated by its rate; a fraction is settled by a fixed draw.

    With a floor of one, no document is dropped.  ``tokens`` is as in ``document_rates``.  Other columns
    stay as they are, whatever their names; an empty table gives no rows.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in documents.columns]), F.lit(1 << 20)) / (1 << 20)
    carried = free_name(documents, "draw"), free_name(documents, "n_tokens")
    rows = packed(documents.withColumns(dict(zip(carried, (draw, _n_tokens(tokens))))))
    rows = rows.withColumns({"draw": F.col("carried")[carried[0]], "n_tokens": F.col("carried")[carried[1]]})
    scored = stored(model.posteriors(rows), "posteriors")
    steps = fit_rates(scored.select("n_tokens", "posteriors"), weights, floor, budget)
    copies = F.array_repeat(F.lit(0), F.floor(rate(F.col("posteriors"), steps, floor) + F.col("draw")).cast("int"))
    return unpacked(scored.withColumn("copy", F.explode(copies)), documents)
