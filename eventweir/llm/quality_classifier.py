"""Score documents with a regularised quadratic discriminant over their text statistics.

Good and bad documents are each modelled as one Gaussian, with covariance shrinkage as in Friedman,
"Regularized Discriminant Analysis" (1989). Fitting takes a single aggregation over all labelled
documents, and scoring uses only built-in arithmetic expressions.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from eventweir.functions.frames import (
    bind_once,
    alias_columns,
    project_once,
    named_struct,
)
from eventweir.llm.expressions import text_or_empty
from eventweir.llm.quality_rules import clean_labels
from eventweir.llm.text_statistics import MEASURES, measure, text_statistics

# Minimum shrinkage of each class covariance towards the variances of the full training set.
SHRINKAGE = 0.01

# Variance floor for constant features.
MIN_VARIANCE = 1e-4

GOOD_SCORE = 0.3


def _transform_feature(stats: Column, name: str) -> Column:
    """Apply sqrt to shares and log1p to sizes to bring features closer to a normal distribution."""
    value = measure(stats, name)
    return F.sqrt(value) if name.endswith("_share") else F.log1p(value)


def quality_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and features, computed solely from its full text.

    All features of a null or empty text are 0. Null and duplicate ids are passed through.
    """
    features = bind_once(
        text_statistics(text_or_empty()),
        lambda stats: named_struct(
            **{name: _transform_feature(stats, name) for name in MEASURES}
        ),
    )
    return docs.select("doc_id", project_once(features))


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian that stores its covariance's inverse Cholesky factor for scoring."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self) -> Column:
        """Return the log density, up to an additive constant shared by all classes."""
        centred = [
            F.col(name) - mean for name, mean in zip(MEASURES, self.mean.tolist())
        ]
        whitened = (
            sum(value * weight for value, weight in zip(centred, row[: i + 1]))
            for i, row in enumerate(self.whitening.tolist())
        )
        squared_mahalanobis = sum(F.pow(value, 2) for value in whitened)
        return float(np.log(np.diag(self.whitening)).sum()) - squared_mahalanobis / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """QDA model: the prior odds of a good document, plus class densities if both have examples."""

    prior_odds: float
    bad: Gaussian | None = None
    good: Gaussian | None = None

    def log_odds(self) -> Column:
        log_prior = F.log(F.lit(self.prior_odds))
        return (
            log_prior + self.good.log_density() - self.bad.log_density()
            if self.good
            else log_prior
        )


def _compute_class_moments(features: DataFrame, labels: DataFrame) -> dict[int, Row]:
    feature_pairs = combinations_with_replacement(MEASURES, 2)
    moments = alias_columns(
        size=F.count("*"),
        sums=F.array(*map(F.sum, MEASURES)),
        products=F.array(
            *(F.sum(F.col(left) * F.col(right)) for left, right in feature_pairs)
        ),
    )
    labelled = features.select("doc_id", *MEASURES).join(clean_labels(labels), "doc_id")
    return {row.label: row for row in labelled.groupBy("label").agg(*moments).collect()}


def _mean_and_covariance(*class_moments: Row) -> tuple[np.ndarray, np.ndarray]:
    n_samples = sum(row.size for row in class_moments)
    mean = np.sum([row.sums for row in class_moments], axis=0) / n_samples
    upper = np.zeros((len(mean), len(mean)))
    upper[np.triu_indices(len(mean))] = (
        np.sum([row.products for row in class_moments], axis=0) / n_samples
    )
    return mean, upper + np.triu(upper, 1).T - np.outer(mean, mean)


def fit_discriminant(
    features: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE
) -> QuadraticDiscriminant:
    """Fit on all rows of `quality_features` that `labels` marks as good (1) or bad (0).

    Small classes get stronger shrinkage, so a single example is enough. If a class has no examples,
    the model scores every text as the smoothed fraction of good labels, or 0.5 without any labels.
    """
    class_moments = _compute_class_moments(features, labels)
    n_bad, n_good = (
        class_moments[label].size if label in class_moments else 0 for label in (0, 1)
    )
    prior_odds = (n_good + 1) / (n_bad + 1)
    if not (n_bad and n_good):
        return QuadraticDiscriminant(prior_odds)

    _, total_covariance = _mean_and_covariance(*class_moments.values())
    shrinkage_target = np.diag(np.maximum(np.diag(total_covariance), MIN_VARIANCE))

    def fit_gaussian(moments: Row) -> Gaussian:
        mean, covariance = _mean_and_covariance(moments)
        weight = max(shrinkage, len(mean) / (len(mean) + moments.size))
        return Gaussian.of(mean, (1 - weight) * covariance + weight * shrinkage_target)

    return QuadraticDiscriminant(
        prior_odds,
        bad=fit_gaussian(class_moments[0]),
        good=fit_gaussian(class_moments[1]),
    )


def score_quality(
    features: DataFrame, model: QuadraticDiscriminant, threshold: float = GOOD_SCORE
) -> DataFrame:
    """Return each row's `doc_id`, `score` (probability of being good) and `predicted` (1 or 0)."""
    scored = features.select(
        "doc_id", (1 / (1 + F.exp(-model.log_odds()))).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
