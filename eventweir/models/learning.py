"""Shared model utilities: time-based holdout split, logistic regression and evaluation metrics."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns
from eventweir.sources.scratch import checkpoint_to_scratch

log = logging.getLogger(__name__)

# Predicted probabilities are clipped to [MIN_PROBABILITY, 1 - MIN_PROBABILITY].
MIN_PROBABILITY = 1e-6
# Safety limit only: the optimizer normally converges within 20 iterations.
MAX_PASSES = 1000


class Evaluated(NamedTuple):
    """A model's predictions and evaluation metrics for the holdout period."""

    predictions: DataFrame
    metrics: Mapping[str, float | None]


def log_evaluation(
    model_name: str, predictions: DataFrame, metrics_df: DataFrame
) -> Evaluated:
    """Log the metrics in the single-row `metrics_df` and return them with the predictions."""
    metrics = metrics_df.first().asDict()
    log.info("%s: %s", model_name, metrics)
    return Evaluated(predictions, metrics)


def holdout_start(events: DataFrame, days: int) -> Column:
    """Return the first of the table's last `days` dates, as a constant for partition pruning."""
    last_date = events.agg(F.max("event_date")).first()[0]
    return F.date_sub(F.lit(last_date).cast("date"), days - 1)


def fit_logistic(examples: DataFrame, features: list[Column], label: str) -> Column:
    """Fit a logistic regression on the boolean `label` and return its probability expression.

    Identical examples are aggregated into one weighted row. The features are low-cardinality
    counts, so the optimizer iterates over a few thousand rows regardless of the input size.
    """
    vector = F.array(*(feature.cast("double") for feature in features))
    weighted_examples = checkpoint_to_scratch(
        examples.groupBy(
            *alias_columns(x=vector, label=F.col(label).cast("double"))
        ).count()
    )
    class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2))

    # Regularization acts as a fixed prior: strong on small samples, weaker as the data grows.
    estimator = LogisticRegression(
        weightCol="count",
        regParam=10 / sum(class_counts.values()),
        maxIter=MAX_PASSES,
        tol=1e-4,
    )
    model = estimator.fit(
        weighted_examples.withColumn("features", array_to_vector("x"))
    )
    if model.summary.totalIterations >= MAX_PASSES:
        log.warning("the model of %s did not converge in %d passes", label, MAX_PASSES)
    terms = (
        x.cast("double") * float(weight)
        for x, weight in zip(features, model.coefficients)
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )


def compute_binary_metrics(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row with the `roc_auc` and `log_loss` of `probability`, null where undefined.

    Both are exact. The features have low cardinality, so few distinct probabilities need ranking.
    """
    is_positive = F.col(label)
    probability = F.col("probability")
    score_stats = predictions.groupBy(probability).agg(
        *alias_columns(
            hits=F.count_if(is_positive),
            misses=F.count_if(~is_positive).cast("double"),
            loss=-F.sum(
                F.log(F.when(is_positive, probability).otherwise(1 - probability))
            ),
        )
    )
    negatives_below = (
        F.sum("misses").over(Window.orderBy(probability)) - F.col("misses") / 2
    )
    return score_stats.withColumn("outranked", negatives_below).selectExpr(
        "try_divide(sum(hits * outranked), sum(hits) * sum(misses)) as roc_auc",
        "try_divide(sum(loss), sum(hits + misses)) as log_loss",
    )
