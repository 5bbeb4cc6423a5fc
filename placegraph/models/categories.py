"""Naive Bayes classification of shows, using every word of the title and description.

The model is a table of word counts per category, applied with a join, so the vocabulary size is
unbounded. Smoothing shrinks each word's category distribution towards the distribution over all
words, so rare words are down-weighted rather than dropped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    concat_ws,
    count_if,
    element_at,
    exp,
    explode_outer,
    floor,
    lit,
    log1p,
    size,
    when,
    zeroifnull,
)

from placegraph.domain import CATEGORY_WEIGHTS
from placegraph.functions import text
from placegraph.workspace import releases_stages, stage, stage_with_metrics

HOLD_OUT_EVERY = 5

# Candidate smoothing strengths, as pseudocounts added to each word.
SMOOTHINGS = (0.3, 1.0, 3.0, 10.0, 30.0)

_CATEGORIES = list(CATEGORY_WEIGHTS)
# Log-likelihoods are summed as integer multiples of this, so the sum is independent of row order.
_SCORE_PRECISION = 1e-9


@releases_stages
def predict_categories(
    shows: DataFrame, smoothings: Sequence[float] = SMOOTHINGS
) -> DataFrame:
    """Train naive Bayes on labelled shows and predict categories for held-out and unlabelled ones.

    `shows` must have `id`, `category`, `title`, `description` and `record_no`. Every fifth labelled
    record is held out for evaluation; the output `role` is held_out or unlabelled. The smoothing
    strength is selected by leave-one-out accuracy on the training set.
    """
    role = (
        when(~col("category").isin(_CATEGORIES).eqNullSafe(True), "unlabelled")
        .when(col("record_no") % HOLD_OUT_EVERY == 0, "held_out")
        .otherwise("training")
    )
    words = text.words(concat_ws(" ", "title", "description"))
    examples, totals = stage_with_metrics(
        shows.select("id", role.alias("role"), "category", words.alias("words")),
        shows=_sum_by_category(lit(1)),
        words=_sum_by_category(size("words")),
    )
    keys = ["id", "role", "category"]
    occurrences = examples.select(*keys, explode_outer("words").alias("word"))
    occurrences = stage(occurrences.groupBy(*keys, "word").count())
    model = stage(
        occurrences.groupBy("word").agg(_sum_by_category(col("count")).alias("counts"))
    )
    priors = _smoothed_proportions(totals["shows"])
    word_priors = _smoothed_proportions(totals["words"])
    scores = array(
        *(_log_scores(priors, word_priors, smoothing) for smoothing in smoothings)
    )
    scored = stage(
        occurrences.join(model, "word", "left").groupBy(*keys).agg(scores.alias("all"))
    )

    is_training = col("role") == "training"
    candidates = range(len(smoothings))
    num_correct = (
        count_if(_argmax_category(col("all")[i]) == col("category")) for i in candidates
    )
    num_correct = scored.filter(is_training).agg(*num_correct).first()
    logits = col("all")[max(candidates, key=num_correct.__getitem__)]
    sum_exp = aggregate(
        logits, lit(0.0), lambda acc, x: acc + exp(x - array_max(logits))
    )
    return scored.filter(~is_training).select(
        *keys,
        _argmax_category(logits).alias("predicted"),
        (1 / sum_exp).alias("confidence")
    )


def _is_training_row(category: str) -> Column:
    return (col("role") == "training") & (col("category") == category)


def _sum_by_category(value: Column) -> Column:
    """Sum `value` over the training rows, returning an array with one total per category."""
    return array(
        *(zeroifnull(F.sum(when(_is_training_row(c), value))) for c in _CATEGORIES)
    )


def _smoothed_proportions(counts: Sequence[int]) -> list[float]:
    """Convert counts to proportions, adding one pseudocount split by `CATEGORY_WEIGHTS`."""
    total = sum(counts) + 1
    weights = CATEGORY_WEIGHTS.values()
    return [(n + weight / sum(weights)) / total for n, weight in zip(counts, weights)]


def _log_scores(
    priors: Sequence[float], word_priors: Sequence[float], smoothing: float
) -> Column:
    """Return a show's unnormalised log probability per category, excluding its own word counts."""
    scores = []
    for i, category in enumerate(_CATEGORIES):
        own_count = when(_is_training_row(category), col("count")).otherwise(0)
        log_likelihood = log1p(
            (col("counts")[i] - own_count) / (smoothing * word_priors[i])
        )
        total = zeroifnull(
            F.sum(floor(log_likelihood / _SCORE_PRECISION) * col("count"))
        )
        scores.append(total * _SCORE_PRECISION + math.log(priors[i]))
    return array(*scores)


def _argmax_category(scores: Column) -> Column:
    position = array_position(scores, array_max(scores)).cast("int")
    return element_at(lit(_CATEGORIES), position)
