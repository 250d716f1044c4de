"""Calibrate anomaly scores to fault probabilities with maximum-likelihood logistic regression."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultsmith.functions.values import is_finite
from faultsmith.operators.labelling import is_faulty, is_healthy
from faultsmith.session import checkpoint_dataframe, create_small_dataframe

CALIBRATION_SCHEMA = "healthy_count long, faulty_count long, intercept double, slope double, log_loss double"
TOLERANCE = 1e-7
MAX_PASSES = 200


def calibrate(labelled_df: DataFrame, score_col: str = "anomaly_score") -> DataFrame:
    """Fit ``1 / (1 + exp(-(intercept + slope * score)))`` to the healthy and faulty rows; returns one row.

    If the scores of the two classes do not overlap (perfect separation), the likelihood has no finite
    optimum and the parameters are null.
    """
    valid_df = labelled_df.where((is_healthy() | is_faulty()) & is_finite(score_col))
    counts = checkpoint_dataframe(
        valid_df.groupBy(F.col(score_col).alias("score")).agg(
            F.count_if(is_healthy()).alias("healthy"),
            F.count_if(is_faulty()).alias("faulty"),
        )
    )
    healthy_score, faulty_score = (
        F.when(F.col(label) > 0, F.col("score")) for label in ("healthy", "faulty")
    )
    healthy_count, faulty_count, has_overlap, centre = counts.agg(
        F.zeroifnull(F.sum("healthy")),
        F.zeroifnull(F.sum("faulty")),
        (F.max(healthy_score) > F.min(faulty_score))
        & (F.max(faulty_score) > F.min(healthy_score)),
        F.percentile_approx("score", 0.5, 100),
    ).first()

    fit = (None, None, None)
    if has_overlap:
        centred_intercept, slope, loss = _maximise_likelihood(
            counts, centre, math.log(faulty_count / healthy_count)
        )
        fit = (
            centred_intercept - slope * centre,
            slope,
            loss / (healthy_count + faulty_count),
        )
    return create_small_dataframe(
        labelled_df.sparkSession,
        [(healthy_count, faulty_count, *fit)],
        CALIBRATION_SCHEMA,
    )


def _maximise_likelihood(
    counts: DataFrame, centre: float, log_odds: float
) -> tuple[float, float, float]:
    """Run Newton's method with step halving, starting from a zero slope. Each iteration is one aggregation."""
    params = np.array([log_odds, 0.0])
    step = np.zeros(2)
    best_loss = math.inf
    for _ in range(MAX_PASSES):
        loss, gradient, hessian = _loss_and_derivatives(counts, centre, params + step)
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        params = params + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        expected_gain = -gradient @ step
        if (
            np.abs(step) <= TOLERANCE * (1 + np.abs(params))
        ).all() and expected_gain <= TOLERANCE**2 * loss:
            return *(params + step).tolist(), loss
    raise ArithmeticError(
        f"the calibration curve did not settle within {MAX_PASSES} passes"
    )


def _loss_and_derivatives(
    counts: DataFrame, centre: float, params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood, its gradient and its Hessian at ``params``."""
    # An array literal is not inlined into the generated code, so all iterations reuse the same compiled code.
    coefficients = F.lit(params.tolist())
    x = F.col("x")
    healthy = F.col("healthy")
    faulty = F.col("faulty")
    logit = F.col("logit")
    p_faulty = 1 / (1 + F.exp(-logit))
    p_healthy = 1 / (1 + F.exp(logit))
    misclassification_term = F.when(logit > 0, healthy * logit).otherwise(
        -faulty * logit
    )
    loss = (healthy + faulty) * F.log1p(F.exp(-F.abs(logit))) + misclassification_term
    error = healthy * p_faulty - faulty * p_healthy
    curvature = (healthy + faulty) * p_faulty * p_healthy
    terms = [loss, error, error * x, curvature, curvature * x, curvature * x * x]
    sums = np.array(
        counts.withColumn("x", F.col("score") - centre)
        .withColumn("logit", coefficients[0] + coefficients[1] * x)
        .agg(F.array(*map(F.sum, terms)).alias("sums"))
        .first()[0]
    )
    return float(sums[0]), sums[1:3], sums[[[3, 4], [4, 5]]]
