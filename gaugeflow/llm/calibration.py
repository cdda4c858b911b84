"""Platt scaling: a logistic function that maps a raw score to the probability of label 1."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_BINS = 2048
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Calibration:
    slope: float
    intercept: float

    def probability(self, score: Column) -> Column:
        return (1 + F.tanh((self.slope * score + self.intercept) / 2)) / 2


def fit_calibration(examples: DataFrame) -> Calibration | None:
    """Fit a calibration to materialized (score, label) rows, or return None unless both labels are present.

    Only a bounded-size histogram is collected to the driver. Following Platt (1999), targets are smoothed away from
    0 and 1, less so with more examples. This keeps the slope finite when the scores separate the labels perfectly.
    """
    min_score, max_score, n_positive, n_negative = examples.selectExpr(
        "min(score)", "max(score)", "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (n_positive and n_negative):
        return None
    score_range = max_score - min_score or 1.0
    target = F.when(F.col("label") == 1, (n_positive + 1) / (n_positive + 2)).otherwise(
        1 / (n_negative + 2)
    )
    binned_score = (
        F.round((F.col("score") - min_score) / score_range * _NUM_BINS) / _NUM_BINS
    )
    slope, intercept = _fit_logistic_regression(
        sorted(examples.groupBy(binned_score, target).count().collect())
    )
    return Calibration(slope / score_range, intercept - slope * min_score / score_range)


def _fit_logistic_regression(
    histogram: list[tuple[float, float, int]],
) -> tuple[float, float]:
    """Fit (slope, intercept) to (x, target, count) bins using Newton's method with a backtracking line search."""

    def log_loss(slope: float, intercept: float) -> float:
        logits = (
            (slope * x + intercept, target, count) for x, target, count in histogram
        )
        return sum(
            count * (max(z, 0) + math.log1p(math.exp(-abs(z))) - target * z)
            for z, target, count in logits
        )

    slope = intercept = 0.0
    for _ in range(_MAX_NEWTON_STEPS):
        grad_w = grad_b = hess_wb = 0.0
        hess_ww = hess_bb = 1e-9
        for x, target, count in histogram:
            predicted = (1 + math.tanh((slope * x + intercept) / 2)) / 2
            residual = count * (target - predicted)
            variance = count * predicted * (1 - predicted)
            grad_w = grad_w + residual * x
            grad_b = grad_b + residual
            hess_ww = hess_ww + variance * x * x
            hess_wb = hess_wb + variance * x
            hess_bb = hess_bb + variance
        determinant = hess_ww * hess_bb - hess_wb**2
        slope_step = (hess_bb * grad_w - hess_wb * grad_b) / determinant
        intercept_step = (hess_ww * grad_b - hess_wb * grad_w) / determinant
        current_loss = log_loss(slope, intercept)
        while log_loss(slope + slope_step, intercept + intercept_step) >= current_loss:
            slope_step = slope_step / 2
            intercept_step = intercept_step / 2
            if abs(slope_step) + abs(intercept_step) < 1e-9:
                return slope, intercept
        slope, intercept = slope + slope_step, intercept + intercept_step
    return slope, intercept
