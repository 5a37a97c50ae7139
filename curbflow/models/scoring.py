"""Shared model utilities: shrinkage for sparse groups and evaluation against a baseline."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class ErrorMetrics(NamedTuple):
    """Holdout error metrics for a model and its baseline. Values are None if the holdout set is empty."""

    model_mae: float | None
    baseline_mae: float | None
    model_rmse: float | None
    baseline_rmse: float | None


def shrunk_mean(total: str, weight: str, prior: str, prior_weight: float) -> str:
    """Return SQL for ``total / weight``, shrunk toward ``prior`` with ``prior_weight`` pseudo-observations.

    Large groups stay close to their own mean, while sparse groups move toward the parent-level estimate.
    """
    return f"(({total}) + {prior_weight}D * ({prior})) / (({weight}) + {prior_weight}D)"


def report_errors(
    model_name: str,
    predictions: DataFrame,
    actual_col: str,
    predicted_col: str,
    weight: str = "1",
) -> ErrorMetrics:
    """Log and return the MAE and RMSE of ``predicted_col`` and the ``baseline`` column against ``actual_col``."""
    error_exprs = [
        f"({column} - {actual_col})" for column in (predicted_col, "baseline")
    ]
    metrics = ErrorMetrics(
        *predictions.selectExpr(
            *(f"sum({weight} * abs({error})) / sum({weight})" for error in error_exprs),
            *(
                f"sqrt(sum({weight} * pow({error}, 2)) / sum({weight}))"
                for error in error_exprs
            ),
        ).first()
    )
    log.info("%s: %s", model_name, metrics)
    return metrics
