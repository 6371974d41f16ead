"""Reporting of model evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame

from blotter.functions.text import literal_sql
from blotter.sources.tables import replace_parquet

log = logging.getLogger(__name__)


def build_scorecard(
    eval_df: DataFrame, metric: str, model_sql: str, baseline_sql: str
) -> DataFrame:
    """Return one row with the ``metric`` name and the model and baseline SQL aggregate values."""
    return eval_df.selectExpr(
        f"{literal_sql(metric)} AS metric",
        f"double({model_sql}) AS model",
        f"double({baseline_sql}) AS baseline",
    )


def report(scorecard: DataFrame, folder: str) -> None:
    """Save a scorecard to ``<folder>/evaluation`` and log it."""
    saved = replace_parquet(scorecard, f"{folder}/evaluation").first()
    log.info("Test %s: %s (baseline %s)", saved.metric, saved.model, saved.baseline)
