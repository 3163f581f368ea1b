"""Evaluate a model against a simple baseline on holdout data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from gaugebook.storage.stores import TableSplit, TableStore

logger = logging.getLogger(__name__)


def compute_holdout_metrics(
    predictions: DataFrame, label_col: str, pred_col: str, *metadata_cols: str
) -> DataFrame:
    """Return one row with the mean absolute errors of ``pred_col`` and ``baseline``, ignoring nulls.

    ``metadata_cols`` are constant columns to include alongside the metrics.
    """
    return predictions.agg(
        count(label_col).alias("held_out"),
        avg(F.abs(col(pred_col) - col(label_col))).alias("model_error"),
        avg(F.abs(col("baseline") - col(label_col))).alias("baseline_error"),
        *[F.max(name).alias(name) for name in metadata_cols],
    )


def publish_with_metrics(
    predictions: DataFrame,
    label_col: str,
    pred_col: str,
    path: str,
    *metadata_cols: str
) -> TableStore:
    """Write ``predictions`` and their holdout metrics (``errors``), and log the metrics."""

    def build_metrics_tables(df: DataFrame) -> dict[str, DataFrame]:
        return {
            "errors": compute_holdout_metrics(df, label_col, pred_col, *metadata_cols)
        }

    schemas = {
        "predictions": predictions.drop("baseline", *metadata_cols).schema,
        "errors": build_metrics_tables(predictions)["errors"].schema,
    }
    store = TableStore(predictions.sparkSession, path, schemas)
    store.overwrite(
        TableSplit(predictions, "predictions", lit(True), build_metrics_tables)
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Held-out errors of %s: %s", pred_col, store.read("errors").first().asDict()
        )
    return store
