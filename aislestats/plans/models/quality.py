"""Reporting of model evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from aislestats.storage.json_files import publish_object

log = logging.getLogger(__name__)


def report_model_metrics(
    spark: SparkSession, output_folder: str, model_name: str, metrics: Mapping
) -> None:
    """Log a model's ``metrics`` and write them to ``<model_name>_quality.json``."""
    log.info("quality of %s: %s", model_name, dict(metrics))
    publish_object(spark, metrics, output_folder, f"{model_name}_quality")
