"""Model evaluation metrics, persisted so that runs can be compared."""

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

from revpulse.sources import files
from revpulse.sources.releases import get_current_release, new_release
from revpulse.sources.scratch import resolve_output_folder

log = logging.getLogger(__name__)


def publish_report(
    spark: SparkSession, output: str | None, model_name: str, metrics: dict[str, Any]
) -> None:
    """Log a model's metrics and publish them as ``report.json``."""
    report_json = json.dumps(metrics)
    log.info("%s: %s", model_name, report_json)
    with new_release(
        spark, resolve_output_folder(spark, output, model_name)
    ) as release:
        files.write_text(spark, f"{release.folder}/report.json", report_json)


def read_report(spark: SparkSession, output: str) -> dict[str, Any]:
    """Read the latest model metrics published at ``output``."""
    return json.loads(
        files.read_text(
            spark, f"{get_current_release(spark, output).folder}/report.json"
        )
    )
