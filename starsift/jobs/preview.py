"""Log previews of job outputs."""

import logging

from pyspark.sql import SparkSession

from starsift.sources import files
from starsift.sources.outputs import OutputFolder

PREVIEW_ROWS = 5

logger = logging.getLogger(__name__)


def log_preview(spark: SparkSession, output: OutputFolder, name: str) -> None:
    """Log the first lines of an output's first part files (its top rows, if it is sorted)."""
    if not logger.isEnabledFor(logging.INFO):
        return
    folder, lines = output.path(name), []
    for file in files.list_children(spark, folder):
        if file.startswith("part-") and len(lines) < PREVIEW_ROWS:
            lines += spark.read.text(files.join(folder, file)).take(
                PREVIEW_ROWS - len(lines)
            )
    logger.info("first rows of %s:\n%s", name, "\n".join(line for (line,) in lines))
