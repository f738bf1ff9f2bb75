"""Manage the directory that holds a job's named JSON Lines outputs."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sources import files
from starsift.sources.json_lines import json_writer, read_json

# Per-output metadata file recording the schema, mode and source. Spark's readers ignore it.
_MANIFEST = "_manifest"


class ModeMismatchError(ValueError):
    """Raised when continuing would mix outputs written in different modes."""


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory, with one subdirectory of ``root`` per output.

    Completed outputs are kept unless ``overwrite`` is set, so a rerun writes only what is missing.
    ``single_file`` writes each output as one file, using a single task. A job with multiple modes
    records the active one in ``mode``, and may identify the version of its input in ``source``.
    """

    root: str
    overwrite: bool = False
    single_file: bool = False
    mode: str = "default"
    source: str | None = None

    def path(self, name: str) -> str:
        return files.join(self.root, name)

    def needs(self, spark: SparkSession, name: str) -> bool:
        """Return whether the output is missing, incomplete or due to be overwritten."""
        return self.overwrite or not files.is_write_complete(spark, self.path(name))

    def is_current(self, spark: SparkSession, name: str) -> bool:
        """Return whether the output can be reused and was written from the current ``source``."""
        if self.needs(spark, name):
            return False
        return self._manifest(spark, name).get("source") == self.source

    def require_one_mode(self, spark: SparkSession, names: Iterable[str]) -> None:
        """Raise ``ModeMismatchError`` if any of these outputs would be reused from another mode."""
        for name in names:
            if not self.overwrite and files.is_write_complete(spark, self.path(name)):
                stored_mode = self._manifest(spark, name).get("mode", self.mode)
                if stored_mode != self.mode:
                    raise ModeMismatchError(
                        f"{self.path(name)} is in {stored_mode} mode, not {self.mode}"
                    )

    def write(self, name: str, df: DataFrame) -> None:
        """Write an output, archiving any previous version only after the write succeeds."""
        schema = df.schema.jsonValue()
        manifest = json.dumps(
            {"mode": self.mode, "source": self.source, "schema": schema}
        )
        with files.writing(df.sparkSession, self.root, name) as target:
            files.write_text(df.sparkSession, files.join(target, _MANIFEST), manifest)
            json_writer(df, self.single_file).save(target, mode="append")

    def write_lines(self, name: str, lines: DataFrame) -> None:
        """Like ``write``, but write a single string column verbatim as lines of text."""
        with files.writing(lines.sparkSession, self.root, name) as target:
            lines.write.options(**files.WRITE_OPTIONS).text(target)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an output using the schema in its manifest, falling back to schema inference."""
        schema = self._manifest(spark, name).get("schema")
        return read_json(spark, self.path(name), schema and StructType.fromJson(schema))

    def _manifest(self, spark: SparkSession, name: str) -> dict:
        path = files.join(self.path(name), _MANIFEST)
        return (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )
