"""Versioned storage for a job's named tables, documents and models under one folder.

Outputs are never overwritten. Each write creates ``<name>/v00001``, ``<name>/v00002`` and so on, and is
committed by writing a ``.json`` file next to it. Readers get the latest committed version, so a rerun
replaces an output atomically, and an interrupted run leaves the previous version current.
"""

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.sql import quote
from riskloom.storage import files
from riskloom.storage.markdown import to_markdown
from riskloom.storage.scratch import get_shared_folder

log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v(\d+)(\.json)?")


class MissingOutputError(FileNotFoundError):
    """Raised when a step requires an output that no upstream step has written."""


@dataclass(frozen=True)
class Store:
    """Versioned outputs under a root folder. Assumes a single writer per name at a time."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, work_dir: str | None = None
    ) -> Self:
        """Return the store at ``work_dir``, or a new store in the shared folder if none is given."""
        root = (
            str(work_dir)
            if work_dir
            else f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
        )
        log.info("%s keeps its outputs in %s", job_name, root)
        return cls(spark, root)

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.root}/{name}")

    def names(self) -> list[str]:
        """List the names directly under this store, including uncommitted outputs."""
        return files.list_names(self.spark, self.root)

    def version(self, name: str) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(
            (number for number, is_committed in self._versions(name) if is_committed),
            default=0,
        )

    def has(self, name: str) -> bool:
        """Return whether a committed version exists."""
        return self.version(name) > 0

    def path(self, name: str) -> str:
        """Return the path of the latest committed version."""
        version = self.version(name)
        if not version:
            raise MissingOutputError(f"{self.root}/{name} has not been stored")
        return self._version_path(name, version)

    def write_document(self, name: str, document: Any) -> None:
        """Write a small JSON document, such as parameters or a list of names."""
        self._commit(self._next_path(name), document)

    def write_report(
        self, name: str, report: Mapping, markdown: str | None = None
    ) -> None:
        """Write a document plus a ``report.md`` in its version folder, rendered from ``report`` by default."""
        path = self._next_path(name)
        files.write_text(
            self.spark,
            f"{path}/report.md",
            markdown or to_markdown(name.replace("/", " "), report),
        )
        self._commit(path, report)

    def read_document(self, name: str) -> Any:
        """Read the latest version of a JSON document."""
        return self._record(self.path(name))

    def is_current(self, name: str, inputs: Any) -> bool:
        """Return whether the document exists and its recorded inputs match ``inputs``."""
        return self.has(name) and self.read_document(name)["inputs"] == inputs

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Write ``df`` and return a DataFrame backed by the written files. CSV files include a header."""
        path = self._next_path(name)
        df.write.partitionBy(*partition_by).save(path, file_format, header=True)
        metadata = {"format": file_format, "schema": df.schema.jsonValue()}
        self._commit(path, metadata)
        return self._load(path, metadata)

    def read_table(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        path = self.path(name)
        return self._load(path, self._record(path))

    def write_model(self, name: str, model: PipelineModel, metadata: dict) -> None:
        """Save a fitted model. Its metadata can be read with ``read_document``."""
        path = self._next_path(name)
        model.write().session(self.spark).save(path)
        self._commit(path, metadata)

    def read_model(self, name: str) -> tuple[PipelineModel, dict]:
        """Load the latest version of a model and its metadata."""
        path = self.path(name)
        return PipelineModel.read().session(self.spark).load(path), self._record(path)

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        matches = map(_VERSION_PATTERN.fullmatch, (self / name).names())
        return [(int(match[1]), bool(match[2])) for match in matches if match]

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:05d}"

    def _next_path(self, name: str) -> str:
        return self._version_path(
            name, max((number for number, _ in self._versions(name)), default=0) + 1
        )

    def _commit(self, path: str, document: Any) -> None:
        files.write_text(
            self.spark,
            f"{path}.json",
            json.dumps(document, indent=2, ensure_ascii=False),
        )

    def _record(self, path: str) -> Any:
        return json.loads(files.read_text(self.spark, f"{path}.json"))

    def _load(self, path: str, metadata: dict) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        df = self.spark.read.load(path, metadata["format"], schema, header=True)
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quote, schema.names))
        )
