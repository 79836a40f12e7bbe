"""State that an incremental job persists between batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from netlens.sources.files import OwnedPaths
from netlens.sources.manifests import Manifest
from netlens.sources.snapshots import empty_table

_MOST_ADDITIONS = 30


class JobStateStore:
    """A state table, key-value metadata (``facts``) and the last completed ``batch`` ID, committed atomically.

    Unlike Spark's keyed streaming state, this is a table: a job can join to it, aggregate a hot key before any shuffle,
    and write several outputs from one batch. Obsolete versions written by the running job are deleted to keep storage
    bounded. The stored rows depend on the ``fixed`` settings, so resuming with different ones raises ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        **fixed: object,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._manifest = Manifest(spark, path)
        self._own = OwnedPaths(spark)
        self._previous = set()
        self._state = self._manifest.read()
        if self._state is None:
            self._save(
                {
                    "job": uuid.uuid4().hex[:12],
                    "fixed": fixed,
                    "batch": -1,
                    "facts": {},
                    "folders": [],
                }
            )
        elif self._state["fixed"] != fixed:
            raise ValueError(
                f"{path} was written with the settings {self._state['fixed']}, not {fixed}"
            )

    @property
    def batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return self._state["batch"]

    @property
    def facts(self) -> dict:
        return self._state["facts"]

    @property
    def is_scattered(self) -> bool:
        """Whether enough appends have accumulated that the next commit should compact the table."""
        return len(self._state["folders"]) >= _MOST_ADDITIONS

    def label(self, batch: int) -> str:
        """Return an idempotency label for a batch's loads, stable across replays and unique to this job."""
        return f"{self._state['job']}-{batch:09d}"

    def rows(self) -> DataFrame:
        if paths := self._paths(self._state):
            return self._spark.read.schema(self._schema).parquet(*paths)
        return empty_table(self._spark, self._schema)

    def commit(
        self,
        batch: int,
        rows: DataFrame | None = None,
        replace: bool = False,
        **facts: object,
    ) -> None:
        """Commit a batch: append ``rows`` to the table, or overwrite it if ``replace`` is set, and upsert ``facts``."""
        folders = [] if replace else self._state["folders"]
        if rows is not None:
            folder = f"rows-{uuid.uuid4().hex}"
            rows.select(*self._schema.names).write.parquet(f"{self._path}/{folder}")
            self._own.note(f"{self._path}/{folder}")
            folders = [*folders, folder]
        self._save(
            self._state
            | {"batch": batch, "facts": self.facts | facts, "folders": folders}
        )

    def _paths(self, state: dict) -> list[str]:
        return [f"{self._path}/{folder}" for folder in state["folders"]]

    def _save(self, state: dict) -> None:
        current_paths = {
            self._own.note(self._manifest.commit(state)),
            *self._paths(state),
        }
        self._state, retained_paths, self._previous = (
            state,
            current_paths | self._previous,
            current_paths,
        )
        self._own.keep_only(retained_paths)
