"""Index of previously seen line hashes, stored as levelled sorted runs. Uses only built-in Spark expressions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.documents import KEY_COLUMNS, KEY_SCHEMA
from netlens.sources.buckets import Bucketing
from netlens.sources.manifests import Manifest
from netlens.workspace import get_shuffle_partitions

_RUN_SCHEMA = "line_hash binary, keeper long"
_LINE_SCHEMA = f"{KEY_SCHEMA}, line_no int, line_hash binary"


class Run(NamedTuple):
    level: int
    name: str


class LineIndex:
    """Incrementally indexes batches of lines and records those that duplicate a line in another document.

    A line's ``keeper`` is its largest ``doc_id`` in the first batch that contains it. Each batch writes its new hashes
    as a level-0 run, and ``fan_out`` runs of one level are compacted into one run of the next, so the number of runs
    grows logarithmically. All runs share the same bucketing and sort order: a batch is shuffled once and sort-merge
    joined with each run, without shuffling the stored data.

    Each step is committed through a small manifest, so an interrupted job leaves the index at its last commit and a
    later job can resume from the same ``folder``. Compacted runs are not deleted. An index supports one writer at a
    time, and its number of ``buckets`` is fixed at creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fan_out: int = 2,
    ) -> None:
        if fan_out < 2:
            raise ValueError("a compaction merges at least two runs")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fan_out = fan_out
        self._manifest = Manifest(spark, self.folder)
        state = self._manifest.read() or {
            "buckets": buckets or get_shuffle_partitions(spark),
            "runs": [],
            "repeats": [],
        }
        self.layout = Bucketing(["line_hash"], state["buckets"])
        self.runs = [Run(*run) for run in state["runs"]]
        self._repeat_tables: list[str] = state["repeats"]
        self._batch_ids: list[str] = state.get("batches", [])

    def add(self, batch: DataFrame, batch_id: str | None = None) -> None:
        """Index a batch of ``(doc_id, row_hash, line_no, line_hash)`` rows covering all lines of new documents.

        Batches that are already indexed are skipped, so a job can safely retry its last batch. A batch is identified
        by ``batch_id`` or, at the cost of an extra pass, by a digest of its rows.
        """
        if batch_id is None:
            digest = F.sum(
                F.xxhash64(*KEY_COLUMNS, "line_no", "line_hash").cast("decimal(28, 0)")
            )
            batch_id = f"digest {batch.agg(digest).first()[0]}"
        if batch_id in self._batch_ids:
            return
        self.compact()
        new_run = self._write(self.unseen(batch), level=0)
        keepers = self._read(new_run).toDF("kept_hash", "keeper")
        is_kept = (F.col("line_hash") == F.col("kept_hash")) & F.col(
            "doc_id"
        ).eqNullSafe(F.col("keeper"))
        duplicates_table = f"repeats-{uuid.uuid4().hex}"
        batch.join(keepers.hint("merge"), is_kept, "left_anti").write.parquet(
            f"{self.folder}/{duplicates_table}"
        )
        self._commit([*self.runs, new_run], [duplicates_table], [batch_id])

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return ``(line_hash, keeper)`` for the batch's lines that are not yet indexed."""
        new_hashes = self.layout.deal(
            batch.groupBy("line_hash").agg(F.max("doc_id").alias("keeper"))
        )
        for run in self.runs:
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        return new_hashes

    def repeats(self) -> DataFrame:
        """Return the duplicate lines of all batches: those in a document other than their ``keeper``."""
        return self.spark.read.schema(_LINE_SCHEMA).parquet(
            *(f"{self.folder}/{name}" for name in self._repeat_tables)
        )

    def compact(self) -> None:
        """Merge the runs of each full level. Runs have disjoint hashes, so no aggregation is needed."""
        while (
            len(latest_runs := self.runs[-self.fan_out :]) == self.fan_out
            and latest_runs[0].level == latest_runs[-1].level
        ):
            entries = self.layout.deal(
                reduce(DataFrame.union, map(self._read, latest_runs))
            )
            self._commit(
                [
                    *self.runs[: -self.fan_out],
                    self._write(entries, latest_runs[0].level + 1),
                ]
            )

    def _commit(
        self,
        runs: list[Run],
        new_tables: Sequence[str] = (),
        new_batch_ids: Sequence[str] = (),
    ) -> None:
        tables = [*self._repeat_tables, *new_tables]
        batch_ids = [*self._batch_ids, *new_batch_ids]
        self._manifest.commit(
            {
                "buckets": self.layout.buckets,
                "runs": runs,
                "repeats": tables,
                "batches": batch_ids,
            }
        )
        self.runs, self._repeat_tables, self._batch_ids = runs, tables, batch_ids

    def _write(self, entries: DataFrame, level: int) -> Run:
        run = Run(level, f"run-{level}-{uuid.uuid4().hex}")
        self.layout.write(entries, f"{self.folder}/{run.name}")
        return run

    def _read(self, run: Run) -> DataFrame:
        return self.layout.read(self.spark, f"{self.folder}/{run.name}", _RUN_SCHEMA)
