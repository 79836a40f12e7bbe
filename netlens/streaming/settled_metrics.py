"""Append-only per-minute host metrics from the sample stream, written after a delay that allows for late samples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netlens.jobs.metric_sync import SETTLING_TIME, MonitoredHosts
from netlens.operators import metrics
from netlens.operators.lookup import Lookup
from netlens.schemas import DOUBLE, INT, LONG, TEXT, TIME, extend_schema, make_struct
from netlens.sources.index import Index
from netlens.sources.memory import JobStateStore
from netlens.streaming.running import StreamSettings
from netlens.workspace import cached

_SAMPLE_SCHEMA = make_struct(
    hostid=LONG, metric=TEXT, itemid=LONG, clock=LONG, value=DOUBLE
)


def open_settled_index(
    spark: SparkSession, path: str, metric_names: Sequence[str] = metrics.METRIC_NAMES
) -> Index:
    """Open or create the metric index at ``path``. A new index also records the ``batch_no`` that wrote each row."""
    if Index.exists(spark, path):
        return Index.open(spark, path)
    schema = make_struct(
        ip=TEXT,
        timestamp_ms=LONG,
        hostname=TEXT,
        **dict.fromkeys(metric_names, DOUBLE),
        batch_no=INT,
    )
    return Index.create(spark, path, schema, "timestamp_ms")


def open_late_sample_index(spark: SparkSession, path: str) -> Index:
    """Open or create the index of cleaned samples quarantined as late or future-dated, with their ``batch_no``."""
    return Index.create(
        spark, path, extend_schema(_SAMPLE_SCHEMA, ts=TIME, batch_no=INT), "ts"
    )


def stream_settled_minutes(
    history: DataFrame,
    monitored: MonitoredHosts,
    index_path: str,
    late_path: str,
    settings: StreamSettings,
    settling_time: timedelta = SETTLING_TIME,
    keep_partial_rows: bool = False,
    catch_up: timedelta = timedelta(0),
) -> StreamingQuery:
    """Append each minute to the index once its slot is at least ``settling_time`` behind the latest sample.

    Samples of any item, monitored or not, advance the watermark unless they exceed ``settings.max_lead``. A settled
    minute uses the nearest samples received by then and is never updated. It is dropped if a metric is missing, unless
    ``keep_partial_rows`` is set. A late sample is still used for its other candidate minute if that one is open, and
    is otherwise written to ``late_path``.

    ``catch_up`` is a grace period: a minute that is missing a metric when it settles stays open that much longer, and
    is appended by the first batch that completes it. A slow poller therefore delays only its own hosts. Partial rows
    are written when the grace period ends. For minutes written before then, the state keeps only the host and slot.

    Spark's built-in watermark would close a minute one batch later and silently drop late samples. The stream therefore
    tracks its own watermark, along with the nearest sample so far per host, metric and open minute.
    """
    if any(
        duration < timedelta(0) or duration.microseconds
        for duration in (settling_time, catch_up)
    ):
        raise ValueError(
            "the times to settle and to catch up are numbers of whole seconds"
        )
    spark = history.sparkSession
    index = open_settled_index(spark, index_path, monitored.cleaner.names)
    late_index = open_late_sample_index(spark, late_path)
    # Resuming with a longer catch_up would reopen minutes that were already written and evicted from state.
    fixed_config = {"catch_up": str(catch_up)} if catch_up else {}
    state_store = settings.memory(
        spark, extend_schema(_SAMPLE_SCHEMA, slot=TIME), **fixed_config
    )
    seconds = (int(duration.total_seconds()) for duration in (settling_time, catch_up))
    finalizer = _MinuteFinalizer(
        monitored, *seconds, keep_partial_rows, index, late_index, state_store, settings
    )
    return settings.start_batches(
        history, state_store, finalizer.handle, [index, late_index]
    )


@dataclass(frozen=True)
class _MinuteFinalizer:
    """Writes settled minutes. State holds samples and a null-metric marker for each written minute not yet closed."""

    monitored: MonitoredHosts
    settling_seconds: int
    catch_up_seconds: int
    keep_partial_rows: bool
    index: Index
    late_samples: Index
    memory: JobStateStore
    settings: StreamSettings

    def handle(self, history: DataFrame, batch_id: int) -> None:
        previous_watermark = self.memory.facts.get("settled_to")
        is_future = self.settings.is_premature(F.col("clock"), self.memory, batch_id)
        batch_watermark = F.try_subtract(
            F.max(F.when(~is_future, F.col("clock"))), F.lit(self.settling_seconds)
        )
        watermark, future_count = history.agg(
            F.greatest(batch_watermark, F.lit(previous_watermark)),
            F.count_if(is_future),
        ).first()
        batch_label = self.memory.label(batch_id)
        batch_no = F.lit(batch_id + 1)

        samples = self.monitored.cleaner.clean(history)
        if previous_watermark is not None or future_count:
            quarantined = self._flag_late(samples, previous_watermark).filter(
                is_future | F.col("late")
            )
            ts = F.timestamp_seconds(
                F.when(metrics.is_in_timestamp_range(), F.col("clock"))
            )
            self.late_samples.append_once(
                quarantined.withColumns({"ts": ts, "batch_no": batch_no}), batch_label
            )

        exploded = metrics.explode_candidate_slots(samples.filter(~is_future))
        candidates = exploded.filter(~self._is_closed(previous_watermark)).unionByName(
            self.memory.rows()
        )
        with cached(
            self._flag_due(metrics.nearest_samples(candidates), watermark)
        ) as nearest:
            if watermark != previous_watermark or self.catch_up_seconds:
                self.index.append_once(
                    self._minutes(nearest.filter("due")).withColumn(
                        "batch_no", batch_no
                    ),
                    batch_label,
                )
            self.memory.commit(
                batch_id,
                self._to_remember(nearest, watermark),
                replace=True,
                settled_to=watermark,
            )

    def _is_closed(self, watermark: int | None) -> Column:
        return _is_settled(
            None if watermark is None else watermark - self.catch_up_seconds
        )

    def _flag_late(self, samples: DataFrame, watermark: int | None) -> DataFrame:
        """Add a ``late`` column that is true when all of a sample's candidate minutes are closed or written."""
        last_slot = metrics.last_slot_of(F.col("clock"))
        if watermark is None or not self.catch_up_seconds:
            return samples.withColumn("late", last_slot <= watermark)
        markers = (
            self.memory.rows()
            .filter(F.isnull("metric"))
            .select("hostid", F.unix_seconds("slot").alias("slot"))
        )
        written_lookup = Lookup(
            markers.withColumn("written", F.lit(True)), ["hostid", "slot"]
        )
        first_slot = F.when(last_slot == F.col("clock"), last_slot).otherwise(
            F.try_subtract(last_slot, F.lit(metrics.SLOT_SECONDS))
        )
        is_late = F.lit(True)
        for prefix, slot in (("first_", first_slot), ("last_", last_slot)):
            samples = written_lookup.attach(samples, ["hostid", slot], prefix=prefix)
            is_late &= (slot <= watermark - self.catch_up_seconds) | F.isnotnull(
                f"{prefix}written"
            )
        return samples.withColumn("late", is_late)

    def _flag_due(self, nearest: DataFrame, watermark: int | None) -> DataFrame:
        """Flag whether each row's minute was already ``written`` and whether it is ``due`` to be written now."""
        if not self.catch_up_seconds:
            return nearest.withColumns(
                {"written": F.lit(False), "due": _is_settled(watermark)}
            )
        minute_window = Window.partitionBy("hostid", "slot")
        is_written = F.bool_or(F.isnull("metric")).over(minute_window)
        is_complete = F.count("value").over(minute_window) == len(
            self.monitored.cleaner.names
        )
        is_due = ~is_written & (
            self._is_closed(watermark) | _is_settled(watermark) & is_complete
        )
        return nearest.withColumns({"written": is_written, "due": is_due})

    def _to_remember(self, nearest: DataFrame, watermark: int | None) -> DataFrame:
        open_rows = nearest.filter(~self._is_closed(watermark))
        is_emitted = F.col("written") | F.col("due")
        if not self.catch_up_seconds:
            return open_rows
        markers = open_rows.filter(is_emitted).select("hostid", "slot").distinct()
        return open_rows.filter(~is_emitted).unionByName(
            markers, allowMissingColumns=True
        )

    def _minutes(self, candidates: DataFrame) -> DataFrame:
        metric_names = self.monitored.cleaner.names
        aligned = metrics.asof_nearest(candidates, metric_names).dropna(
            "all" if self.keep_partial_rows else "any", subset=metric_names
        )
        return metrics.attach_host_addresses(
            aligned, self.monitored.addresses, metric_names
        )


def _is_settled(watermark_seconds: int | None) -> Column:
    return (
        F.lit(False)
        if watermark_seconds is None
        else F.unix_seconds("slot") <= watermark_seconds
    )
