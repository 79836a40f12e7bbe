"""Read a time range from the event index to refresh the dashboard or export events to another store."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from netlens.functions.times import TimeRange
from netlens.operators import dashboards
from netlens.sources.batch_export import export_batches, to_event_batches
from netlens.sources.index import Index
from netlens.sources.snapshots import SnapshotTable


def refresh_dashboard(
    index: Index, charts_path: str, time_range: TimeRange, interval: timedelta
) -> None:
    """Replace the dashboard's four aggregate tables, one per chart under ``charts_path``."""
    chart_builders = {
        "events_over_time": partial(dashboards.events_over_time, interval=interval),
        "top_signatures": dashboards.top_signatures,
        "top_source_ips": dashboards.top_source_ips,
        "top_destination_ips": dashboards.top_destination_ips,
    }
    events = index.read(time_range)
    for name, build_chart in chart_builders.items():
        SnapshotTable(index.spark, f"{charts_path}/{name}").replace(build_chart(events))


def export_events(
    index: Index, export_path: str, time_range: TimeRange | None = None
) -> None:
    """Export events to a new directory as JSON batches of positional rows."""
    export_batches(to_event_batches(index.read(time_range)), export_path)
