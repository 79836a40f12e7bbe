"""Index flows, alerts and intrusion events by IP address to query a host's timeline without a full scan."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column
from netlens.functions.text import is_filled
from netlens.functions.times import TimeRange
from netlens.operators.endpoints import ENDPOINTS
from netlens.operators.lookup import Lookup
from netlens.operators.sets import literal_table, union_relaxed
from netlens.schemas import INT, LONG, TEXT, TIME, make_struct
from netlens.sources.index import Index

TIMELINE_SCHEMA = make_struct(
    host_ip=TEXT,
    source=TEXT,
    record_id=LONG,
    ts=TIME,
    side=TEXT,
    peer_ip=TEXT,
    server_port=INT,
    label=TEXT,
)

# Maximum number of addresses to push down to Parquet. Larger sets would read most pages anyway, so they use a join.
_PUSHED_ADDRESSES = 1000


@dataclass(frozen=True)
class AddressTimeline:
    """An index with one row per record and endpoint address, partitioned by day and clustered by ``host_ip``.

    One sort order cannot serve both address columns, so each record is stored twice. A lookup is then a single-column
    filter that statistics and Bloom filters prune to a few pages per day. High-volume addresses are split across files
    by time. ``maintain_index`` compacts each day's loads and preserves the clustering.
    """

    index: Index

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> AddressTimeline:
        return cls(
            Index.create(spark, path, TIMELINE_SCHEMA, "ts", cluster_by="host_ip")
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> AddressTimeline:
        return cls(Index.open(spark, path))

    def add(
        self,
        flows: DataFrame | None = None,
        alerts: DataFrame | None = None,
        events: DataFrame | None = None,
    ) -> int:
        """Append flows, alerts and event index rows, and return the number of rows written. Inputs are scanned twice.

        Loads may overlap or be retried after an interruption, since lookups deduplicate records.
        """
        record_dfs = []
        if flows is not None:
            record_dfs.append(
                _to_timeline_records(
                    flows, "flow", "flow_id", "ts", "server_port", "protocol"
                )
            )
        if alerts is not None:
            record_dfs.append(
                _to_timeline_records(
                    alerts,
                    "alert",
                    "alert_id",
                    "ts",
                    F.lit(None).cast("int"),
                    "alert_name",
                )
            )
        if events is not None:
            # Tailed logs have byte offsets instead of line numbers.
            record_id = F.coalesce(
                *(name for name in ("line_no", "byte_offset") if name in events.columns)
            )
            event_time = F.timestamp_millis("timestamp_ms")
            record_dfs.append(
                _to_timeline_records(
                    events,
                    "ids",
                    record_id,
                    event_time,
                    "server_port",
                    "event_signature",
                )
            )
        return (
            self.index.append(_explode_by_address(union_relaxed(record_dfs)))
            if record_dfs
            else 0
        )

    def look_up(
        self, addresses: Collection[str] | DataFrame, within: TimeRange | None = None
    ) -> DataFrame:
        """Return ``TIMELINE_SCHEMA`` rows for the given addresses, optionally filtered to the range ``within``.

        ``addresses`` is a collection of IP addresses or a DataFrame with a ``host_ip`` column. In the result,
        ``side`` is ``client``, ``server`` or ``both``, and ``peer_ip`` is the other endpoint as originally recorded.
        """
        if not isinstance(addresses, DataFrame):
            addresses = literal_table(
                self.index.spark,
                make_struct(host_ip=TEXT),
                ([address] for address in addresses),
            )
        host_lookup = Lookup(
            addresses.select("host_ip").filter(is_filled("host_ip")).distinct(),
            ["host_ip"],
        )
        pushdown_ips = [
            row.host_ip for row in host_lookup.entries.take(_PUSHED_ADDRESSES + 1)
        ]
        rows = self.index.read(within)
        can_push_down = len(pushdown_ips) <= _PUSHED_ADDRESSES
        return (
            rows.filter(F.col("host_ip").isin(pushdown_ips))
            if can_push_down
            else host_lookup.matching(rows)
        ).distinct()


def _to_timeline_records(
    rows: DataFrame, source: str, *fields: ColumnOrName
) -> DataFrame:
    aliased_cols = (
        column(field).alias(name)
        for name, field in zip(("record_id", "ts", "server_port", "label"), fields)
    )
    return rows.select(F.lit(source).alias("source"), *ENDPOINTS, *aliased_cols)


def _explode_by_address(records: DataFrame) -> DataFrame:
    """Emit one row per distinct address in each record. Records with no address are keyed by their empty server IP."""
    client, server = map(F.col, ENDPOINTS)

    def build_endpoint(host: Column, side: Column, peer: Column) -> Column:
        return F.struct(
            host.alias("host_ip"), side.alias("side"), peer.alias("peer_ip")
        )

    client_endpoint = F.when(
        is_filled(client) & ~client.eqNullSafe(server),
        build_endpoint(client, F.lit("client"), server),
    )
    server_side = F.when(client == server, "both").otherwise("server")
    server_endpoint = F.when(
        is_filled(server) | ~is_filled(client),
        build_endpoint(server, server_side, client),
    )
    return records.select(
        "*", F.inline(F.array(client_endpoint, server_endpoint))
    ).filter(F.isnotnull("side"))
