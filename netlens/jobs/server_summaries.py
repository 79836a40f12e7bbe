"""Persist server role models and distinct-client sketches beyond the flow retention period."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from netlens.operators import roles, sketches
from netlens.operators.ranking import last_per_key
from netlens.schemas import DATE, LONG, TEXT, make_struct
from netlens.sources import files
from netlens.sources.ledger import Ledger

PEER_SKETCH_SCHEMA = make_struct(
    server_ip=TEXT, flow_day=DATE, flow_rows=LONG, clients=BinaryType()
)


def label_servers(flows: DataFrame, model_path: str) -> DataFrame:
    """Assign each server a role using the model at ``model_path``, fitting and saving one if none exists.

    Reusing a model keeps role numbers stable across runs and labels new servers without refitting.
    """
    spark = flows.sparkSession
    port_counts = roles.count_ports(flows)
    if not files.exists(spark, model_path):
        files.create_text(
            spark, model_path, json.dumps(asdict(roles.fit_roles(port_counts)))
        )
    return roles.RoleModel(**json.loads(files.read_text(spark, model_path))).label(
        port_counts
    )


def get_peer_sketch_table(spark: SparkSession, path: str) -> Ledger:
    """Return the daily sketch table written by ``estimate_peers``. ``flow_rows`` distinguishes revisions of a day."""
    return Ledger(
        spark, path, PEER_SKETCH_SCHEMA, ["flow_day", "server_ip", "flow_rows"]
    )


def estimate_peers(flows: DataFrame, sketches_path: str) -> DataFrame:
    """Store a sketch per server and day in ``flows``, then estimate distinct clients from all stored sketches.

    For each server and day, the revision with the most flows is used. Later runs therefore pick up late-arriving
    flows, unchanged days are not stored again, and days partly or fully removed from the flow table still count.
    """
    sketch_table = get_peer_sketch_table(flows.sparkSession, sketches_path)
    sketch_table.append_missing(sketches.daily_peer_sketches(flows))
    return sketches.peer_estimates(
        last_per_key(sketch_table.read(), ["server_ip", "flow_day"], ["flow_rows"])
    )
