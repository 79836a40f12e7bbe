"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from netlens.plans import (
    addresses,
    alerting,
    flows,
    hosts,
    indexes,
    intrusion,
    inventory,
    metrics,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        intrusion,
        indexes,
        metrics,
        inventory,
        addresses,
        flows,
        hosts,
        alerting,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
