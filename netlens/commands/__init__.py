"""CLI subcommands, grouped by domain. Each is a thin wrapper that maps its options to a job call."""

from netlens.commands import alerts, events, flows, general, hosts, lookups, metrics
from netlens.commands.options import COMMANDS

__all__ = [
    "COMMANDS",
    "alerts",
    "events",
    "flows",
    "general",
    "hosts",
    "lookups",
    "metrics",
]
