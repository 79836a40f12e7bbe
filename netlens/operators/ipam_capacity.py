"""Compute capacity and utilization for registered subnets.

Cost scales with the number of registered addresses rather than subnet size, so a /0 costs no more than a /24.
An address counts toward a subnet only if it is assigned to that subnet's ID and falls within its usable range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions import ip
from netlens.functions.columns import fill_null
from netlens.functions.text import is_filled
from netlens.operators.ipam import subnet_cidr
from netlens.operators.lookup import HotKeyLookup, Lookup
from netlens.operators.subnets import parse_networks

_SUBNET_KEY = ["source_rank", "subnet_id"]
_RANGE_KEY = [*_SUBNET_KEY, "network", "prefix_len"]


def _usable_bounds() -> tuple[Column, Column]:
    """Return the first and last usable address. Network and broadcast addresses are usable only in a /31 or /32."""
    offset = (F.col("prefix_len") < 31).cast("int")
    return (
        F.col("network") + offset,
        F.col("network") + ip.network_size("prefix_len") - 1 - offset,
    )


def _subnet_ranges(subnets: DataFrame) -> DataFrame:
    cidrs = subnets.select(
        "pos",
        "source_rank",
        F.col("id").alias("subnet_id"),
        subnet_cidr().alias("cidr"),
    )
    return parse_networks(cidrs)


def _match_addresses_to_ranges(ranges: DataFrame, addresses: DataFrame) -> DataFrame:
    """Pair each registered ``address`` with the candidate ranges in which it is usable.

    Many subnets may share an ID, so each address is checked once per distinct prefix length, not once per subnet.
    """
    prefix_lengths = (
        ranges.filter(is_filled("subnet_id"))
        .select(*_SUBNET_KEY, "prefix_len")
        .distinct()
    )
    numeric_addresses = addresses.select(
        *_SUBNET_KEY, ip.ip_to_long("ip").alias("address")
    )
    candidates = Lookup(prefix_lengths, _SUBNET_KEY).attach(
        numeric_addresses, how="inner"
    )
    return candidates.withColumn(
        "network", ip.network_address("address", "prefix_len")
    ).filter(F.col("address").between(*_usable_bounds()))


def subnet_usage(subnets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Compute ``capacity``, ``used``, ``free`` and ``used_percent`` for each subnet row with a valid network."""
    ranges = _subnet_ranges(subnets)
    counts = (
        _match_addresses_to_ranges(ranges, addresses)
        .groupBy(*_RANGE_KEY)
        .agg(F.count_distinct("address").alias("used"))
    )
    first_usable, last_usable = _usable_bounds()
    capacity = last_usable - first_usable + 1
    used = fill_null("used", 0)
    return (
        HotKeyLookup(counts, _RANGE_KEY)
        .attach(ranges)
        .select(
            "pos",
            "cidr",
            capacity.alias("capacity"),
            used.alias("used"),
            (capacity - used).alias("free"),
            (100 * used / capacity).alias("used_percent"),
        )
    )


def first_free_address(subnets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the lowest free address for each subnet row with a valid network, or null if the subnet is full.

    The result is the first usable address if it is free, otherwise the lowest free address directly after a used
    one. Both cases use aggregations, which avoids sorting a subnet's addresses.
    """
    ranges = _subnet_ranges(subnets)
    first_usable, last_usable = _usable_bounds()
    address = F.col("address")
    is_used = F.col("taken")
    gaps = (
        _match_addresses_to_ranges(ranges, addresses)
        .select(
            *_RANGE_KEY,
            F.posexplode(F.array(address, address + 1)).alias("step", "address"),
        )
        .groupBy(*_RANGE_KEY, "address")
        .agg(F.bool_or(F.col("step") == 0).alias("taken"))
        .groupBy(*_RANGE_KEY)
        .agg(
            F.min(address).alias("lowest_used"),
            F.min(F.when(~is_used, address)).alias("lowest_gap"),
        )
    )
    candidate = F.when(
        F.col("lowest_used") == first_usable, F.col("lowest_gap")
    ).otherwise(first_usable)
    first_free = ip.long_to_ip(F.when(candidate <= last_usable, candidate))
    return (
        HotKeyLookup(gaps, _RANGE_KEY)
        .attach(ranges)
        .select("pos", "cidr", first_free.alias("first_free"))
    )
