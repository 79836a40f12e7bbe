"""Column functions for converting IPv4 addresses and CIDR blocks to and from integers.

A valid address has four decimal octets from 0 to 255, with no leading zeros or padding. Any other input,
including IPv6, parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column

ADDRESS_BITS = 32

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = r"\.".join([_OCTET] * 4)
_PREFIX_LENGTH = r"(?:3[0-2]|[12]?[0-9])"


def is_ipv4(text: ColumnOrName) -> Column:
    return column(text).rlike(rf"\A{_ADDRESS}\z")


def is_cidr(text: ColumnOrName) -> Column:
    """Check for a valid address followed by ``/`` and a prefix length from 0 to 32. Host bits may be set."""
    return column(text).rlike(rf"\A{_ADDRESS}/{_PREFIX_LENGTH}\z")


def ipv4_or_null(text: ColumnOrName) -> Column:
    return F.when(is_ipv4(text), column(text))


def ip_to_long(text: ColumnOrName) -> Column:
    """Convert an IPv4 address to a long below 2**32."""
    return F.when(is_ipv4(text), _dotted_quad_to_long(text))


def long_to_ip(ip_long: ColumnOrName) -> Column:
    """Convert a numeric IPv4 address to dotted-decimal notation."""
    octets = (
        F.shiftright(ip_long, bits).bitwiseAND(255).cast("string")
        for bits in (24, 16, 8, 0)
    )
    return F.when(column(ip_long).isNotNull(), F.concat_ws(".", *octets))


def cidr_prefix_length(cidr: ColumnOrName) -> Column:
    """Return the prefix length of a CIDR block. The input must satisfy ``is_cidr``."""
    return F.substring_index(cidr, "/", -1).try_cast("int")


def cidr_network(cidr: ColumnOrName) -> Column:
    """Return the network address of a CIDR block by clearing its host bits. The input must satisfy ``is_cidr``."""
    return network_address(
        _dotted_quad_to_long(F.substring_index(cidr, "/", 1)), cidr_prefix_length(cidr)
    )


def format_cidr(network: ColumnOrName, length: ColumnOrName) -> Column:
    return F.concat(long_to_ip(network), F.lit("/"), column(length).cast("string"))


def network_size(length: ColumnOrName) -> Column:
    """Return the number of addresses in a network with the given prefix length."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), ADDRESS_BITS - column(length)
    )


def network_address(ip_long: ColumnOrName, length: ColumnOrName) -> Column:
    """Return the network address for a numeric IP address and prefix length."""
    return column(ip_long).bitwiseAND(-network_size(length))


def common_prefix_length(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the length in bits of the longest common prefix of two numeric addresses."""
    differing_bits = column(left).bitwiseXOR(column(right))
    return F.when(differing_bits == 0, ADDRESS_BITS).otherwise(
        ADDRESS_BITS - F.length(F.bin(differing_bits))
    )


def _dotted_quad_to_long(text: ColumnOrName) -> Column:
    ip_long = F.substring_index(text, ".", 1).try_cast("long")
    for position in (2, 3, 4):
        octet = F.substring_index(F.substring_index(text, ".", position), ".", -1)
        ip_long = F.shiftleft(ip_long, 8).bitwiseOR(octet.try_cast("long"))
    return ip_long
