"""Spark expressions for parsing URLs. A URL that is null or lacks ``://`` has empty components."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column, fill_null
from netlens.llm.text import ascii_lower

# Multi-label suffixes used by hosting providers. Pass the Public Suffix List entries for full coverage.
COMPOUND_SUFFIXES = ("blogspot.com", "github.io")

# Country-code second-level domains, such as co.uk or gov.za.
_COUNTRY_SUFFIX = r"(?:\A|\.)(?:ac|co|com|edu|gov|mil|net|org)\.[a-z]{2}\z"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NUMERIC_HOST = r"^(?:[0-9.]+|\[.*\])\z"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(F.regexp_extract(fill_null(url, ""), _HOST_AND_PATH, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(fill_null(url, ""), _HOST_AND_PATH, 2)


def host_name(host: ColumnOrName) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::[0-9]*)?\z", "")


def public_suffix(
    name: ColumnOrName, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return the longest compound or country suffix, falling back to the last label. Empty for IP addresses."""
    return F.when(column(name).rlike(_NUMERIC_HOST), "").otherwise(
        _extract_trailing_labels(name, compound_suffixes, 0)
    )


def registered_domain(
    name: ColumnOrName, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return the public suffix plus one label (eTLD+1). IP addresses are returned unchanged."""
    return F.when(column(name).rlike(_NUMERIC_HOST), column(name)).otherwise(
        _extract_trailing_labels(name, compound_suffixes, 1)
    )


def _extract_trailing_labels(
    name: ColumnOrName, compound_suffixes: Collection[str], extra_labels: int
) -> Column:
    country_case = F.when(
        column(name).rlike(_COUNTRY_SUFFIX),
        F.substring_index(name, ".", -2 - extra_labels),
    )
    labels = country_case.otherwise(F.substring_index(name, ".", -1 - extra_labels))
    for depth in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        has_compound_suffix = F.substring_index(name, ".", -depth).isin(
            list(compound_suffixes)
        )
        labels = F.when(
            has_compound_suffix, F.substring_index(name, ".", -depth - extra_labels)
        ).otherwise(labels)
    return labels
