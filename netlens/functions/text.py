"""String predicates and formatting. In this module, "empty" means null or ``''``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column

# Replacements that convert the form encoding of ``url_encode`` to RFC 3986 percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%7E": "~"}


def is_filled(text: ColumnOrName) -> Column:
    """Check whether the string is non-empty. Never returns null."""
    text = column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(column(text), F.lit(""))


def is_true_string(text: ColumnOrName) -> Column:
    """Check whether the string equals ``true``, ignoring case. Never returns null."""
    return F.lower(text).eqNullSafe("true")


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest, unlike ``initcap``, which capitalizes every word."""
    return F.concat(
        F.upper(F.substring(text, 1, 1)), F.lower(F.substr(column(text), F.lit(2)))
    )


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode all characters except ASCII letters, digits and ``-_.~``."""
    encoded = F.url_encode(text)
    for form_token, replacement in _FORM_TO_PERCENT.items():
        encoded = F.replace(encoded, F.lit(form_token), F.lit(replacement))
    return encoded


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Return null if any column is null."""
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )
