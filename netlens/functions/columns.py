"""Small helpers shared by all expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def recode(
    value: ColumnOrName, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Map codes to values using a small ``mapping``. Unknown and null codes return ``default``."""
    code = column(value)
    (first_code, first_result), *remaining_items = mapping.items()
    result = F.when(code == first_code, first_result)
    for other_code, other_result in remaining_items:
        result = result.when(code == other_code, other_result)
    return result.otherwise(default)
