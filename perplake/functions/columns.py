"""Shared helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, create_map, explode, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def switch(key: ColumnOrName, cases: Mapping[str, object]) -> Column:
    """Look up the column or literal for each row's key in ``cases``; null if there is no match."""
    return create_map(*[lit(part) for case in cases.items() for part in case])[
        as_column(key)
    ]


def explode_literals(values: Iterable[object]) -> Column:
    """Explode a small list of literals into one row per value."""
    return explode(array(*[lit(value) for value in values]))
