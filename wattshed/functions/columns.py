"""The ``ColumnOrName`` type alias and general-purpose column helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_longer_than(text: ColumnOrName, limit: int) -> Column:
    """Check whether ``text`` exceeds ``limit`` code points, short-circuiting on its byte length."""
    return (F.octet_length(text) > limit) & (F.length(text) > limit)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the true conditions. Avoids ``array_compact``, which disables codegen."""
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names, F.lit("")), "")
