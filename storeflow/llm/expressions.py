"""Column helpers for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    The optimizer inlines a named column's expression into the lambdas that use it, where it would be
    re-evaluated for every element. Binding it as a lambda argument prevents this.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_indices(items: Column) -> Column:
    """Return the zero-based index of each array element."""
    return F.transform(items, lambda _, index: index)
