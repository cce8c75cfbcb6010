"""Helpers for validating and projecting rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def violated_rules(rules: dict[str, Column]) -> Column:
    """Return the names of the rules whose condition is true. Null is not a violation."""
    names = [
        F.when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    ]
    return F.array_remove(F.array(*names), "")


def pushdown_barrier(*columns: Column | str) -> Column:
    """Project expensive named ``columns`` so that downstream filters do not recompute them.

    Predicate pushdown through a projection inlines an expression once per reference. Spark does
    not push filters on a generator's output below the generator.
    """
    return F.inline(F.array(F.struct(*columns)))
