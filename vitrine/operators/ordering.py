"""Explicit row orders.

An order is a list of ``(column, ascending)`` pairs; nulls always sort after
values in the stated direction.  Spark tables have no row order of their own,
so every "first" or "latest" in the library names one of these, ending in
columns that make ties repeatable.
"""

from __future__ import annotations

from pyspark.sql import functions as F


def sort_exprs(order, reverse: bool = False):
    """Sort expressions for an order, or for its exact reverse."""
    out = []
    for name, ascending in order:
        col = F.col(name)
        if not reverse:
            out.append(col.asc_nulls_last() if ascending else col.desc_nulls_last())
        else:
            out.append(col.desc_nulls_first() if ascending else col.asc_nulls_first())
    return out
