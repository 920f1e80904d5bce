"""An optimizer fence for columns built from many shared intermediate columns.

Catalyst pushes filters through projections by substituting each column with
the expression that defines it.  For a column that refers to its inputs
several times, and whose inputs do the same (the envelope decoder is such a
column), substitution copies every shared input into each place it is used,
so a filter placed after the decoder would re-run the JSON work many times
per row.  A non-deterministic expression stops that: Spark neither pushes
filters through a projection holding one nor inlines it into later
projections, so the fenced column and everything below it is evaluated
once per row.  ``spark_partition_id()`` is the cheapest such expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(c: Column) -> Column:
    """``c`` unchanged, but computed exactly once per row (see module doc)."""
    return F.when(F.spark_partition_id() >= F.lit(0), c)
