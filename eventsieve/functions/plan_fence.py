"""Keep expensive columns computed once.

Catalyst pushes a filter below the projection that defines the filtered
column by copying the column's expression into the filter. For a column such
as ``reason``, which parses JSON, that parses every message twice. Passing
the row through a one-element generator (``inline(array(struct(...)))``)
gives the optimizer nothing it may copy: filters on the produced columns
stay above it, and the parse runs once. The generator is narrow, keeps
whole-stage code generation and works on streams as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Same rows and columns; later filters cannot re-evaluate the columns."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(F.inline(F.array(F.struct(*cols))))
