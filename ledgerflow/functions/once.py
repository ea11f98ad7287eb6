"""Values that are computed once per row, however many later steps use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each computed a single time per row.

    Spark merges neighbouring projections and moves filters below them, and
    copies the expressions behind a column wherever it is used. For costly
    ones, such as parsing, the copies take most of the time and can exceed what
    Spark compiles. It copies nothing across a generator, so the finished
    values pass through one that returns exactly one row.
    """
    ready = df.withColumns(columns)
    return ready.select(*df.columns, F.inline(F.array(F.struct(*columns))))
