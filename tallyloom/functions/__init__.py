"""Column-expression building blocks shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` made of Spark
built-ins, so it runs inside whole-stage code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col
