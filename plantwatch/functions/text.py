"""Text normalisation for identifiers and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalised(column: Column | str) -> Column:
    """Trim surrounding spaces and upper-case, so that ``' eq-01 '`` matches ``EQ-01``.

    NULL stays NULL. Only the space character is trimmed, as Spark's ``trim`` does.
    """
    return F.upper(F.trim(F.col(column) if isinstance(column, str) else column))
