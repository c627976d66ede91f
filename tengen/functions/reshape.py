"""Wide-to-long reshaping."""

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import lit, stack


def unpivot_rows(
    columns: Sequence[str], rows: Iterable[Sequence[Column | str | int | None]]
) -> Column:
    """Build a generator expression that emits ``rows`` with the given column names, like a multi-value ``unpivot``.

    Values that are not ``Column`` objects are treated as literals.
    """
    values = [lit(value) for value in chain.from_iterable(rows)]
    return stack(lit(len(values) // len(columns)), *values).alias(*columns)
