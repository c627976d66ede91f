"""Console output. Intended only for summaries of a few lines per dataset, or per dataset and hour."""

from itertools import islice

from pyspark.sql import DataFrame

_LINES_PER_WRITE = 1000


def print_lines(df: DataFrame) -> None:
    """Print the ``line`` column, fetching one partition at a time."""
    lines = (
        row[0] for row in df.select("line").toLocalIterator(prefetchPartitions=True)
    )
    while chunk := list(islice(lines, _LINES_PER_WRITE)):
        print("\n".join(chunk))
