"""Output locations for query results."""

from pyspark.sql import SparkSession

from tengen.sources.scratch import scratch_dir
from tengen.streaming.runs import StreamRun


def output(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new directory in the shared scratch space."""
    return output_dir or scratch_dir(spark, "output")


def fresh_run(spark: SparkSession, output_dir: str | None) -> StreamRun:
    """Create a streaming run in the output directory, replacing any previous run."""
    return StreamRun(spark, output(spark, output_dir), fresh=True)
