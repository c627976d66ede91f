from collections.abc import Callable, Iterator

import pytest

from tengen.session import settings
from tengen.sources.scratch import CHECKPOINT_SETTING


@pytest.fixture
def scratch_tables(spark, tmp_path_factory) -> Iterator[Callable[[], list[str]]]:
    """Set up an isolated scratch directory and yield a function that lists the name prefixes of its tables."""
    scratch_dir = tmp_path_factory.mktemp("scratch")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_SETTING: str(scratch_dir)}):
            yield lambda: sorted(
                table.name.rpartition("-")[0] for table in scratch_dir.glob("tengen/*")
            )
