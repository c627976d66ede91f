"""One feed of parsed game files per corpus, so that one corpus can lag far behind the other without data loss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tengen import schemas
from tengen.functions import paths
from tengen.operators.parsing import filter_corpus_files, parse
from tengen.operators.sampling import thin
from tengen.sources.locations import Location
from tengen.streaming.feeds import Feed, live_file_tree, stored_feed
from tengen.streaming.runs import StreamRun


def _parse_corpus_feed(feed: Feed, corpus: str, fraction: float) -> Feed:
    def parse_corpus_files(files_df: DataFrame) -> DataFrame:
        parsed_df = parse(
            filter_corpus_files(files_df).filter(paths.corpus(col("path")) == corpus)
        )
        return parsed_df if fraction == 1 else thin(parsed_df, fraction)

    return feed.transform(parse_corpus_files)


def read_corpus_feeds_from_table(
    run: StreamRun, path: str, fraction: float = 1.0
) -> dict[str, Feed]:
    """Return one feed per corpus from a stored files table, sampling approximately ``fraction`` of each."""
    return {
        corpus: _parse_corpus_feed(
            stored_feed(run.spark, path, schemas.FILES), corpus, fraction
        )
        for corpus in paths.CORPORA
    }


def read_corpus_feeds_from_tree(
    run: StreamRun,
    data_root: str,
    fraction: float = 1.0,
    max_files_per_batch: int | None = None,
) -> dict[str, Feed]:
    """Return a live feed for each corpus directory under ``data_root``. Adding a corpus requires a fresh run."""
    feeds = {}
    for corpus in paths.CORPORA:
        if (Location(run.spark, data_root) / corpus).is_folder():
            staging_dir = (run.folder / "swept" / corpus).path
            file_feed = live_file_tree(
                run.spark, data_root, staging_dir, max_files_per_batch, corpus
            )
            feeds[corpus] = _parse_corpus_feed(file_feed, corpus, fraction)
    if not feeds:
        raise FileNotFoundError(
            f"There are no games to follow: neither {' nor '.join(paths.CORPORA)} exists"
        )
    return feeds
