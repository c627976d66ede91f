"""Column expressions for extracting download links from index pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    substring_index,
)

# Only lines containing both markers are searched. The pattern matches absolute URLs without trailing punctuation.
ARCHIVE_MARKER = ".zip"
LINK_MARKER = "href="
URL_PATTERN = r"(?i)(?:https?|ftp|file)://[-a-z0-9+&@#/%?=~_|!:,.;]*[-a-z0-9+&@#/%=~_|]"


def extract_download_links(html: Column) -> Column:
    """Extract all absolute URLs from lines that link to an archive, preserving order and duplicates."""
    lines = F.filter(
        split(html, r"[\r\n]"),
        lambda line: line.contains(ARCHIVE_MARKER) & line.contains(LINK_MARKER),
    )
    return regexp_extract_all(array_join(lines, "\n"), lit(URL_PATTERN), 0)


def url_file_name(url: Column) -> Column:
    """Return the last path segment of a URL, undecoded. Empty if the path is missing or has a trailing slash."""
    return substring_index(regexp_extract(url, r"://[^/?#]*+([^?#]*+)", 1), "/", -1)
