"""Extract ZIP archives into DataFrames of files. Each archive is extracted in memory by the task that read it."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, length, lit, when

from tengen.functions.paths import archive_folder
from tengen.session import register_pickle_by_value

register_pickle_by_value(__name__)

SOUND = "sound_archive"
DAMAGED = "damaged_archive"
UNSUPPORTED = "unsupported_archive"
MEMBER, UNSAFE = "member", "unsafe_entry"

_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_READ_BYTES = 1 << 20
# Maximum content buffered per archive between verification and output. Entries that don't fit are decompressed twice.
_MAX_BUFFERED_BYTES = 128 << 20
_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 10_000

# Exceptions raised by zipfile and its decompressors on corrupt input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_Entry = tuple[str, str | None, bytes | None]


def _read_verified_contents(archive: zipfile.ZipFile) -> dict[zipfile.ZipInfo, bytes]:
    """Verify every entry's checksum, including shadowed duplicates, and return the contents that fit the buffer."""
    buffered = {}
    remaining_bytes = _MAX_BUFFERED_BYTES
    for info in archive.infolist():
        if info.flag_bits & _ENCRYPTED_FLAG:
            raise NotImplementedError("encrypted entry")
        with archive.open(info) as entry:
            if info.file_size <= remaining_bytes:
                buffered[info], remaining_bytes = (
                    entry.read(),
                    remaining_bytes - info.file_size,
                )
            while entry.read(_READ_BYTES):
                pass
    return buffered


def _decode_entry_name(info: zipfile.ZipInfo) -> str:
    """Decode the entry name as UTF-8, which many ZIP tools write without setting the UTF-8 flag."""
    has_utf8_flag = info.flag_bits & _UTF8_FLAG
    return (
        info.orig_filename
        if has_utf8_flag
        else info.orig_filename.encode("cp437").decode(errors="backslashreplace")
    )


def _entries(content: bytes | None) -> Iterator[_Entry]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        buffered = _read_verified_contents(archive)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield (
            UNSUPPORTED if isinstance(error, NotImplementedError) else DAMAGED
        ), None, None
        return
    yield SOUND, None, None
    for name, info in {
        _decode_entry_name(info): info for info in archive.infolist()
    }.items():
        if name.startswith("/") or ".." in name.split("/"):
            yield UNSAFE, name, None
        elif not name.endswith("/"):
            yield MEMBER, name, (
                buffered.pop(info) if info in buffered else archive.read(info)
            )


def _build_entry_batch(
    archive_batch: pa.RecordBatch, entries: list[tuple[int, *_Entry]]
) -> pa.RecordBatch:
    row_indices, kinds, names, contents = zip(*entries)
    return (
        archive_batch.drop_columns("content")
        .take(pa.array(row_indices))
        .append_column("kind", pa.array(kinds, pa.string()))
        .append_column("entry", pa.array(names, pa.string()))
        .append_column("content", pa.array(contents, pa.binary()))
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive_batch in batches:
        pending, n_bytes = [], 0
        for row_index, archive_content in enumerate(archive_batch["content"]):
            for kind, name, content in _entries(archive_content.as_py()):
                pending.append((row_index, kind, name, content))
                n_bytes += len(content or b"")
                if n_bytes >= _BATCH_BYTES or len(pending) >= _BATCH_ROWS:
                    yield _build_entry_batch(archive_batch, pending)
                    pending, n_bytes = [], 0
        if pending:
            yield _build_entry_batch(archive_batch, pending)


def unpack(archives_df: DataFrame) -> DataFrame:
    """Extract archives into rows of ``(archive_name, modification_time, kind, entry, content, path, size_bytes)``.

    Each archive produces one status row: ``SOUND``, ``DAMAGED``, or ``UNSUPPORTED`` if it is encrypted or uses a
    compression method that Python lacks (such as Deflate64). A valid archive also produces a ``MEMBER`` row per file,
    with its path relative to the data root, and an ``UNSAFE`` row per entry with an absolute path or path traversal.
    Entries are deduplicated by name, keeping the last. Output is emitted in small batches regardless of archive size.
    """
    entries_df = archives_df.select(
        "archive_name", "modification_time", "content"
    ).mapInArrow(
        _unpack_batches,
        "archive_name string, modification_time timestamp, kind string, entry string, content binary",
    )
    path = concat(archive_folder(col("archive_name")), lit("/"), "entry")
    return entries_df.withColumns(
        {
            "path": when(col("kind") == MEMBER, path),
            "size_bytes": length("content").cast("long"),
        }
    )
