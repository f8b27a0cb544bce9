"""Executor-side functions that list, read, write and checksum landing objects.

Spark's built-in file sources are unsuitable here. They centralize file listing, skip names that start with a dot
or an underscore, and cannot write a file under a given name.

Each task function takes the landing root and one partition's Arrow batches, as passed by ``mapInArrow``, and
holds at most one chunk of a file in memory.
"""

import codecs
import hashlib
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

LISTING_SCHEMA = pa.schema(
    {
        "object_path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
    }
)
DIGESTS_SCHEMA = pa.schema(
    {"object_path": pa.string(), "size_bytes": pa.int64(), "md5": pa.string()}
)
LINES_SCHEMA = pa.schema(
    {"object_path": pa.string(), "block": pa.int64(), "lines": pa.list_(pa.binary())}
)
ENTRIES_SCHEMA = pa.schema({"entry": pa.string()})
WRITTEN_PATHS_SCHEMA = pa.schema({"object_path": pa.string()})

# Writes are staged here, outside every feed's folder, so that loaders never see a partially written object.
INCOMING_FOLDER = "_incoming"

# Escapes for segments that are valid in an object key but not in a path under the root.
_SEGMENT_ESCAPES = {"": "%empty", ".": "%dot", "..": "%dotdot"}
_SEGMENT_UNESCAPES = {escaped: segment for segment, escaped in _SEGMENT_ESCAPES.items()}

_READ_BYTES = 4 << 20
_PEEK_BYTES = 64 << 10
_BATCH_ROWS = 10_000


def list_entries(root: str, folders: Batches) -> Batches:
    """List the direct children of each folder ``entry``."""
    filesystem, base_path = _open_store(root)
    entry_infos = (
        filesystem.get_file_info(f"{base_path}/{row['entry']}".rstrip("/"))
        for row in _iter_rows(folders)
    )
    listings = (
        filesystem.get_file_info(fs.FileSelector(info.path))
        for info in entry_infos
        if info.type == fs.FileType.Directory
    )
    return _to_record_batches(
        (
            (info.path[len(base_path) + 1 :],)
            for listing in listings
            for info in listing
        ),
        ENTRIES_SCHEMA,
    )


def list_files(root: str, entries: Batches) -> Batches:
    """List each ``entry`` that is a file, and recursively list the files under each one that is a folder."""
    filesystem, base_path = _open_store(root)

    def expand_entry(info: fs.FileInfo) -> list[fs.FileInfo]:
        is_folder = info.type == fs.FileType.Directory
        return (
            filesystem.get_file_info(fs.FileSelector(info.path, recursive=True))
            if is_folder
            else [info]
        )

    entry_infos = (
        filesystem.get_file_info(f"{base_path}/{row['entry']}")
        for row in _iter_rows(entries)
    )
    return _to_listing_batches(
        base_path, (file for info in entry_infos for file in expand_entry(info))
    )


def look_up(root: str, paths: Batches) -> Batches:
    """Return file metadata for the given paths, skipping any that are missing or are not files."""
    filesystem, base_path = _open_store(root)
    return _to_listing_batches(
        base_path,
        (
            filesystem.get_file_info(_to_storage_path(base_path, row["object_path"]))
            for row in _iter_rows(paths)
        ),
    )


def digest(root: str, paths: Batches) -> Batches:
    """Compute the size and MD5 checksum of each file."""
    filesystem, base_path = _open_store(root)

    def compute_digest(path: str) -> tuple[str, int, str]:
        size_bytes = 0
        md5 = hashlib.md5(usedforsecurity=False)
        with filesystem.open_input_stream(
            _to_storage_path(base_path, path), compression=None
        ) as stream:
            while chunk := stream.read(_READ_BYTES):
                size_bytes += len(chunk)
                md5.update(chunk)
        return path, size_bytes, md5.hexdigest()

    return _to_record_batches(
        (compute_digest(row["object_path"]) for row in _iter_rows(paths)),
        DIGESTS_SCHEMA,
    )


def read_lines(root: str, blocks: Batches) -> Batches:
    """Read the lines that start in each byte range ``[block, block_end)``. A null ``block_end`` means end of file.

    Lines are returned in order, a few megabytes per row, with line feeds and the file's byte order mark removed.
    """
    filesystem, base_path = _open_store(root)
    for row in _iter_rows(blocks):
        with filesystem.open_input_file(
            _to_storage_path(base_path, row["object_path"])
        ) as file:
            offset, block_end = _find_line_start(file, row["block"]), _find_line_start(
                file, row["block_end"] or file.size()
            )
            while offset < block_end:
                chunk_end = (
                    _find_line_start(file, offset + _READ_BYTES)
                    if offset + _READ_BYTES < block_end
                    else block_end
                )
                chunk = file.read_at(chunk_end - offset, offset).removeprefix(
                    b"" if offset else codecs.BOM_UTF8
                )
                lines = pc.split_pattern(pa.array([chunk.removesuffix(b"\n")]), b"\n")
                yield pa.record_batch(
                    [[row["object_path"]], [row["block"]], lines], schema=LINES_SCHEMA
                )
                offset = chunk_end


def write(root: str, chunks: Batches) -> Batches:
    """Write one file per ``object_path`` from its consecutive ``content`` chunks.

    Each file is staged and moved into place only when complete, so task retries are safe.
    """
    filesystem, base_path = _open_store(root)

    def write_file(path: str, file_chunks: Iterable[dict]) -> tuple[str]:
        temp_path = f"{base_path}/{INCOMING_FOLDER}/{uuid.uuid4().hex}"
        target_path = _to_storage_path(base_path, path)
        filesystem.create_dir(posixpath.dirname(temp_path))
        filesystem.create_dir(posixpath.dirname(target_path))
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in file_chunks:
                stream.write(chunk["content"])
        filesystem.move(temp_path, target_path)
        return (path,)

    chunks_by_path = groupby(_iter_rows(chunks), key=lambda row: row["object_path"])
    return _to_record_batches(
        (write_file(path, file_chunks) for path, file_chunks in chunks_by_path),
        WRITTEN_PATHS_SCHEMA,
    )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first line that starts at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        lookahead = file.read_at(_PEEK_BYTES, offset - 1)
        if b"\n" in lookahead:
            return offset + lookahead.index(b"\n")
        offset += _PEEK_BYTES
    return min(offset, file.size())


def _open_store(root: str) -> tuple[fs.FileSystem, str]:
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))


def _to_storage_path(base_path: str, object_path: str) -> str:
    return "/".join(
        [
            base_path,
            *(
                _SEGMENT_ESCAPES.get(segment, segment)
                for segment in object_path.split("/")
            ),
        ]
    )


def _to_object_path(base_path: str, storage_path: str) -> str:
    return "/".join(
        _SEGMENT_UNESCAPES.get(segment, segment)
        for segment in storage_path[len(base_path) + 1 :].split("/")
    )


def _to_listing_batches(base_path: str, found: Iterable[fs.FileInfo]) -> Batches:
    files = (
        (_to_object_path(base_path, info.path), info.mtime_ns // 1_000, info.size)
        for info in found
        if info.is_file
    )
    return _to_record_batches(files, LISTING_SCHEMA)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )
