"""Utilities for folders and small files on any Hadoop file system, selected by the path's scheme.

spokelake only deletes paths created by the running application, identified by a path component from
:func:`generate_unique_name`. Anything else that must be replaced is moved to a backup folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

_CLAIM_FILE = "claim"
_OWNED_NAMES: set[str] = set()


class FileEntry(NamedTuple):
    """A file, or a folder if ``bytes`` is None. ``modified`` is in epoch milliseconds."""

    name: str
    bytes: int | None = None
    modified: int | None = None


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme, matching Spark's file path format."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def entries(spark: SparkSession, path: str) -> Iterator[FileEntry]:
    """Yield the direct children of ``path`` with pagination. A missing folder yields nothing."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        metadata = (
            ()
            if status.isDirectory()
            else (status.getLen(), status.getModificationTime())
        )
        yield FileEntry(status.getPath().getName(), *metadata)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the non-hidden folders directly under ``path``."""
    folders = (entry.name for entry in entries(spark, path) if entry.bytes is None)
    return sorted(name for name in folders if not is_hidden(name))


def list_file_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the non-hidden files directly under ``path``."""
    files = (entry.name for entry in entries(spark, path) if entry.bytes is not None)
    return sorted(name for name in files if not is_hidden(name))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a schema, to exactly this path."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(data)
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists.

    Assumes a single writer. Use :func:`claim` for concurrent writers.
    """
    if exists(spark, path):
        raise FileExistsError(path)
    temp_path = f"{path.rpartition('/')[0]}/{generate_unique_name('_draft')}"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def claim(spark: SparkSession, path: str, text: str) -> bool:
    """Store ``text`` at ``path`` if it is unclaimed, and return whether the stored text matches.

    The claim is a folder renamed into place. Unlike a file rename, this never overwrites a
    non-empty target, so exactly one concurrent writer wins, provided folder renames are atomic.
    """
    if not exists(spark, path):
        temp_name = generate_unique_name("_draft")
        temp_path = f"{path.rpartition('/')[0]}/{temp_name}"
        write_text(spark, f"{temp_path}/{_CLAIM_FILE}", text)
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        file_system.rename(_get_fs_and_path(spark, temp_path)[1], hadoop_path)
        # If another writer won, the temp folder either stayed in place or moved inside the target.
        for leftover_path in (temp_path, f"{path}/{temp_name}"):
            delete_owned_path(spark, leftover_path)
    return read_claim(spark, path) == text


def read_claim(spark: SparkSession, path: str) -> str:
    return read_text(spark, f"{path}/{_CLAIM_FILE}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, target)
    if file_system.exists(hadoop_path):
        raise FileExistsError(target)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"{source} could not be renamed to {target}")


def move_to_backup(spark: SparkSession, path: str, backup_root: str) -> None:
    """Move ``path``, if it exists, to a new folder under ``backup_root`` so it can be recovered."""
    if exists(spark, path):
        move(
            spark,
            path,
            "/".join([backup_root, uuid.uuid4().hex, *path.split("/")[-2:]]),
        )


def generate_unique_name(prefix: str) -> str:
    """Generate a unique file or folder name and register it as owned by this application."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    _OWNED_NAMES.add(name)
    return name


def is_owned_path(path: str) -> bool:
    """Return whether ``path`` or one of its ancestors was created by this application."""
    path_parts = path.split("/")
    return ".." not in path_parts and not _OWNED_NAMES.isdisjoint(path_parts)


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder owned by this application; raise ``PermissionError`` otherwise."""
    if not is_owned_path(path):
        raise PermissionError(f"{path} was not made by this application")
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)
