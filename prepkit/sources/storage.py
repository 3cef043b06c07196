"""Small file-system helpers over pyarrow's file systems (local, HDFS, S3, GCS URIs).

Tasks may read and write single files by their exact path; the driver only lists, moves and
writes markers."""

from __future__ import annotations

import fnmatch
import posixpath

from pyarrow import fs as pafs


def resolve(uri: str):
    """``(filesystem, path)`` for a URI or a plain local path."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)


def join(uri: str, *parts: str) -> str:
    return posixpath.join(uri.rstrip("/"), *parts)


def list_names(uri: str, pattern: str = "*", dirs: bool = False) -> list[str]:
    """Base names directly under ``uri`` matching ``pattern`` (files, or folders if ``dirs``)."""
    filesystem, path = resolve(uri)
    info = filesystem.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        return []
    wanted = pafs.FileType.Directory if dirs else pafs.FileType.File
    entries = filesystem.get_file_info(pafs.FileSelector(path, recursive=False))
    return sorted(e.base_name for e in entries if e.type == wanted and fnmatch.fnmatchcase(e.base_name, pattern))


def exists(uri: str) -> bool:
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def make_dirs(uri: str) -> None:
    filesystem, path = resolve(uri)
    filesystem.create_dir(path, recursive=True)


def move(src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; a missing source counts as already moved (returns False)."""
    filesystem, s = resolve(src)
    _, d = resolve(dst)
    if filesystem.get_file_info(s).type == pafs.FileType.NotFound:
        return False
    filesystem.create_dir(posixpath.dirname(d), recursive=True)
    filesystem.move(s, d)
    return True


def write_marker(uri: str, text: str = "") -> None:
    """Write a small marker file atomically (write a temporary name, then rename)."""
    write_bytes(uri, text.encode("utf-8"))


def write_bytes(uri: str, content: bytes) -> None:
    """Write one file atomically, creating its folder."""
    filesystem, path = resolve(uri)
    filesystem.create_dir(posixpath.dirname(path), recursive=True)
    tmp = path + ".tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write(content)
    filesystem.move(tmp, path)


def read_text(uri: str) -> str:
    filesystem, path = resolve(uri)
    with filesystem.open_input_stream(path) as src:
        return src.read().decode("utf-8")


def read_bytes(uri: str) -> bytes:
    filesystem, path = resolve(uri)
    with filesystem.open_input_stream(path) as src:
        return src.read()
