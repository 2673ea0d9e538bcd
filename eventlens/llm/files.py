"""Streams to files in the shared folder, on any file system that pyarrow reaches."""

from __future__ import annotations

import os

from pyarrow import fs


def _at(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local paths as file:/folder; the URI standard wants file:///folder
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def open_write(path: str):
    system, name = _at(path)
    system.create_dir(os.path.dirname(name), recursive=True)
    return system.open_output_stream(name, compression=None)


def open_read(path: str):
    system, name = _at(path)
    return system.open_input_file(name)
