"""Numpy arrays in the cluster's shared folder, for tasks to write and map into memory."""

from __future__ import annotations

import mmap
import os
import uuid
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import SparkSession

from barforge.session import fresh_path


def mounted_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one, as a path that every worker can open.

    Memory mapping needs a file system, so the folder in ``spark.checkpoint.dir``
    must be mounted on all machines; any other store raises ``ValueError``.
    """
    url = urlparse(fresh_path(spark, name))
    if url.scheme not in ("", "file"):
        raise ValueError(f"arrays are memory-mapped, which needs a mounted shared folder, not {url.scheme}://")
    os.makedirs(url.path, exist_ok=True)
    return url.path


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Store an array whole or not at all, so that a repeated or lost task does no harm."""
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, f"{folder}/{name}.npy")


@lru_cache(65_536)
def _layout(path: str) -> tuple[np.dtype, tuple[int, ...], int, str]:
    """Type, shape, first byte and order of an array, read from its header."""
    with open(path, "rb") as f:
        version = np.lib.format.read_magic(f)
        shape, columns_first, kind = np.lib.format.read_array_header_1_0(f) if version == (1, 0) else np.lib.format.read_array_header_2_0(f)
        return kind, shape, f.tell(), "F" if columns_first else "C"


def load(folder: str, name: str) -> np.ndarray:
    """The array as a read-only memory map."""
    path = f"{folder}/{name}.npy"
    kind, shape, start, order = _layout(path)
    with open(path, "rb") as f:
        return np.ndarray(shape, kind, mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ), start, order=order)


@lru_cache(4096)
def mapped(folder: str, name: str) -> np.ndarray:
    """As :func:`load`, but a worker opens each array only once."""
    return load(folder, name)
