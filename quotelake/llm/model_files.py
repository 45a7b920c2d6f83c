"""Numpy arrays kept as files in the cluster's shared folder and memory-mapped by tasks."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np

from quotelake.session import filesystem


def save(path: str, array: np.ndarray) -> None:
    """Write one array; a repeated or parallel attempt replaces the file as a whole."""
    store, inner = filesystem(path)
    part = f"{inner}.{uuid.uuid4().hex}.part"
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(part) as out:
        np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(array))
        out.write(memoryview(np.ascontiguousarray(array)).cast("B"))
    store.move(part, inner)


@lru_cache(maxsize=4096)
def load(path: str) -> np.ndarray:
    """Memory-map one array. From a remote store it is first copied to a file that
    has no name any more once it is mapped, so nothing stays on the machine."""
    store, inner = filesystem(path)
    if store.type_name == "local":
        return np.load(inner, mmap_mode="r")
    with tempfile.TemporaryDirectory() as folder:
        copy = os.path.join(folder, "array.npy")
        with store.open_input_stream(inner) as source, open(copy, "wb") as out:
            while chunk := source.read(16 << 20):
                out.write(chunk)
        return np.load(copy, mmap_mode="r")
