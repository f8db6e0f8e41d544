"""Helpers for operators that run NumPy on Arrow batches in the executors' Python workers."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from feedmill.sources.scratch import Scratch

_shipped_app_ids: set[str] = set()


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on current and future executors, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_module_sources(files("feedmill"), "feedmill"):
            archive.writestr(name, source)
    scratch = Scratch(spark, "library")
    scratch.remove_at_exit()
    target = scratch / "feedmill-workers.zip"
    target.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(target.path)
    _shipped_app_ids.add(sc.applicationId)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices spanning at most ``max_size`` offset units. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts of about ``chunk_bytes`` bytes, to bound worker memory regardless of batch size."""
    return iter_chunks(to_utf8_buffer(texts)[1], chunk_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
