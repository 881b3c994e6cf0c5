"""Named arrays in one file of a shared folder, written and memory-mapped by tasks."""

import mmap
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from crawlframe.llm.arrays import to_lists


def save_arrays(arrays: Mapping[str, np.ndarray | pa.Array], uri: str) -> None:
    """Write an Arrow file. It takes its name only once it is whole, so a lost or repeated task does no harm."""
    record = pa.record_batch(
        {name: to_lists([0, len(values)], values) for name, values in arrays.items()}
    )
    files, path = _locate(uri)
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    with files.open_output_stream(draft) as sink, pa.ipc.new_file(
        sink, record.schema
    ) as writer:
        writer.write(record)
    files.move(draft, path)


@contextmanager
def mapped_arrays(uri: str) -> Iterator[dict[str, np.ndarray | pa.Array]]:
    """The arrays as views of the memory-mapped file: NumPy's for numbers, and Arrow's for texts.

    A remote file can't be mapped, so it is read whole into an anonymous map.
    """
    files, path = _locate(uri)
    with (
        pa.memory_map(path)
        if isinstance(files, LocalFileSystem)
        else _read_into_buffer(files, path)
    ) as source:
        record = pa.ipc.open_file(source).get_batch(0)
        arrays = {name: record[name].values for name in record.schema.names}
        yield {
            name: own.to_numpy() if pa.types.is_primitive(own.type) else own
            for name, own in arrays.items()
        }


def _read_into_buffer(files: FileSystem, path: str) -> pa.BufferReader:
    with files.open_input_file(path) as remote:
        pages = mmap.mmap(-1, remote.size())
        remote.readinto(pages)
    return pa.BufferReader(pa.py_buffer(pages))


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
