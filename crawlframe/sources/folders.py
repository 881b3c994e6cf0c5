"""Scratch folders, output paths and marker files on the cluster's shared file system."""

import tempfile
import uuid
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Format of the run timestamp in output names: YYYYMMDD_HHMMSS.
STAMP_FORMAT = "%Y%m%d_%H%M%S"

_OWN_SCRATCH_FOLDERS: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session runs in local mode."""
    if configured_folder := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return configured_folder
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crawlframe-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a new, empty folder under the shared folder. It is removed when the application exits."""
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _OWN_SCRATCH_FOLDERS.add(folder)
    return folder


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``scratch_folder`` created in this run. Any other path raises ``KeyError``."""
    _OWN_SCRATCH_FOLDERS.remove(folder)
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark)}/outputs/{job_name}-{uuid.uuid4().hex}"
    )


def format_run_stamp(run_time: datetime | None = None) -> str:
    """Format ``run_time`` (default: now) as a UTC timestamp for output names. Naive datetimes are treated as UTC."""
    timestamp = run_time or datetime.now(UTC)
    return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).strftime(
        STAMP_FORMAT
    )


def qualify_uri(spark: SparkSession, location: str, encoded: bool = True) -> str:
    """Qualify a location with Spark's default scheme, host and working directory, optionally percent-encoding it."""
    fs, path = _get_fs_and_path(spark, location)
    qualified = fs.makeQualified(path)
    return qualified.toUri().toASCIIString() if encoded else qualified.toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, path = _get_fs_and_path(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def require_replaceable(
    spark: SparkSession, folder: str, allowed_prefixes: tuple[str, ...] = ("part-",)
) -> None:
    """Raise ``FileExistsError`` unless the folder is missing or every entry starts with ``_`` or an allowed prefix."""
    unexpected = [
        name
        for name in list_folder(spark, folder)
        if not name.startswith((*allowed_prefixes, "_"))
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} holds {unexpected[0]}, so it isn't an earlier output that may be replaced."
        )


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it doesn't exist, so that a table with no files reads as empty."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def create_marker(spark: SparkSession, marker: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, path = _get_fs_and_path(spark, marker)
    _, temp_path = _get_fs_and_path(
        spark, f"{marker.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"Another writer has created {marker}.")


def read_marker(spark: SparkSession, marker: str) -> str:
    """Read the contents of a marker file."""
    fs, path = _get_fs_and_path(spark, marker)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted marker names in a folder, excluding temporary files left by interrupted writers."""
    return [name for name in list_folder(spark, folder) if not name.startswith("_")]


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return a location's Hadoop ``FileSystem`` and ``Path`` via the JVM, as PySpark has no API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
