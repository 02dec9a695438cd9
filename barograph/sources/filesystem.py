"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they support every URI scheme that Spark can read.
Directories created here are tracked, and only those can be deleted: data written by an earlier
run or another process is never removed.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetching one joined string over Py4J is much faster than fetching thousands of JVM objects.
    statuses = fs.listStatus(hadoop_path)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _java_class(spark, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        paths
    )
    return sorted(
        path.rpartition("/")[2] for path in listing.mkString("\0").split("\0") if path
    )


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Adapt ``path`` for a file stream source: a directory is unchanged, a file becomes a glob."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path
    parent, separator, name = path.rpartition("/")
    escaped_name = re.sub(r"([\\{}\[\]*?,])", r"\\\1", name)
    return f"{parent}{separator}{{{escaped_name}}}"


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record completion."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def run_once(spark: SparkSession, marker: str, action: Callable[[], None]) -> None:
    """Run ``action`` and create the ``marker`` file, unless the marker already exists."""
    if not exists(spark, marker):
        action()
        mark(spark, marker)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory owned by this run. The path must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    _made_in_this_run.add(path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging directory hidden from readers of ``parent``, and delete it on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    create_folder(spark, path)
    try:
        yield path
    finally:
        remove_owned_folders(spark, [path])


def put_in_place(spark: SparkSession, staging: str, name: str, path: str) -> None:
    """Commit a staged directory by renaming it to ``path``, which must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    if staging not in _made_in_this_run:
        raise ValueError(f"{staging} is not a staging folder of this run")
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_resolve(spark, f"{staging}/{name}")[1], hadoop_path):
        raise OSError(f"could not move a staged folder to {path}")
    _made_in_this_run.add(path)


def write_once(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging path and commit the output, unless the target already exists."""
    if not exists(spark, f"{parent}/{name}"):
        with staging_folder(spark, parent) as staging:
            write(f"{staging}/{name}")
            put_in_place(spark, staging, name, f"{parent}/{name}")


def remove_owned_folders(
    spark: SparkSession, folders: Iterable[str], with_content: bool = True
) -> None:
    """Delete the given directories, skipping any that this run did not create."""
    for path in _made_in_this_run.intersection(folders):
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, with_content)
        _made_in_this_run.discard(path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
