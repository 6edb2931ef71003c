"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

# Force the _SUCCESS marker that `list_committed_folders` relies on, regardless of cluster config.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_pattern = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_pattern))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Raises if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def glob_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List the paths under `parent` that match a glob pattern, relative to `parent`.

    Paths are fetched from the JVM as a single string to avoid a Py4J round trip per path.
    """
    fs, hadoop_pattern = _resolve_hadoop_path(spark, f"{parent}/{pattern}")
    if not (statuses := fs.globStatus(hadoop_pattern)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
    )


def list_committed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List the names of matching folders in `parent` that contain a `_SUCCESS` marker."""
    return [
        marker.partition("/")[0]
        for marker in glob_paths(spark, parent, f"{pattern}/_SUCCESS")
    ]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file or folder to its final path, publishing it atomically."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


class ManagedFolder:
    """A folder created and owned by this process. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._filesystem, self._hadoop_path = _resolve_hadoop_path(spark, path)
        if self._filesystem.exists(self._hadoop_path):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._filesystem.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._filesystem.deleteOnExit(self._hadoop_path)
