"""File utilities built on Hadoop's FileSystem API, so they access the same storage as Spark's readers."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_data_files(spark: SparkSession, path: str, name_pattern: str = "*") -> int:
    """Recursively count the data files at a path whose names match the pattern."""
    return spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=name_pattern
    ).count()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(
            json.dumps(content, indent=2, ensure_ascii=False, default=str).encode()
        )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_fs_and_path(spark, target)[1]
    ):
        raise FileExistsError(f"could not rename {source} to {target}")


class ManagedFolder:
    """A uniquely named folder created by this process. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_child(self, relative_path: str) -> None:
        """Delete a subfolder written by this process."""
        self._system.delete(self._location.suffix(f"/{relative_path}"), True)

    def remove_at_exit(self) -> None:
        """Delete the folder and its contents when the application exits."""
        self._system.deleteOnExit(self._location)
