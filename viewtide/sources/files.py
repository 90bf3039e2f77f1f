"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_max_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the lexicographically last path matching a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def list_folders_with_marker(
    spark: SparkSession, pattern: str, marker: str
) -> list[str]:
    """Return the sorted names of the folders that match a glob pattern and contain a file named ``marker``."""
    fs, hadoop_path = _resolve(spark, f"{pattern}/{marker}")
    return sorted(
        status.getPath().getParent().getName() for status in fs.globStatus(hadoop_path)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises ``FileExistsError`` instead of overwriting an existing target."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the file already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small binary file. Fails if the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class TemporaryFolder:
    """A temporary folder created under ``parent``, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/viewtide-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove_entry(self, name: str) -> None:
        self._system.delete(self._location.suffix(f"/{name}"), True)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
