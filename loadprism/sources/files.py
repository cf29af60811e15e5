"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import contextlib
import functools
import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

#: Options for file streams, which by default silently skip files over a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@functools.lru_cache(maxsize=32)
def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _location(spark: SparkSession, path: str):
    return _java_class(spark, "org.apache.hadoop.fs.Path")(path)


@functools.lru_cache(maxsize=32)
def _file_system(spark: SparkSession, root: str):
    return _location(spark, root).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def _resolve(spark: SparkSession, path: str):
    scheme_and_host = re.match(r"([\w+.-]+:(//[^/]*|(?=/)))?", path)[0]
    return _file_system(spark, f"{scheme_and_host}/"), _location(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without the scheme and host."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def literal(path: str) -> str:
    """Escape a path so that readers don't treat ``*``, ``?`` or brackets in it as glob wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_any_of(numbers: Iterable[int]) -> str:
    """Build a glob pattern that matches any of the numbers."""
    return "{" + ",".join(map(str, numbers)) + "}"


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    if not statuses:
        return []
    # Fetch all paths as one "{path,path}" string, because fetching them individually costs several JVM calls each.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return re.split(f",(?={re.escape(joined_paths.partition(':')[0])}:/)", joined_paths)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return _extract_paths(spark, file_system.globStatus(hadoop_path))


def walk(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the full path of every file, including the hidden and empty ones that Spark's listing skips."""
    file_system, hadoop_path = _resolve(spark, folder)
    statuses = file_system.listStatus(hadoop_path)
    for path, status in zip(_extract_paths(spark, statuses), statuses):
        yield from walk(spark, path) if status.isDirectory() else [path]


def scan_partitions(
    spark: SparkSession, root: str, folders: Sequence[str], schema: str, **options: str
) -> DataFrame:
    """Read zero or more partition folders under ``root`` as one DataFrame. ``format`` defaults to Parquet."""
    if not folders:
        return spark.read.schema(schema).parquet()
    return spark.read.load(
        [*map(literal, folders)],
        schema=schema,
        basePath=root,
        **({"format": "parquet"} | options),
    )


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system, which may or may not be a shared mount."""
    file_system, _ = _resolve(spark, path)
    return file_system.getUri().getScheme() == "file"


def hides_non_ascii_names(spark: SparkSession, folder: str) -> bool:
    """Return whether the JVM can't see non-ASCII file names in the folder, as on a local disk with the POSIX locale."""
    is_local = is_on_local_disk(spark, folder)
    return is_local and spark._jvm.System.getProperty("sun.jnu.encoding") in (
        "ANSI_X3.4-1968",
        "US-ASCII",
    )


def get_file_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file and its parent folders. Return False if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.createNewFile(hadoop_path)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file and its parent folders. The file must not already exist."""
    file_system, hadoop_path = _resolve(spark, path)
    with contextlib.closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    file_system, target_path = _resolve(spark, new_path)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _location(spark, path), target_path
    ):
        raise OSError(f"cannot move {path} to {new_path}")


class TemporaryFolder:
    """A newly created folder that is deleted when the application exits, or earlier by calling ``remove``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve(spark, path)
        if self._file_system.exists(self._location) or not self._file_system.mkdirs(
            self._location
        ):
            raise OSError(f"cannot create a new folder at {path}")
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
