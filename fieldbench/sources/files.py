"""Read directories of raw files as DataFrames and manage small files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", str(path))


def read_landing_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively read the non-empty files under ``path`` into the ``landing_files`` schema, with relative paths.

    If ``path`` is a single file, its file name is used as the relative path.
    """
    files_df = spark.read.format("binaryFile").load(
        escape_glob_path(path), recursiveFileLookup=True, pathGlobFilter=pattern
    )
    relative_path = Folder(spark, path).relative(F.col("path"))
    arrived_at = F.col("modificationTime").cast("timestamp_ntz")
    return files_df.select(
        relative_path.alias("file_path"),
        arrived_at.alias("arrived_at"),
        F.col("content").alias("file_bytes"),
    )


def rename_part_files(spark: SparkSession, path: str, file_name: str) -> None:
    """Rename the single part file in ``path``, or in each of its partition directories, to ``file_name``."""
    folder = Folder(spark, path)
    for child in folder.children(""):
        if "=" in child:
            (part_file,) = folder.children(child)
            folder.rename(f"{child}/{part_file}", f"{child}/{file_name}")
        else:
            folder.rename(child, file_name)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. File names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def url(self) -> str:
        """Return the directory's fully qualified URI, which is the prefix of the file paths Spark reports."""
        return self._files.makeQualified(self._locate("")).toString()

    def relative(self, url: Column) -> Column:
        """Convert a file URI to a path relative to this directory, or to its file name if the two are the same path."""
        relative_path = F.substr(url, F.lit(len(self.url()) + 2))
        return F.when(relative_path == "", F.substring_index(url, "/", -1)).otherwise(
            relative_path
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def children(self, name: str) -> list[str]:
        """List a subdirectory in sorted order, skipping hidden and marker files. Return [] if it doesn't exist."""
        if not self.exists(name):
            return []
        child_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )
        return sorted(
            child for child in child_names if not child.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._files.create(self._locate(name), False)) as stream:
            stream.write(text.encode())

    def publish(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.create(temp_name, text)
        self.rename(temp_name, name)

    def copy(self, name: str, target: Folder) -> None:
        """Copy a small file or subdirectory to ``target``, where it must not already exist."""
        source_path = self._locate(name)
        target_path = target._locate(name)
        self._hadoop.FileUtil.copy(
            self._files,
            source_path,
            target._files,
            target_path,
            False,
            False,
            self._files.getConf(),
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.exists(new_name) or not self._files.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise OSError(f"Cannot rename {self.path_of(name)} to {new_name}.")

    def _locate(self, name: str):
        return self._hadoop.Path(self.path_of(name))
