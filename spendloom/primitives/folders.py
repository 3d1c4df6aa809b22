"""Folder operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, octet_length, regexp_count

# Characters that Spark escapes as %XX in partition folder names.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_SAFE_VALUE_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")

# Maximum folder name length on common file systems.
MAX_NAME_BYTES = 255


def is_valid_partition_value(column: str) -> Column:
    """Return a predicate for values that fit in a partition folder name once escaped and contain no NUL character."""
    escape_count = regexp_count(column, lit(_ESCAPED_CHARS_PATTERN.pattern))
    return (
        len(column) + 1 + octet_length(column) + 2 * escape_count <= MAX_NAME_BYTES
    ) & ~col(column).contains("\0")


@dataclass(frozen=True)
class Folder:
    """A folder at a local path or a URI such as `s3a://` or `hdfs://`. It does not have to exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def partition(self, **values: str) -> "Folder":
        """Return the partition subfolder for the given non-empty values of the leading partition columns."""
        escaped = {
            name: _ESCAPED_CHARS_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value
            )
            for name, value in values.items()
        }
        return self / "/".join(f"{name}={value}" for name, value in escaped.items())

    def partitions_among(
        self, values_by_column: Mapping[str, Collection[str] | None]
    ) -> "Folder":
        """Return a glob for partitions with the given values. A column with no values or an unsafe value uses `*`."""

        def to_glob(values: Collection[str] | None) -> str:
            return (
                "{" + ",".join(values) + "}"
                if values and all(map(_SAFE_VALUE_PATTERN.fullmatch, values))
                else "*"
            )

        return self / "/".join(
            f"{name}={to_glob(values)}" for name, values in values_by_column.items()
        )

    def matches_any(self) -> bool:
        """Return whether the path, interpreted as a glob, has any matches."""
        file_system, path = self._resolve()
        return bool(file_system.globStatus(path))

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, which resolves the same way on every machine."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def names(self) -> Iterator[str]:
        """Yield the names of the folder's entries, or nothing if it does not exist."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            for entry in file_system.listStatus(path):
                yield entry.getPath().getName()

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        file_system, path = (self / name)._resolve()
        file_system.createNewFile(path)

    def is_marked(self, name: str) -> bool:
        """Return whether the folder contains the given marker file."""
        return (self / name).exists()

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder without creating it."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)


class OwnFolder(Folder):
    """A folder named and written by the current run. Only these folders can be deleted."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
