"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import get_java_class
from pyspark.sql import DataFrame, SparkSession

_FILE_STATUS_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("bytes", pa.int64()), ("modified_ms", pa.int64())]
)
# NUL is a safe separator because it cannot appear in a path.
_SEPARATOR = "\0"


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def is_vacant(self) -> bool:
        """Return whether the path does not exist or is an empty directory."""
        return (
            not self.exists() or not self._fs.listStatusIterator(self._path).hasNext()
        )

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the path is only accessible through Hadoop."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def files(self) -> pa.Table:
        """Recursively list the ``file_path``, ``bytes`` and ``modified_ms`` of all files, including hidden ones.

        Directory entries are fetched one column at a time, so the number of JVM calls does not grow with file count.
        """
        root = self._fs.getFileStatus(self._path)
        if not root.isDirectory():
            return pa.table(
                [
                    [root.getPath().toString()],
                    [root.getLen()],
                    [root.getModificationTime()],
                ],
                schema=_FILE_STATUS_SCHEMA,
            )
        listings, pending_dirs = [], [self._path]
        while pending_dirs:
            statuses = self._fs.listStatus(pending_dirs.pop())
            columns = [
                self._of_each(statuses, getter)
                for getter in ("getPath", "getLen", "getModificationTime")
            ]
            is_dir = (
                self._of_each(statuses, "isDirectory")
                .cast(pa.bool_())
                .to_numpy(zero_copy_only=False)
            )
            listings.append(
                pa.table(columns, _FILE_STATUS_SCHEMA.names)
                .cast(_FILE_STATUS_SCHEMA)
                .filter(~is_dir)
            )
            pending_dirs += [
                statuses[index].getPath() for index in is_dir.nonzero()[0].tolist()
            ]
        return pa.concat_tables(listings)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if there is no match."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file."""
        self._write(self._path, text)

    def publish_text(self, text: str) -> None:
        """Create the file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        self._write(temp_path, text)
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(
                f"another writer has published {self._path.toString()}"
            )

    def change_endings(self, old_suffix: str, new_suffix: str) -> None:
        """Replace the suffix of the part files that Spark has just written to this directory."""
        for status in self._fs.globStatus(self._path.suffix(f"/part-*{old_suffix}")):
            part = status.getPath()
            if not self._fs.rename(
                part,
                self._path.suffix(
                    f"/{part.getName().removesuffix(old_suffix)}{new_suffix}"
                ),
            ):
                raise OSError(f"cannot rename {part.toString()}")

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()

    def remove(self) -> None:
        """Delete the path recursively. Intended only for uniquely named directories created by this run."""
        self._fs.delete(self._path, True)

    def _of_each(self, statuses, getter: str) -> pa.Array:
        """Call a getter on each status, resolving it on ``FileStatus`` as file systems use non-public subclasses."""
        status_class, transformer_class = (
            get_java_class(getattr(self._jvm, f"org.apache.{name}"))
            for name in ("hadoop.fs.FileStatus", "commons.collections4.Transformer")
        )
        invoke = self._jvm.java.lang.invoke
        handle = invoke.MethodHandles.publicLookup().unreflect(
            status_class.getMethod(getter, None)
        )
        return _split(
            _join_java_array(
                self._jvm,
                statuses,
                invoke.MethodHandleProxies.asInterfaceInstance(
                    transformer_class, handle
                ),
            )
        )

    def _write(self, path, text: str) -> None:
        stream = self._fs.create(path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()


def get_input_paths(scan_df: DataFrame) -> pa.Array:
    """Return a DataFrame's input file paths, normalized to match ``HadoopPath.files``."""
    urls = _join_java_array(
        scan_df.sparkSession.sparkContext._jvm, scan_df._jdf.inputFiles()
    )
    return _split(unquote(urls).replace(":///", ":/"))


def _join_java_array(jvm, elements, transformer=None) -> str:
    """Join the elements of a Java array into one string, optionally applying a transformer to each."""
    iterator_utils = getattr(jvm, "org.apache.commons.collections4.IteratorUtils")
    values = iterator_utils.getIterator(elements)
    if transformer is not None:
        values = iterator_utils.transformedIterator(values, transformer)
    return getattr(jvm, "org.apache.commons.lang3.StringUtils").join(values, _SEPARATOR)


def _split(joined: str) -> pa.Array:
    return pa.array(joined.split(_SEPARATOR) if joined else [], pa.string())
