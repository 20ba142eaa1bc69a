"""Hadoop FileSystem helpers that work on any storage Spark can access."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the scheme, as reported by file scans."""
        return self._store.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the names of the directory's direct children."""
        if not self._store.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._store.listStatus(self._path)
        ]

    def size_bytes(self, name: str) -> int:
        """Return the total size of all files under the direct child ``name``."""
        return self._store.getContentSummary(
            self._new_path(self._path, name)
        ).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a direct child. Fails if ``new_name`` already exists."""
        source, target = (
            self._new_path(self._path, child) for child in (name, new_name)
        )
        if self._store.exists(target) or not self._store.rename(source, target):
            raise OSError(f"Could not rename {source} to {target}.")

    def mark(self, name: str) -> None:
        """Atomically create an empty marker file. Fails if it already exists."""
        self._store.create(self._new_path(self._path, name), False).close()


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path in a scan of ``root``, relative to the root's parent."""
    parent_path = Folder(spark, root).full_path.rpartition("/")[0]
    depth = len([segment for segment in parent_path.split("/") if segment])
    relative_uri = regexp_replace("_metadata.file_path", rf"\A([^/]+/+){{{depth}}}", "")
    # Scans report a URI, where "+" is literal, so escape it to avoid decoding it as a space.
    return url_decode(replace(relative_uri, lit("+"), lit("%2B")))
