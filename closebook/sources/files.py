"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any file system the session is configured for.
"""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = ".") -> bool:
        """Return whether this location, or its child ``name`` if given, exists."""
        return self._system.exists(self._child(name))

    def address(self) -> str:
        """Return the fully qualified path, using the default file system if it has no scheme."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return :meth:`address` as a percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether this location is a single file."""
        return self._system.isFile(self._path)

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Yield the names of entries matching a glob pattern, in descending order."""
        matches = self._system.globStatus(self._child(pattern)) or []
        for index in reversed(range(len(matches))):
            yield matches[index].getPath().getName()

    def size(self, name: str) -> int:
        """Return the total size in bytes of the named file or directory."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def signature(self) -> tuple[int, int | None]:
        """Return the recursive file count and a hash of all data file paths, sizes and mtimes."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest_df = reader.load(self._path.toString()).selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        )
        return (
            self._system.getContentSummary(self._path).getFileCount(),
            digest_df.first()[0],
        )

    def read_text(self, name: str) -> str:
        """Read a small text file in this directory."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        stream = self._system.create(self._child(f"{name}.draft"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"{name}.draft", name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry in this directory, failing if the destination already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._child(old_name), self._child(new_name)
        ):
            raise OSError(f"Could not create {self._child(new_name).toString()}.")

    def _child(self, name: str):
        return self._make_path(self._path, name)
