"""File operations on any file system supported by the session's Hadoop configuration."""

from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def path_of(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format of ``FileSystemClient.qualify``."""
    scheme, authority, path, *_ = urlsplit(uri)
    return f"{scheme}:{'//' if authority else ''}{authority}{unquote(path)}"


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations DataFrames lack: list, rename and small-file I/O."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _system(self, path: str):
        return self._path(path).getFileSystem(self._configuration)

    def qualify(self, path: str) -> str:
        """Return ``path`` as a fully qualified path, including its scheme."""
        return self._system(path).makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system(path).exists(self._path(path))

    def size_of(self, path: str) -> int:
        """Return the size of the file at ``path`` in bytes."""
        return self._system(path).getFileStatus(self._path(path)).getLen()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of the entries directly under ``folder``."""
        entries = self._system(folder).listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system(path).open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if ``path`` already exists."""
        stream = self._system(path).create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if ``path`` exists."""
        temp_path = f"{path}.{uuid4().hex}.unfinished"
        self.write_bytes(temp_path, text.encode())
        self.publish(temp_path, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a fully written file or folder to ``path``, which must not already exist."""
        target = self._path(self.qualify(path))
        context = self._hadoop.FileContext.getFileContext(
            target.toUri(), self._configuration
        )
        no_overwrite_options = self._jvm.java.lang.reflect.Array.newInstance(
            self._hadoop.Options.Rename.NONE.getClass(), 0
        )
        try:
            context.rename(
                self._path(self.qualify(temp_path)), target, no_overwrite_options
            )
        except Py4JJavaError as error:
            if self.exists(path):
                raise FileExistsError(path) from error
            raise


class Scratch:
    """A unique temp folder under ``parent``, deleted on exit. This library deletes nothing else."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._folder = f"{parent}/scratch-{uuid4().hex}"

    def new_path(self) -> str:
        """Return a unique path inside the scratch folder."""
        return f"{self._folder}/{uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )
