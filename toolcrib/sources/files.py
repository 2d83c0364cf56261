"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Thin wrapper around the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path

    def uri(self, location: str) -> str:
        """Return the fully qualified URI of a location, including the scheme and host that Spark would use."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toUri().toASCIIString()

    def local_path(self, location: str) -> str | None:
        """Return the OS path of a location on a local or mounted disk, or None for any other file system."""
        fs, path = self._resolve(location)
        uri = fs.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_folder(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.isDirectory(path)

    def stamp(self, location: str) -> str:
        """Return a fingerprint of the file's size and modification time, for change detection."""
        fs, path = self._resolve(location)
        status = fs.getFileStatus(path)
        return f"{status.getLen()}-{status.getModificationTime()}"

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        fs, path = self._resolve(pattern)
        return len(fs.globStatus(path) or ())

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return self.count(pattern) > 0

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        self.write_bytes(location, text.encode())

    def write_bytes(self, location: str, content: bytes) -> None:
        """Write a new file. Fails if the file already exists."""
        fs, path = self._resolve(location)
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename_if_free(self, location: str, new_location: str) -> bool:
        """Rename a file or folder unless the target exists, and return whether the rename succeeded."""
        fs, path = self._resolve(location)
        target = self._path(new_location)
        return not fs.exists(target) and fs.rename(path, target)

    def make_temporary_folder(self, location: str) -> None:
        """Create a folder that is deleted on application exit. Fails if the folder already exists."""
        fs, path = self._resolve(location)
        if fs.exists(path) or not fs.mkdirs(path):
            raise FileExistsError(location)
        fs.deleteOnExit(path)

    def remove_folder(self, location: str) -> None:
        """Recursively delete a scratch folder created by this run. Never called with an externally supplied path."""
        fs, path = self._resolve(location)
        fs.delete(path, True)
