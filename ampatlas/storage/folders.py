"""Small-file access through the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._glob = spark._jvm.org.apache.hadoop.fs.GlobFilter
        self._fs = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._child("")).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI, for libraries outside Spark."""
        return self._fs.makeQualified(self._child("")).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """List the base names matching a glob, including hidden ones. The list is empty if the folder is missing."""
        parent, _, name_pattern = pattern.rpartition("/")
        if not self.has(parent):
            return []
        statuses = self._fs.listStatus(self._child(parent), self._glob(name_pattern))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically."""
        stream = self._fs.create(self._child(f"{name}.pending"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{name}.pending", name)

    def create(self, name: str, temporary: bool = False) -> None:
        """Create a subfolder, failing if it exists. If ``temporary``, it is deleted on application exit."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._fs.mkdirs(self._child(name))
        self._made.add(name)
        if temporary:
            self._fs.deleteOnExit(self._child(name))

    def made(self, name: str) -> bool:
        """Return whether the entry is a subfolder created by this instance, is inside one, or was moved out of one."""
        return name in self._made or (
            "/" in name and self.made(name.rpartition("/")[0])
        )

    def move(self, name: str, new_name: str) -> None:
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")
        if self.made(name):
            self._made.discard(name)
            self._made.add(new_name)

    def remove(self, name: str) -> None:
        """Delete an entry owned by this instance (see ``made``). Raise ``PermissionError`` for any other entry."""
        if not self.made(name):
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        self._fs.delete(self._child(name), True)
        self._made = {
            entry for entry in self._made if not f"{entry}/".startswith(f"{name}/")
        }
