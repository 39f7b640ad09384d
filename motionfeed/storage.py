"""Directory operations for any Hadoop-compatible file system."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

_GENERATION_PREFIX = "generation-"


class Folder:
    """A path on HDFS, cloud storage or local disk, accessed through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    def is_file(self) -> bool:
        return self._fs.isFile(self._new_path(self.path))

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._new_path(self.path)).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._new_path(self.path))

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted entry names matching a glob, limited to the final ``last`` entries if given."""
        count, get_name = self.listing(pattern)
        return [
            get_name(index)
            for index in range(0 if last is None else max(0, count - last), count)
        ]

    def listing(self, pattern: str) -> tuple[int, Callable[[int], str]]:
        """Evaluate a glob once and return the match count and a function that lazily fetches names by index."""
        statuses = self._fs.globStatus(self._entry(pattern)) or []
        return len(statuses), lambda index: statuses[index].getPath().getName()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, or None."""
        return max(self.names(pattern, last=1), default=None)

    def generations(self) -> list[str]:
        """Return the names of the numbered generation directories, oldest first."""
        return self.names(f"{_GENERATION_PREFIX}*")

    def last_generation(self) -> str | None:
        return max(self.generations(), default=None)

    def next_generation(self) -> str:
        latest = self.last_generation()
        return f"{_GENERATION_PREFIX}{int(latest.removeprefix(_GENERATION_PREFIX)) + 1 if latest else 0:06d}"

    def open_generation(self, new: bool = False) -> str:
        """Return the path of the latest generation, creating one if none exists or ``new`` is set."""
        name = None if new else self.last_generation()
        if name is None:
            name = self.next_generation()
            self._fs.mkdirs(self._entry(name))
        return self.child(name)

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` to the new entry ``name`` with a single rename, so it appears atomically."""
        target = self._entry(name)
        self.create()
        if self._fs.exists(target) or not self._fs.rename(
            self._new_path(source), target
        ):
            raise OSError(f"could not move {source} to {self.child(name)}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a hidden staging path, then rename that path to ``name`` on success."""
        staging_path = self.child(f"_pending/{uuid4().hex}")
        write_fn(staging_path)
        self.move_in(staging_path, name)

    def write_text(self, name: str, text: str) -> None:
        """Write a short string to a new file, which becomes visible only once complete."""

        def write_file(path: str) -> None:
            stream = self._fs.create(self._new_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.publish(name, write_file)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remember(self, name: str, text: str) -> str:
        """Write a short string to the file ``name`` if it does not exist, and return the file's contents."""
        if not self.has(name):
            self.write_text(name, text)
        return self.read_text(name)

    def _entry(self, name: str):
        return self._new_path(self.child(name))
