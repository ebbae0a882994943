"""File system operations for tables, using the session's Hadoop configuration."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from offermill.session import new_scratch_path

logger = logging.getLogger(__name__)


class AtomicFolder:
    """An append-only directory whose subdirectories are published atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, relative_path: str = "") -> bool:
        """Return whether the directory, or the given path within it, exists."""
        return self._files.exists(self._as_path(f"{self.path}/{relative_path}"))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._as_path(self.path))

    def children(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        statuses = (
            self._files.listStatus(self._as_path(self.path)) if self.exists() else []
        )
        return sorted(
            name
            for status in statuses
            if (name := status.getPath().getName()).startswith(prefix)
        )

    def stamps(self) -> list[tuple[int, int]]:
        """Return the size and modification time of each entry matching the path, which may be a glob."""
        statuses = self._files.globStatus(self._as_path(self.path)) or []
        return [(status.getLen(), status.getModificationTime()) for status in statuses]

    def write_json(self, relative_path: str, data: dict) -> None:
        """Write a small JSON file. Table readers ignore it if its name starts with an underscore."""
        with closing(
            self._files.create(self._as_path(f"{self.path}/{relative_path}"))
        ) as file:
            file.write(json.dumps(data).encode())

    def read_json(self, relative_path: str) -> dict:
        """Read a file written by ``write_json``."""
        with closing(
            self._files.open(self._as_path(f"{self.path}/{relative_path}"))
        ) as file:
            return json.loads(file.readAllBytes())

    def publish(self, relative_path: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a staging directory, rename it to ``relative_path`` and return the final path."""
        staging_path = f"{self.path}/_pending/{uuid.uuid4().hex}"
        final_path = f"{self.path}/{relative_path}"
        start_time = time.monotonic()
        write_fn(staging_path)
        if self.exists(relative_path) or not self._files.rename(
            self._as_path(staging_path), self._as_path(final_path)
        ):
            raise OSError(
                f"could not publish {final_path}; is another job writing the same table?"
            )
        logger.info("wrote %s in %.1f s", final_path, time.monotonic() - start_time)
        return final_path

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[str]:
        """Yield a temporary directory under the checkpoint directory and delete it recursively on exit."""
        folder = cls(spark, new_scratch_path(spark))
        folder.create()
        try:
            yield folder.path
        finally:
            folder._files.delete(folder._as_path(folder.path), True)
