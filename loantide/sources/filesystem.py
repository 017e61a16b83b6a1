"""Directory and marker file utilities for the session's configured file system."""

import json
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, suppress
from functools import cached_property

from pyspark.sql import SparkSession

from loantide.errors import LoantideError

# File stream source options. A backlog is processed in bounded batches so that an interruption loses little work.
# With the default maxFileAge, Spark silently skips files more than a week older than the newest one it has seen.
WATCH_OPTIONS = {"maxBytesPerTrigger": str(2**40), "maxFileAge": "36500d"}


class Location:
    """A file or directory accessed through the Hadoop FileSystem API, which Spark's own readers also use."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def sibling(self, suffix: str) -> "Location":
        """Return the sibling location formed by appending ``suffix`` to this path."""
        return Location(self.spark, self.path + suffix)

    def exists(self) -> bool:
        return self._filesystem.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._filesystem.getFileStatus(self._hadoop_path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at this location."""
        return self._filesystem.getContentSummary(self._hadoop_path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._filesystem.makeQualified(self._hadoop_path).toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path, like :meth:`uri` but without percent-encoding."""
        return self._filesystem.makeQualified(self._hadoop_path).toString()

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._hadoop_path)

    def claim(self) -> None:
        """Mark this location as owned by the library and safe to overwrite; raise if it already exists unmarked.

        The ownership marker is a hidden sibling file, so it survives a failed write.
        """
        if not self.is_claimed():
            if self.exists():
                raise LoantideError(
                    f"{self.path} was not written by this library and will not be overwritten"
                )
            self._mark.write_json({})

    def is_claimed(self) -> bool:
        return self._mark.exists()

    def move_to(self, target: "Location") -> None:
        if not self._filesystem.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish_as(self, target: "Location") -> bool:
        """Publish this fully written file as ``target`` unless it already exists, and return whether this succeeded.

        The operation is atomic on HDFS and on mounted file systems with hard links: only one concurrent writer
        succeeds. The source path may still exist afterwards.
        """
        if self._filesystem.getUri().getScheme() == "file":
            # A local rename would overwrite an existing target, whereas a hard link fails.
            with suppress(OSError):
                os.link(
                    *(
                        location.qualified().removeprefix("file:")
                        for location in (self, target)
                    )
                )
                return True
        if target.exists():
            return False
        try:
            self.move_to(target)
        except OSError:
            if target.exists():
                return False
            raise
        return True

    def read_json(self) -> dict:
        """Read a small JSON file, returning an empty dict if it is missing, truncated or otherwise invalid JSON."""
        if not self.exists():
            return {}
        with closing(self._filesystem.open(self._hadoop_path)) as stream:
            content = stream.readAllBytes()
        try:
            return json.loads(content)
        except json.JSONDecodeError:
            return {}

    def write_json(self, content: dict) -> None:
        with closing(self._filesystem.create(self._hadoop_path, True)) as stream:
            stream.write(json.dumps(content).encode())

    def version(self) -> str:
        """Return a fingerprint that changes when a directory is rewritten or a file is added, removed or resized.

        This makes a few file system calls per directory rather than per file, so it can miss a single file being
        replaced in place by another of exactly the same size.
        """
        data_file = self.first_data_file() if self.exists() else None
        if data_file is None:
            return "empty"
        if data_file.path.removeprefix(self.path).count("/") > 1:
            return ",".join(
                f"{name}({(self / name).version()})" for name in sorted(self.entries())
            )
        summary = self._filesystem.getContentSummary(self._hadoop_path)
        # Object stores have no modification time for directories, so use a data file's instead.
        mtime = self._filesystem.getFileStatus(
            data_file._hadoop_path
        ).getModificationTime()
        return f"{summary.getFileCount()}:{summary.getLength()}:{mtime}"

    def first_data_file(self) -> "Location | None":
        """Return one file that Spark would read at this location, without listing the whole tree."""
        if self.is_file():
            return self
        return next(
            (
                data_file
                for name in self.entries()
                if (data_file := (self / name).first_data_file())
            ),
            None,
        )

    def partitions(self, column: str) -> dict[str, "Location"]:
        """Return partition directories keyed by value; empty if the table is not partitioned by ``column``."""
        prefix = f"{column}="
        return {
            name.removeprefix(prefix): self / name
            for name in self.entries()
            if name.startswith(prefix)
        }

    def entries(self) -> Iterator[str]:
        """Yield the names in this directory that Spark doesn't treat as hidden."""
        statuses = self._filesystem.listStatusIterator(self._hadoop_path)
        while statuses.hasNext():
            if not (name := statuses.next().getPath().getName()).startswith(("_", ".")):
                yield name

    @cached_property
    def _mark(self) -> "Location":
        parent, separator, name = self.path.rpartition("/")
        return Location(self.spark, f"{parent}{separator}.{name}.loantide")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _filesystem(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent."""
    return re.sub(r"\As3[an]:", "s3:", uri)


def new_checkpoint_location(spark: SparkSession) -> Location:
    """A folder name that no other run uses, below the session's ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        raise LoantideError(
            "give an output folder, or set spark.checkpoint.dir to one that all executors share"
        )
    return Location(spark, root) / f"loantide-{uuid.uuid4().hex}"
