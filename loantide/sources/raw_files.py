"""Utilities for directories of raw files, and for tables that store one file name and its content per row.

Spark's built-in readers skip names that begin with ``_`` or ``.``, decompress by file extension or read only whole
files. This module instead lists the directory itself, and tasks read byte ranges from exactly the listed files.

File names in a table are arbitrary and may be invalid on the file system. Each unpacked file is therefore named after
the hash of its original name, which is restored by a join when the directory is read.
"""

import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantide.errors import SchemaError
from loantide.sources.filesystem import WATCH_OPTIONS, Location, arrow_uri

# Maps each raw-file table to the suffix appended to its names to form the file names in a plain directory.
SUFFIXES = {"indicator_files": "", "housing_files": ".txt"}

BLOCK_BYTES = 2**23

# Lines are truncated at some point past this length, so a huge file without newlines can't exhaust a task's memory.
MAX_LINE_BYTES = 2**25

_BYTES_PER_TASK = 2**27

# Non-data files left by Hadoop, Spark, desktop systems and unpack_files: checksums, markers and partial copies.
_MARKER_PATTERN = r"""(?sx) (\A|/) (
    (_SUCCESS | \.[^/]*\.crc | [^/]*\._COPYING_ | \.DS_Store | \.[0-9a-f]{32}\.unfinished) \z
    | (_temporary | _spark_metadata | \.spark-staging-[^/]*) /
)"""

# Paths that Spark's file sources skip as hidden.
_HIDDEN_PATTERN = r"(\A|/)(\.|_[^/=]*(/|\z))"


@dataclass(frozen=True)
class RawFiles:
    """A reader for a single file or all files under a directory, regardless of name or size.

    Attributes:
        names: A single-column DataFrame of original file names to restore, if the directory was unpacked from a table.
        suffix: Stripped from a file's relative path to derive its name when there is no original name.
    """

    location: Location
    names: DataFrame | None = None
    suffix: str = ""

    def listing(self) -> DataFrame:
        """List all current files with their ``file_name``, relative ``path``, ``size`` and ``is_marker``."""
        files = self._found()
        paths = pa.array(list(files), pa.string())
        sizes = pa.array([file.size for file in files.values()], pa.int64())
        return self._described(
            self.location.spark.createDataFrame(
                pa.table({"path": paths, "size": sizes})
            )
        )

    def arrivals(self) -> DataFrame:
        """Stream :meth:`listing` rows as files arrive, excluding the hidden files reported by :meth:`passed_over`."""
        reader = self.location.spark.readStream.format("binaryFile").options(
            recursiveFileLookup=True, **WATCH_OPTIONS
        )
        schema = "path string, modificationTime timestamp, length long, content binary"
        files = reader.schema(schema).load(self.location.path)
        relative_path = F.substr("path", F.lit(len(self.location.qualified()) + 2))
        return self._described(
            files.select(relative_path.alias("path"), F.col("length").alias("size"))
        )

    def passed_over(self) -> DataFrame:
        """Return the ``path`` and ``size`` of hidden data files, which Spark streams skip as incomplete uploads."""
        return (
            self.listing()
            .filter(F.col("path").rlike(_HIDDEN_PATTERN) & ~F.col("is_marker"))
            .select("path", "size")
        )

    def version(self) -> str:
        """Return a fingerprint that changes when any file is added, removed or rewritten."""
        file_stats = sorted(
            (path, file.size, file.mtime_ns) for path, file in self._found().items()
        )
        return hashlib.sha256(repr(file_stats).encode()).hexdigest()

    def whole(self) -> DataFrame:
        """Read each non-marker file in full as ``file_name`` and ``content``. Each file must fit in a task's memory."""
        files = (
            self.listing()
            .filter("NOT is_marker")
            .selectExpr("*", "0L AS start", "size AS stop")
        )
        return self._fetch(files, self.location.size()).select("file_name", "content")

    def line_blocks(
        self, files: DataFrame | None = None, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Read non-marker files in line-aligned blocks of ``file_name``, ``lines_before`` and ``content``.

        ``files`` are rows of :meth:`listing`, by default all of them. A line belongs to the block in which it begins.
        A file's blocks are distributed across tasks, and all but the last are read twice: first to count their lines,
        then to load their content.
        """
        files = (self.listing() if files is None else files).filter(
            "size > 0 AND NOT is_marker"
        )
        total_bytes, max_file_bytes = files.agg(
            F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
        ).first()
        blocks = files.withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes))),
        )
        blocks = blocks.selectExpr(
            "*", f"least(start + {block_bytes}, size) AS stop", "0L AS lines_before"
        )
        if max_file_bytes > block_bytes:
            line_counts = self._fetch(
                blocks.filter("stop < size"), total_bytes, only_count=True
            )
            cumulative_lines = F.sum("n_lines").over(
                Window.partitionBy("path").orderBy("stop")
            )
            offsets = line_counts.select(
                "path", F.col("stop").alias("start"), cumulative_lines.alias("so_far")
            )
            blocks = blocks.join(offsets, ["path", "start"], "left").withColumn(
                "lines_before", F.zeroifnull("so_far")
            )
        return self._fetch(blocks, total_bytes).select(
            "file_name", "lines_before", "content"
        )

    def _found(self) -> dict[str, FileInfo]:
        if not self.location.exists():
            raise SchemaError(f"{self.location.path} was not found")
        filesystem, root = FileSystem.from_uri(arrow_uri(self.location.uri()))
        if (root_info := filesystem.get_file_info(root)).is_file:
            return {root_info.base_name: root_info}
        entries = filesystem.get_file_info(FileSelector(root, recursive=True))
        return {
            file.path.removeprefix(f"{root}/"): file for file in entries if file.is_file
        }

    def _described(self, files: DataFrame) -> DataFrame:
        # A file requested explicitly by path is never treated as a marker.
        files = files.withColumn(
            "is_marker",
            F.col("path").rlike(_MARKER_PATTERN) & F.lit(not self.location.is_file()),
        )
        file_name = F.regexp_replace("path", re.escape(self.suffix) + r"\z", "")
        if self.names is not None:
            join_condition = F.substring_index("path", "/", -1) == _unpacked_name(
                "given"
            )
            files = files.join(
                self.names.toDF("given").distinct(), join_condition, "left"
            )
            file_name = F.coalesce("given", file_name)
        return files.select(file_name.alias("file_name"), "path", "size", "is_marker")

    def _fetch(
        self, ranges: DataFrame, total_bytes: int, only_count: bool = False
    ) -> DataFrame:
        """Read the lines starting in each byte range ``[start, stop)``, adding ``content`` or only ``n_lines``."""
        name, dtype = ("n_lines", "long") if only_count else ("content", "binary")
        uri = arrow_uri(self.location.uri())
        is_single_file = self.location.is_file()

        def find_line_start(
            file: pa.NativeFile, position: int, limit: int
        ) -> int | None:
            for offset in range(position - 1, limit, 2**16):
                if (
                    newline_index := file.read_at(
                        min(2**16, limit - offset), offset
                    ).find(b"\n")
                ) >= 0:
                    return offset + newline_index + 1
            return None

        def read_lines(file: pa.NativeFile, start: int, stop: int, size: int) -> bytes:
            aligned_start = find_line_start(file, start, stop - 1) if start else 0
            if aligned_start is None:
                return b""
            limit = min(size, stop + MAX_LINE_BYTES + 2)
            aligned_stop = find_line_start(file, stop, limit) if stop < size else size
            content = file.read_at(
                (aligned_stop or limit) - aligned_start, aligned_start
            )
            return content + b"\n" if aligned_stop is None and limit < size else content

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = FileSystem.from_uri(uri)
            for batch in batches:
                buffer, bytes_read = [], 0
                for rows_read, row in enumerate(batch.to_pylist(), start=1):
                    with filesystem.open_input_file(
                        root if is_single_file else f"{root}/{row['path']}"
                    ) as file:
                        if file.size() != row["size"]:
                            raise OSError(
                                f"{row['file_name']} has changed since its folder was listed"
                            )
                        content = read_lines(
                            file, row["start"], row["stop"], row["size"]
                        )
                    buffer.append(content.count(b"\n") if only_count else content)
                    bytes_read += len(content)
                    if bytes_read >= BLOCK_BYTES or rows_read == len(batch):
                        yield batch[rows_read - len(buffer) : rows_read].append_column(
                            name, pa.array(buffer)
                        )
                        buffer, bytes_read = [], 0

        n_tasks = max(
            math.ceil(total_bytes / _BYTES_PER_TASK),
            ranges.sparkSession.sparkContext.defaultParallelism,
        )
        return ranges.repartition(n_tasks, "path", "start").mapInArrow(
            read_ranges, f"{ranges.schema.toDDL()}, {name} {dtype}"
        )


def unpack_files(
    files: DataFrame, name_col: str, folder: Location, subfolder: Column | None = None
) -> None:
    """Write each row's ``content`` unchanged to a file in ``folder`` named after the hash of its ``name_col`` value.

    ``subfolder`` partitions the files into subdirectories one level down. Executors write each file to a temporary
    path and then rename it, so task retries are idempotent and streams never see a partial file.
    """
    folder.make_folder()
    uri = arrow_uri(folder.uri())

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.unfinished"
        for batch in batches:
            for relative_dir in batch["place"].unique():
                filesystem.create_dir(f"{root}{relative_dir}")
            for file_name, content, relative_dir in zip(*batch.columns):
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}{relative_dir}/{file_name}")
            yield batch.select([0])

    # File creation dominates the run time, so repartition across all cores even if the table is small in bytes.
    n_tasks = files.sparkSession.sparkContext.defaultParallelism
    subdir = F.lit("") if subfolder is None else F.concat(F.lit("/"), subfolder)
    df = files.select(
        _unpacked_name(name_col).alias(name_col),
        F.col("content").cast("binary"),
        subdir.alias("place"),
    )
    df.repartition(n_tasks, name_col).mapInArrow(
        write_files, f"{name_col} string"
    ).write.format("noop").save(mode="append")


def _unpacked_name(name_col: str) -> Column:
    return F.concat(F.sha2(name_col, 256), F.lit(".raw"))
