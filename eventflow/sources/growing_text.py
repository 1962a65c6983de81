"""A streaming source for plain text files that keep growing.

Spark's own file source reads each file once, when it first sees it.  This one keeps a byte
position per file and reads what was appended since.  A line belongs to the range of
bytes that holds its line feed, so ranges may begin and end anywhere: a batch boundary inside a line
delays the line and loses nothing, and large files are read by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from eventflow.session import ship_package

#: Bytes of a file that one task reads, and that are in memory at once (a longer line is whole in memory).
TASK_BYTES, BLOCK_BYTES = 64 << 20, 4 << 20


@dataclass
class FileRange(InputPartition):
    file: str
    low: int
    high: int


def finished_lines(source, low: int, high: int) -> Iterator[tuple[int, bytes]]:
    """First byte and content of each line whose line feed lies in ``low`` to ``high`` (exclusive) of an open file."""
    start, rest, at = None, [], low
    while at < high:
        source.seek(at)
        block = source.read(min(BLOCK_BYTES, high - at))
        if not block:
            return
        *ended, last = block.split(b"\n")
        if ended and start is None:  # only a line that ends here is worth looking back for
            start, rest = _line_start(source, low, rest)
        for line in ended:
            line = b"".join([*rest, line])
            yield start, line
            start, rest = start + len(line) + 1, []
        rest.append(last)
        at += len(block)


def _line_start(source, low: int, rest: list[bytes]) -> tuple[int, list[bytes]]:
    """Where the line that holds byte ``low`` begins, and its parts up to there in front of ``rest``."""
    while low > 0:
        at = max(0, low - BLOCK_BYTES)
        source.seek(at)
        block = source.read(low - at)
        feed = block.rfind(b"\n") + 1
        rest = [block[feed:], *rest]
        if feed:
            return at + feed, rest
        low = at
    return 0, rest


class GrowingTextReader(DataSourceStreamReader):
    def __init__(self, path: str):
        self.path = path

    def _folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The size of every file below the folder; names that begin with a dot or an underscore are no text files."""
        files, root = self._folder()
        found = files.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        return {f.path[len(root):].lstrip("/"): f.size for f in sorted(found, key=lambda f: f.path)
                if f.type == fs.FileType.File and f.base_name[0] not in "._"}

    def partitions(self, start: dict, end: dict) -> list[FileRange]:
        return [FileRange(file, low, min(low + TASK_BYTES, size)) for file, size in end.items()
                for low in range(start.get(file, 0), size, TASK_BYTES)]

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        files, root = self._folder()
        starts, lines, held = [], [], 0
        with files.open_input_file(f"{root}/{partition.file}") as source:
            for start, line in finished_lines(source, partition.low, partition.high):
                starts.append(start)
                lines.append(line)
                held += len(line) + 64
                if held > BLOCK_BYTES:
                    yield self._batch(partition.file, starts, lines)
                    starts, lines, held = [], [], 0
        if lines:
            yield self._batch(partition.file, starts, lines)

    @staticmethod
    def _batch(file: str, starts: list[int], lines: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([file] * len(lines)), pa.array(starts, pa.int64()), pa.array(lines, pa.binary())],
                                          ["file", "start", "value"])


class GrowingText(DataSource):
    """``format("growing_text")`` with a folder as ``path``."""

    @classmethod
    def name(cls) -> str:
        return "growing_text"

    def schema(self) -> str:
        return "file string, start bigint, value binary"

    def streamReader(self, schema) -> GrowingTextReader:
        return GrowingTextReader(self.options["path"])


def follow_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the finished lines of all text files below ``folder`` (an absolute path or URI).

    Columns: file (its path below the folder), start (the line's first byte) and value (the line without its line feed).
    A file must only grow; what replaces bytes that were read is not seen.
    """
    ship_package(spark)
    spark.dataSource.register(GrowingText)
    return spark.readStream.format("growing_text").option("path", folder).load()
