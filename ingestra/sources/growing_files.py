"""Text files that producers still append to, as a stream of whole lines.

Spark's own file stream reads a file once and never looks at it again.  This source
keeps for each file how far it has been read, always up to a line feed, so what is appended
later is picked up, and a line that is still being written waits for its end.

Files are cut into ranges of bytes that are read in parallel.  A line belongs to the range
in which it begins.  A range does not know how many lines stand before it, so rows
carry their place within it, and :func:`numbered` turns these into line numbers.

Files may be added and may grow, but must not shrink or be replaced.  The offset has an entry
for every file in the folder; one that is moved away is forgotten.  Names that begin with ``_`` or ``.`` are skipped.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

RANGE_BYTES = 64 << 20
_TAIL_BYTES = 64 << 10


class _Range(InputPartition):
    def __init__(self, file: str, begin: int, end: int, first: bool):
        self.file, self.begin, self.end, self.first = file, begin, end, first


class _LineReader(DataSourceStreamReader):
    def __init__(self, path: str, range_bytes: int):
        self._path, self._range_bytes = path, range_bytes
        self._ends: dict[str, tuple[int, int]] = {}

    def _open(self, file: str):
        store, root = fs.FileSystem.from_uri(self._path)
        return store.open_input_file(f"{root}/{file}")

    def _end_of_lines(self, file: str, size: int) -> int:
        """The position after the last line feed, found from the end of the file."""
        with self._open(file) as data:
            while size > 0:
                begin = max(0, size - _TAIL_BYTES)
                found = data.read_at(size - begin, begin).rfind(b"\n")
                if found >= 0:
                    return begin + found + 1
                size = begin
        return 0

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        store, root = fs.FileSystem.from_uri(self._path)
        root = root.rstrip("/")
        for info in store.get_file_info(fs.FileSelector(root, recursive=True)):
            file = info.path[len(root) + 1:]
            if info.type == fs.FileType.File and not info.base_name.startswith(("_", ".")) and self._ends.get(file, (-1, 0))[0] != info.size:
                self._ends[file] = (info.size, self._end_of_lines(file, info.size))
        return {file: end for file, (_, end) in sorted(self._ends.items()) if end}

    def partitions(self, start: dict, end: dict) -> list[_Range]:
        found = []
        for file, last in end.items():
            first = start.get(file, 0)
            if last < first:
                raise ValueError(f"{file} was read up to byte {first} and is now shorter")
            found += [_Range(file, begin, min(begin + self._range_bytes, last), begin == first)
                      for begin in range(first, last, self._range_bytes)]
        return found

    def read(self, partition: _Range) -> Iterator[tuple]:
        with self._open(partition.file) as raw:
            position = partition.begin
            if not partition.first:
                position -= 1
            raw.seek(position)
            data = io.BufferedReader(raw, 1 << 20)
            if not partition.first:  # the line that the range before has begun
                position += len(data.readline())
            index = 0
            while position < partition.end:
                line = data.readline()
                position += len(line)
                yield partition.file, partition.begin, index, line[:-1].decode("utf-8", "replace")
                index += 1


class GrowingLines(DataSource):
    """``spark.readStream.format("growing_lines").load(folder)``; ``rangeBytes`` sets how much one task reads."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "file_path string, range_begin bigint, range_index bigint, line string"

    def streamReader(self, schema) -> _LineReader:
        return _LineReader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)))


def read_growing_lines(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All whole lines of the files below ``folder``, from the first to those still to come."""
    spark.dataSource.register(GrowingLines)
    return spark.readStream.format("growing_lines").option("rangeBytes", str(range_bytes)).load(folder)


def lines_per_range(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_path", "range_begin").agg(F.count(F.lit(1)).alias("lines"))


def numbered(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """Give one micro-batch's lines their ``line_no``, counted from 1.

    ``earlier`` has ``file_path`` and ``lines`` for what was read before, in any number of rows.
    Only counts per range are put in order, never the lines.
    """
    before = Window.partitionBy("file_path").orderBy("range_begin").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines_per_range(lines).withColumn("above", F.coalesce(F.sum("lines").over(before), F.lit(0))).drop("lines")
    earlier = earlier.groupBy("file_path").agg(F.sum("lines").alias("earlier"))
    ranges = ranges.join(earlier, "file_path", "left")
    line_no = F.coalesce("earlier", F.lit(0)) + F.col("above") + F.col("range_index") + 1
    return lines.join(ranges, ["file_path", "range_begin"]).select("file_path", line_no.alias("line_no"), "line")
