"""A Spark data source for workbooks: ``spark.read.format("workbook").load(folder)``.

Where ``read_workbooks`` gives one typed table, this source gives the cells as
they stand, one array of texts per sheet row, without knowing the headers. A
workbook is opened where it lies and its sheet is read as a stream, so files
larger than a task's memory can be ingested.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from glycoflow.session import ship_package
from glycoflow.sources.readers import numbered_parts, workbook_rows

ROW_SCHEMA = pa.schema([("source_path", pa.string()), ("sheet_row", pa.int64()), ("cells", pa.list_(pa.string()))])


def register_workbooks(spark: SparkSession) -> None:
    """Make the format ``workbook`` known to a session."""
    ship_package(spark)
    spark.dataSource.register(WorkbookSource)


class WorkbookSource(DataSource):
    """Rows of the first sheet of every workbook in a folder and its subfolders, or of one workbook.

    The header is row 1. ``pathGlobFilter`` picks files by name, ``*.xlsx`` by
    default. Paths may be local or of any file system that Arrow can open.
    """

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return "source_path string, sheet_row bigint, cells array<string>"

    def reader(self, schema) -> DataSourceReader:
        return WorkbookReader(self.options["path"], self.options.get("pathGlobFilter", "*.xlsx"))


@dataclass
class Workbook(InputPartition):
    path: str


class WorkbookReader(DataSourceReader):
    """One partition per workbook."""

    def __init__(self, folder: str, pattern: str):
        self.folder, self.pattern = folder, pattern

    def _open(self) -> tuple[fs.FileSystem, str]:
        # Spark writes local paths as file:/folder, Arrow wants them plain.
        local = self.folder.removeprefix("file:")
        return fs.FileSystem.from_uri("/" + local.lstrip("/") if local != self.folder else self.folder)

    def partitions(self) -> list[InputPartition]:
        system, root = self._open()
        found = system.get_file_info(root)
        files = [found] if found.is_file else system.get_file_info(fs.FileSelector(root, recursive=True))
        return [Workbook(f.path) for f in files if f.is_file and fnmatch(f.base_name, self.pattern)]

    def read(self, partition: Workbook) -> Iterator[pa.RecordBatch]:
        system, _ = self._open()
        with system.open_input_file(partition.path) as file:
            rows = workbook_rows(file)
            header = next(rows, None)
            if header is not None:
                yield self._batch(partition.path, 1, [header])
            for start, part in numbered_parts(rows):
                yield self._batch(partition.path, start, part)

    @staticmethod
    def _batch(path: str, start: int, rows: list[list[str | None]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path] * len(rows), pa.string()), pa.array(range(start, start + len(rows)), pa.int64()),
                                           pa.array(rows, pa.list_(pa.string()))], schema=ROW_SCHEMA)
