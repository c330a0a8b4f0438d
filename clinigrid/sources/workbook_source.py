"""``spark.read.format("workbook")``: folders of ``.xlsx`` files with one task per sheet.

:func:`clinigrid.sources.workbook.scan_workbooks` decodes a file per task and every sheet of it. This
source plans a partition per sheet, so a large workbook is decoded in parallel, and filters on ``workbook``
or ``sheet`` keep the other sheets from being decoded at all. Files are opened by pyarrow, at the places
that are needed: it reads local paths and the stores that it has a file system for.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from clinigrid.sources.workbook import SCAN_SCHEMA, Workbook, unreadable_workbook


class Sheet(InputPartition):
    """One sheet of a file, or a whole file that cannot be opened (``idx`` is None)."""

    def __init__(self, path: str, idx: int | None):
        self.path, self.idx = path, idx


class WorkbookReader(DataSourceReader):
    def __init__(self, uri: str, glob: str):
        self.uri, self.glob = uri, glob
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality filters on ``workbook`` and ``sheet``; the others are left to Spark."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is None or f.attribute not in (("workbook",), ("sheet",)):
                yield f
            else:
                name = f.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values

    def _asks_for(self, column: str, name: str | None) -> bool:
        return column not in self.wanted or name in self.wanted[column]

    def partitions(self) -> list[Sheet]:
        store, root = fs.FileSystem.from_uri(self.uri)
        found = []
        for file in store.get_file_info(fs.FileSelector(root, recursive=True)):
            if file.type != fs.FileType.File or not fnmatch(file.base_name, self.glob) or not self._asks_for("workbook", file.base_name):
                continue
            try:
                with store.open_input_file(file.path) as content:
                    sheets = Workbook(content).sheets
            except Exception:  # reported by the task that reads it, unless other sheets are asked for
                found += [Sheet(file.path, None)] if self._asks_for("sheet", None) else []
                continue
            found += [Sheet(file.path, k) for k, (name, _) in enumerate(sheets) if self._asks_for("sheet", name)]
        return found

    def read(self, partition: Sheet | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no sheet is asked for
            return
        name = partition.path.rsplit("/", 1)[-1]
        store, _ = fs.FileSystem.from_uri(self.uri)
        with store.open_input_file(partition.path) as content:
            try:
                book = Workbook(content)
                book.shared, book.dates
            except Exception as exc:
                yield unreadable_workbook(name, exc)
                return
            yield from book.rows(name, partition.idx)


class WorkbookSource(DataSource):
    """Options: ``path`` (a folder, as an absolute path or URI) and ``glob`` (``*.xlsx``)."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return SCAN_SCHEMA

    def reader(self, schema) -> WorkbookReader:
        return WorkbookReader(self.options["path"], self.options.get("glob", "*.xlsx"))


def register_workbooks(spark: SparkSession) -> None:
    """Make the format ``workbook`` known to a session, and let it take over filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WorkbookSource)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """The rows of :func:`clinigrid.sources.workbook.scan_workbooks`, planned by sheet."""
    register_workbooks(spark)
    return spark.read.format("workbook").load(path)


def _ship_by_value() -> None:
    """Send this module's classes to Python workers by value, so executors need no installed package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
