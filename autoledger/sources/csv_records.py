"""CSV records of files given as text lines, with every fault by line.

Whether a line starts a record depends on the quotes before it, so a file's lines pass one task in order;
the task holds one record at a time, and files are read in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

RECORDS_SCHEMA = "file_path string, line_no long, fault string, fields long, record array<string>"
#: The rest of a quoted field on a line, and its closing quote if it is there.
_QUOTED = re.compile(r'((?:[^"]|"")*+)("?)')


class CsvFile:
    """Reads one file line by line; ``add`` and ``end`` return finished records and faults."""

    def __init__(self, path: str, header: tuple[str, ...]) -> None:
        self.path, self.header = path, header
        self.line_no = 0
        self.width: int | None = None  # of the header record
        self.order: list[int] | None = None  # place of each expected column; None if the header is faulty
        self.broken = False
        self.start, self.fields, self.open = 0, [], None  # the record being read; pieces of its open field

    def add(self, line: str) -> Iterator[tuple]:
        self.line_no += 1
        if self.line_no == 1:
            line = line.removeprefix("\ufeff")  # byte order mark
        if self.broken or (self.open is None and not line.strip(" \t")):
            return
        if self.open is None:
            self.start, self.fields = self.line_no, []
        at = 0
        while True:
            if self.open is None and line[at : at + 1] == '"':
                self.open, at = [], at + 1
            if self.open is None:
                comma = line.find(",", at)
                self.fields.append(line[at:] if comma < 0 else line[at:comma])
                at = len(line) if comma < 0 else comma
            else:
                piece = _QUOTED.match(line, at)
                self.open.append(piece[1].replace('""', '"'))
                if not piece[2]:
                    return  # the field goes on in the next line
                self.fields.append("\n".join(self.open))
                self.open, at = None, piece.end()
            if at == len(line):
                yield from self._record()
                return
            if line[at] != ",":
                yield self._quote_fault()
                return
            at += 1

    def end(self) -> Iterator[tuple]:
        if self.open is not None and not self.broken:
            yield self._quote_fault()
        elif self.width is None and not self.broken:
            yield self.path, 1, "header", 0, None

    def _quote_fault(self) -> tuple:
        self.broken = True
        return self.path, self.start, "quote", None, None

    def _record(self) -> Iterator[tuple]:
        n = len(self.fields)
        if self.width is None:
            self.width = n
            if sorted(self.fields) == sorted(self.header):
                self.order = [self.fields.index(name) for name in self.header]
            else:
                yield self.path, self.start, "header", n, None
        elif n != self.width:
            yield self.path, self.start, "short" if n < self.width else "long", n, None
        else:
            yield self.path, self.start, None, n, self.order and [self.fields[i] for i in self.order]


def _read(header: tuple[str, ...]):
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["file_path", "line_no", "fault", "fields", "record"]
        file = None

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns).astype({"line_no": "int64", "fields": "Int64"})

        for batch in batches:
            rows = []
            for path, line in zip(batch.file_path, batch.line):
                if file is None or path != file.path:
                    rows += file.end() if file else ()
                    file = CsvFile(path, header)
                rows += file.add(line)
            yield frame(rows)
        if file:
            yield frame(list(file.end()))

    return records


def csv_records(lines: DataFrame, header: tuple[str, ...]) -> DataFrame:
    """Records and faults of every file: file_path, line_no where it starts, fault, fields, record.

    ``lines`` has file_path, line and line_id, which orders the lines of a file. ``record`` holds the values
    in the order of ``header``; it is NULL for a fault, and for all records under a faulty header. Faults
    are ``header`` (not exactly these names), ``short`` and ``long`` (fewer or more fields than the header),
    and ``quote`` (a quoted field that never closes, or goes on after its closing quote), which ends the
    reading of its file.
    """
    ordered = lines.select("file_path", "line_id", "line").repartition("file_path").sortWithinPartitions("file_path", "line_id")
    return ordered.select("file_path", "line").mapInPandas(_read(header), RECORDS_SCHEMA)
