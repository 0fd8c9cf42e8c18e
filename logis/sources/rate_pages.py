"""Table rows of landed broker rate pages.

HTML is the one input Spark cannot take apart with built-in expressions, so
pages go through `mapInPandas` in Arrow batches, each parsed by the standard
library's tokenizer with the HTML5 table rules the pages rely on: a new `tr`
closes the open row, a new `td`/`th` the open cell, a cell outside any row
opens one, and end tags of the table close everything inside it. Entities are
decoded; script and style text is not page text.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logis.session import ship_package

# A table qualifies when its text mentions one of these loan terms.
TERM_MARKERS = ("15 ans", "20 ans", "25 ans")

CELL_ROWS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("table_pos", T.IntegerType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


class _Table:
    __slots__ = ("pos", "text", "rows", "row", "cell")

    def __init__(self, pos: int):
        self.pos = pos
        self.text: list[str] = []
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None


class _TableCollector(HTMLParser):
    """Collects, per table, its text content and its rows of cell texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self.stack: list[_Table] = []
        self.skip = 0
        self.pending: list[str] = []

    def _flush(self):
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        for t in self.stack:
            t.text.append(text)
        if self.stack and self.stack[-1].cell is not None:
            stripped = text.strip()
            if stripped:
                self.stack[-1].cell.append(stripped)

    def _close_cell(self, t: _Table):
        if t.cell is not None and t.row is not None:
            t.row.append("".join(t.cell))
        t.cell = None

    def _close_row(self, t: _Table):
        self._close_cell(t)
        if t.row is not None:
            t.rows.append(t.row)
        t.row = None

    def handle_comment(self, data):
        self._flush()

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag in ("script", "style"):
            self.skip += 1
            return
        if tag == "table":
            t = _Table(len(self.tables))
            self.tables.append(t)
            self.stack.append(t)
        elif not self.stack:
            return
        elif tag == "tr":
            self._close_row(self.stack[-1])
            self.stack[-1].row = []
        elif tag in ("td", "th"):
            t = self.stack[-1]
            self._close_cell(t)
            if t.row is None:
                t.row = []
            t.cell = []
        elif tag in ("tbody", "thead", "tfoot"):
            self._close_row(self.stack[-1])

    def handle_endtag(self, tag):
        self._flush()
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if not self.stack:
            return
        t = self.stack[-1]
        if tag == "table":
            self._close_row(t)
            self.stack.pop()
        elif tag in ("td", "th"):
            self._close_cell(t)
        elif tag in ("tr", "tbody", "thead", "tfoot"):
            self._close_row(t)

    def handle_data(self, data):
        if not self.skip:
            self.pending.append(data)

    def finish(self) -> list[_Table]:
        self.close()
        self._flush()
        while self.stack:
            self._close_row(self.stack.pop())
        return self.tables


def page_table_rows(html: str, markers: tuple[str, ...] = TERM_MARKERS) -> list[tuple[int, int, list[str]]]:
    """(table_pos, row_pos, cells) of every row of the tables whose text holds one of `markers`."""
    parser = _TableCollector()
    parser.feed(html or "")
    out = []
    for t in parser.finish():
        text = "".join(t.text)
        if any(marker in text for marker in markers):
            out.extend((t.pos, i, row) for i, row in enumerate(t.rows))
    return out


def _rows_of_batches(batches: Iterator[pd.DataFrame], markers: tuple[str, ...]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, tables, rows, cells = [], [], [], []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            for table_pos, row_pos, row in page_table_rows(html, markers):
                ids.append(page_id)
                tables.append(table_pos)
                rows.append(row_pos)
                cells.append(row)
        yield pd.DataFrame(
            {
                "page_id": pd.Series(ids, dtype="int64"),
                "table_pos": pd.Series(tables, dtype="int32"),
                "row_pos": pd.Series(rows, dtype="int32"),
                "cells": pd.Series(cells, dtype="object"),
            }
        )


def rate_table_cells(pages: DataFrame, markers: tuple[str, ...] = TERM_MARKERS) -> DataFrame:
    """Cell texts of every row of the tables of status-200 pages whose text holds one of `markers`."""
    ship_package(pages.sparkSession)
    ok = pages.where("http_status = 200").select("page_id", "html")
    return ok.mapInPandas(lambda batches: _rows_of_batches(batches, markers), CELL_ROWS)
