"""The records of a CSV file, read by many tasks though quoted values may hold line breaks.

Spark hands out a large text file in blocks of whole lines. Whether a line starts inside a quoted
value depends on all lines before it. So each block first tells whether it ends inside one, for
either way it may start; from these few answers follows how each block does start. The
blocks' lines are then put together to records, and the pieces of records that cross blocks are joined.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paysentry.session import ensure_package_on_executors

#: A file and the place where a block of it starts.
Block = tuple[int, int]

_REST = rb'(?:[^"]++|"")*+"[^,]*+'  # of a quoted value; text after the closing quote belongs to it
_MORE = rb'(?:,(?:"' + _REST + rb'|[^",][^,]*+|(?=,|\Z)))*+'
_COMPLETE = {False: re.compile(_MORE), True: re.compile(_REST + _MORE)}


def ends_inside(line: bytes, inside: bool) -> bool:
    """Whether a quoted value is open after ``line``, given whether one was before it."""
    if b'"' not in line:
        return inside
    return not _COMPLETE[inside].fullmatch(line if inside else b"," + line)


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each block ends if it starts outside or inside a quoted value, and whether it closes the latter."""
    found: dict[Block, tuple[bool, bool, bool]] = {}
    for batch in batches:
        for file, start, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            outer, inner, closes = found.setdefault((file, start), (False, True, False))
            if line is not None:
                inner = ends_inside(line, inner)
                found[file, start] = ends_inside(line, outer), inner, closes or not inner
    rows = [(*block, *ends) for block, ends in found.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, row, strict=True)) for row in rows], schema=_ENDS)


_ENDS = pa.schema([("file", pa.int64()), ("start", pa.int64()), ("outer", pa.bool_()), ("inner", pa.bool_()), ("closes", pa.bool_())])


def _open_records(ends: list[Row]) -> tuple[dict[Block, int], bool]:
    """For blocks that start inside a record, where the block begins that has its first line; and whether any block ends inside one."""
    began, torn = {}, False
    file, first, inside = None, 0, False
    for row in sorted(ends):
        inside = inside and row.file == file
        if inside:
            began[row.file, row.start] = first
        if not inside or row.closes:
            first = row.start
        file, inside = row.file, row.inner if inside else row.outer
        torn = torn or inside
    return began, torn


def _put_together(began: dict[Block, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes records of lines. ``first`` is null for whole ones; for pieces it tells where the record's first block begins."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, first, inside, header = None, None, False, False
        held: list[bytes] = []
        out: list[tuple] = []

        def end_block() -> None:
            if held and not header:
                out.append((b"\n".join(held), *block, block[1] if first is None else first))
            held.clear()

        for batch in batches:
            for file, start, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (file, start) != block:
                    end_block()
                    block = file, start
                    first, header = began.get(block), start == 0
                    inside = first is not None
                held.append(line)
                inside = ends_inside(line, inside)
                if not inside:
                    record = b"\n".join(held) if len(held) > 1 else line
                    held.clear()
                    if first is None and header:
                        header = not record
                    elif first is not None or record:
                        out.append((record, file, start, first))
                    first = None
            yield _batch(out)
            out.clear()
        end_block()
        yield _batch(out)

    return records


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), *[pa.int64()] * 3), strict=True)],
                                      names=["record", "file", "start", "first"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Column ``record``: the text of each record without the header; empty lines are left out."""
    ensure_package_on_executors(spark)
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    text, line = spark.read.text(path, lineSep="\n"), F.col("value").cast("binary")
    quoted = text.select(*place, F.when(F.contains("value", F.lit('"')), line).alias("line"))
    began, torn = _open_records(quoted.mapInArrow(_block_ends, "file long, start long, outer boolean, inner boolean, closes boolean").collect())
    records = text.select(*place, line.alias("line")).mapInArrow(_put_together(began), "record binary, file long, start long, first long")
    whole = records.filter(F.col("first").isNull()).select(F.col("record").cast("string"))
    if not torn:
        return whole
    pieces = (records.filter(F.col("first").isNotNull()).groupBy("file", "first")
              .agg(F.array_sort(F.collect_list(F.struct("start", F.col("record").cast("string").alias("piece")))).alias("pieces"))
              .filter(F.col("pieces")[0]["start"] == F.col("first")))  # the header's first piece is left out
    return whole.unionByName(pieces.select(F.array_join("pieces.piece", "\n").alias("record")))
