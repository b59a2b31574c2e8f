"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut into units (lines) and parted at two of them into prefix, middle and suffix. In the training
text the middle comes last, so that a model learns to fill a gap from both sides. Pieces of bounded size are
keyed by document and place, repartitioned by document and sorted within each partition; whoever reads them in
that order sees one text after another and never holds a whole one. The original is rebuilt from what was written:
the markers in it tell the pieces' sections, and one more sort inside the partitions puts these in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest piece in code points, and how many pieces travel together.
PIECE_CHARS, TOGETHER = 1 << 15, 2000
#: A document's first row, section and place -1, describes it; the others hold its text. After a text is read, ``piece`` of
#: the first row holds what was made of it.
_PIECES = "row long, section int, at long, piece string, id string, units long, form string, prefix_chars long, middle_chars long"
_NAMES = [c.split()[0] for c in _PIECES.split(", ")]
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
_ARROW = pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in _PIECES.split(", "))])


@dataclass(frozen=True)
class Recipe:
    """How texts are transformed: shares in percent, the seed of all choices, and the markers."""

    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def sections(self) -> dict[str, int]:
        """Each marker with the place of its section in the original text."""
        return {self.prefix: 0, self.middle: 1, self.suffix: 2}


def unit_count(text: str) -> int:
    """Number of lines; a line ends with its line feed, the last one may lack it."""
    return text.count("\n") + (text[-1:] not in ("", "\n"))


def after_units(text: str, units: int) -> int:
    """Length of the text's first ``units`` lines in code points."""
    parts = text.split("\n", units)
    return len(text) - len(parts[-1]) if len(parts) > units else len(text)


def split_text(text: str, name: str, recipe: Recipe) -> tuple[str, int, list[str]]:
    """Form (plain, psm or spm), number of units, and the sections prefix, middle and suffix; only one section if plain.

    ``name`` is the document's id as text: with the seed it decides form and cuts.
    """
    draw = sha256(f"{recipe.seed}:{name}".encode()).hexdigest()
    one, two, used, first = (int(draw[k:k + 8], 16) for k in (0, 8, 16, 24))
    units = unit_count(text)
    if not text or used % 100 >= recipe.percent or any(m in text for m in recipe.sections()):
        return "plain", units, [text]
    start, end = (after_units(text, k) for k in sorted((one % (units + 1), two % (units + 1))))
    return "spm" if first % 100 < recipe.suffix_first_percent else "psm", units, [text[:start], text[start:end], text[end:]]


def _written(form: str, parts: list[str], recipe: Recipe) -> Iterator[str]:
    """The transformed text in pieces, markers on their own."""
    order = {"plain": ((None, 0),), "psm": ((recipe.prefix, 0), (recipe.suffix, 2), (recipe.middle, 1)),
             "spm": ((recipe.suffix, 2), (recipe.prefix, 0), (recipe.middle, 1))}[form]
    for marker, section in order:
        if marker:
            yield marker
        for k in range(0, len(parts[section]), PIECE_CHARS):
            yield parts[section][k:k + PIECE_CHARS]


def _packed(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows in batches that hold a bounded number of characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[3] or "")
        if len(held) == TOGETHER or chars > 64 * PIECE_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held, strict=True), _ARROW, strict=True)], schema=_ARROW)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held, strict=True), _ARROW, strict=True)], schema=_ARROW)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            yield from zip(*(c.to_pylist() for c in batch.slice(k, 500).columns), strict=True)


def cut(documents: DataFrame, recipe: Recipe = Recipe(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of the transformed texts, those of a document in one partition and in order.

    Rows are numbered first, so that documents that share an id, or have none, stay apart. ``documents`` should be a
    stored table or a checkpoint, which gives the same numbers when a lost task runs again.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def all_rows() -> Iterator[tuple]:
            for row, name, text in _rows(batches):
                form, units, parts = split_text(text or "", name or "", recipe)
                sizes = (None, None) if form == "plain" else (len(parts[0]), len(parts[1]))
                yield row, -1, -1, None, name, units, form, *sizes
                for at, piece in enumerate(_written(form, parts, recipe)):
                    yield row, None, at, piece, None, None, form, None, None

        yield from _packed(all_rows())

    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("string"), F.col(text_col))
    return texts.mapInArrow(pieces, _PIECES).repartition("row").sortWithinPartitions("row", "at")


def _fold(pieces: DataFrame, start, recipe: Recipe | None = None) -> DataFrame:
    """One row per document, with what ``start()`` made of its pieces in ``piece``; with a recipe also the pieces by section.

    ``start`` gives an object with ``add(piece)`` and ``result()``. Only the order of rows tells where a text ends.
    """
    sections = recipe.sections() if recipe else {}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> Iterator[tuple]:
            head, made, section = None, None, 0
            for row in _rows(batches):
                piece = row[3]
                if row[2] < 0:
                    if head:
                        yield *head[:3], made.result(), *head[4:]
                    head, made, section = row, start(piece), 0
                    continue
                made.add(piece)
                if recipe and row[6] != "plain" and piece in sections:
                    section = sections[piece]
                elif recipe:
                    yield row[0], section, row[2], piece, *row[4:]
            if head:
                yield *head[:3], made.result(), *head[4:]

        yield from _packed(told())

    return pieces.mapInArrow(read, _PIECES)


class _Joined:
    """Joins pieces to the whole text."""

    def __init__(self, _before: str | None):
        self.parts: list[str] = []

    def add(self, piece: str) -> None:
        self.parts.append(piece)

    def result(self) -> str:
        return "".join(self.parts)


class _Digest:
    """SHA-256 of pieces read one by one, behind an earlier result if there is one."""

    def __init__(self, before: str | None):
        self.before, self.sum = before, sha256()

    def add(self, piece: str) -> None:
        self.sum.update(piece.encode())

    def result(self) -> str:
        return (self.before or "") + self.sum.hexdigest()


def _described(rows: DataFrame, documents: DataFrame, id_col: str, *made) -> DataFrame:
    return rows.select(F.col("id").cast(documents.schema[id_col].dataType).alias(id_col), F.col("units").alias("n"), "form",
                       "prefix_chars", "middle_chars", *made)


def transform(documents: DataFrame, recipe: Recipe = Recipe(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The training text of every document.

    Returns a row per row of ``documents``: the id, ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars`` (code
    points; null if plain) and ``text``. Texts are plain, that is unchanged, if they are null or empty, hold a marker,
    or aren't drawn. Rows that repeat an id are drawn alike; rows without one share a draw.
    """
    return _described(_fold(cut(documents, recipe, id_col, text_col), _Joined), documents, id_col, F.col("piece").alias("text"))


def digest(documents: DataFrame, recipe: Recipe = Recipe(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``transform``, with digests in place of texts, which are never held whole.

    ``output_sha256`` is of the training text, ``restored_sha256`` of the original rebuilt from it.
    """
    written = _fold(cut(documents, recipe, id_col, text_col), _Digest, recipe)
    restored = _fold(written.sortWithinPartitions("row", "section", "at"), _Digest)
    return _described(restored, documents, id_col, F.substring("piece", 1, 64).alias("output_sha256"),
                      F.substring("piece", 65, 64).alias("restored_sha256"))
