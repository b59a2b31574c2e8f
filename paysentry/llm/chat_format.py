"""Recovers the turns of raw chat transcripts and renders them in one canonical form.

A hidden Markov model reads a transcript line by line. Its states say who speaks and
whether the line begins a turn; it sees speaker markers (``User:``, ``### Assistant``) and a few
features of the line, so it also bridges missing or misleading markers. The most
likely states come from the Viterbi algorithm. Transcripts of any length are split into
blocks: each block first sums up its best paths between all pairs of states, these sums are
chained, and then the block's own path is decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.llm.common import materialise, positions

ROLES = ("system", "user", "assistant")
#: Names that announce a speaker of each role.
SPEAKERS = {"system": ("system", "instructions"), "user": ("user", "human", "customer", "q"),
            "assistant": ("assistant", "ai", "bot", "agent", "a")}
STATES = 2 * len(ROLES)  # 2 * role begins a turn, 2 * role + 1 goes on with it
SYMBOLS = 32
BLOCK_LINES = 2000

_ROLE_OF = {name: k for k, role in enumerate(ROLES) for name in SPEAKERS[role]}
_MARKER = re.compile(r"^\s*(?:#{1,4}\s*|\*\*|\[|<\|?)?(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True))
                     + r")\s*(?:\*\*:?|:\*\*|\]:?|\|?>|:|$)\s*", re.IGNORECASE)


def marker(line: str) -> tuple[int, str]:
    """The role that a line's marker names (-1 without one) and the line after it."""
    found = _MARKER.match(line)
    return (_ROLE_OF[found[1].lower()], line[found.end():]) if found else (-1, line)


def symbol(line: str | None) -> int:
    """What the model sees of a line: its marker, a question mark at its end, its length."""
    role, rest = marker(line or "")
    return (role + 1) * 8 + 4 * rest.rstrip().endswith("?") + 2 * (len(rest) > 120) + (not rest.strip())


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        state = rows["role"].map(ROLES.index).to_numpy() * 2 + ~rows["begins"].to_numpy(dtype=bool)
        seen = np.array([symbol(x) for x in rows["text"]], dtype=np.int64)
        inside = rows["conv_id"].to_numpy()[1:] == rows["conv_id"].to_numpy()[:-1]
        yield pd.DataFrame({"kind": "seen", "a": state, "b": seen})
        yield pd.DataFrame({"kind": "next", "a": state[:-1][inside], "b": state[1:][inside]})


def fit(lines: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of moves between states and of what each state shows.

    ``lines``: ``conv_id``, ``line_no``, ``text``, ``role`` and ``begins`` (whether the line begins a turn). Only
    counts reach the driver. Every possible move and sight counts half a time more.
    """
    placed = positions(lines.where(F.col("role").isin(*ROLES)).select("conv_id", "line_no", "text", "role", "begins"),
                       [F.col("conv_id"), F.col("line_no")], "place")
    counts = placed.mapInPandas(_count, "kind string, a int, b int").groupBy("kind", "a", "b").count().toPandas()
    moves, sights = np.full((STATES, STATES), 0.5), np.full((STATES, SYMBOLS), 0.5)
    for row in counts.itertuples():
        (moves if row.kind == "next" else sights)[row.a, row.b] += row.count
    going_on = np.arange(1, STATES, 2)
    moves[:, going_on] = np.where(np.arange(STATES)[:, None] // 2 == going_on // 2, moves[:, going_on], 0)  # only with one's own turn
    with np.errstate(divide="ignore"):
        return np.log(moves / moves.sum(axis=1, keepdims=True)), np.log(sights / sights.sum(axis=1, keepdims=True))


def best_paths(seen: np.ndarray, moves: np.ndarray, sights: np.ndarray) -> np.ndarray:
    """For each state before the lines (row) and at the last line (column), the best path's log probability."""
    best = np.where(np.eye(STATES, dtype=bool), 0.0, -np.inf)
    for s in seen:
        best = (best[:, :, None] + moves).max(axis=1) + sights[:, s]
    return best


def viterbi(seen: np.ndarray, start: np.ndarray, last: int, moves: np.ndarray, sights: np.ndarray) -> np.ndarray:
    """The most likely states of lines, from the log probabilities ``start`` of the first line's state on.

    ``last``: the state that the last line is known to have, or -1.
    """
    best, back = start + sights[:, seen[0]], []
    for s in seen[1:]:
        ways = best[:, None] + moves
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + sights[:, s]
    path = [int(best.argmax()) if last < 0 else last]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return np.array(path[::-1])


_FIRST = np.where(np.arange(STATES) % 2 == 0, 0.0, -np.inf)  # a transcript opens with a new turn


def parse(lines: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Recover the turns of transcripts given as lines (``conv_id``, ``line_no``, ``text``).

    Returns ``conv_id``, ``turn`` (from 0), ``role`` and ``text`` without speaker markers. Null lines are empty.
    Lines that share a number keep any order; lines without a ``conv_id`` belong to one transcript.
    """
    moves, sights = model
    placed = positions(lines.select("conv_id", "line_no", F.coalesce("text", F.lit("")).alias("text")),
                       [F.col("conv_id"), F.col("line_no"), F.col("text")], "place")
    rows = placed.withColumn("block", F.floor(F.col("place") / BLOCK_LINES)).withColumn("conv", F.coalesce(
        F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")))

    def edges(block: pd.DataFrame) -> pd.DataFrame:
        """Sum up the transcripts at both ends of a block, which may go on in others."""
        block = block.sort_values("place")
        out = []
        for conv in dict.fromkeys([block["conv"].iloc[0], block["conv"].iloc[-1]]):
            seen = np.array([symbol(x) for x in block["text"][block["conv"] == conv]])
            rest = best_paths(seen[1:], moves, sights)
            opening = (_FIRST + sights[:, seen[0]])[:, None] + rest
            out.append((block["block"].iloc[0], conv, best_paths(seen, moves, sights).ravel(), opening.max(axis=0)))
        return pd.DataFrame(out, columns=["block", "conv", "paths", "opening"])

    def chain(parts: pd.DataFrame) -> pd.DataFrame:
        """The state at the end of each part of one transcript."""
        parts = parts.sort_values("block")
        best, back = np.array(parts["opening"].iloc[0]), []
        for paths in parts["paths"].iloc[1:]:
            ways = best[:, None] + np.array(paths).reshape(STATES, STATES)
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0)
        states = [int(best.argmax())]
        for came in reversed(back):
            states.append(int(came[states[-1]]))
        states = states[::-1]
        return pd.DataFrame({"block": parts["block"], "conv": parts["conv"], "before": [-1, *states[:-1]], "last": states})

    def decode(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        ends = {k.conv: (k.before, k.last) for k in known.itertuples()}
        states = np.zeros(len(block), dtype=np.int64)
        for conv, at in block.groupby("conv").indices.items():
            before, last = ends.get(conv, (-1, -1))
            seen = np.array([symbol(x) for x in block["text"].iloc[at]])
            states[at] = viterbi(seen, _FIRST if before < 0 else moves[before], last, moves, sights)
        begins = states % 2 == 0
        text = [marker(x)[1] if b and marker(x)[0] == s // 2 else x for x, s, b in zip(block["text"], states, begins, strict=True)]
        return pd.DataFrame({"conv_id": block["conv_id"], "place": block["place"], "block": block["block"],
                             "role": [ROLES[s // 2] for s in states], "begins": begins.astype(int), "text": text})

    ends = rows.groupBy("block").applyInPandas(edges, "block long, conv string, paths array<double>, opening array<double>")
    known = ends.groupBy("conv").applyInPandas(chain, "block long, conv string, before int, last int")
    kind = dict(lines.dtypes)["conv_id"]
    told = materialise(rows.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        decode, f"conv_id {kind}, place long, block long, role string, begins int, text string"))
    # number turns: those begun in a transcript's earlier blocks, then those in the block
    begun = told.groupBy("conv_id", "block").agg(F.sum("begins").alias("begun"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = begun.select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"),
                         F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("conv_id", "block").orderBy("place")
    numbered = told.withColumn("here", F.sum("begins").over(inside)).join(
        begun, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")))
    spoken = numbered.groupBy("conv_id", (F.col("before") + F.col("here") - 1).alias("turn")).agg(
        F.first("role").alias("role"), F.sort_array(F.collect_list(F.struct("place", "text"))).alias("lines"))
    return spoken.select("conv_id", "turn", "role", F.btrim(F.array_join("lines.text", "\n"), F.lit(" \t\r\n")).alias("text"))


def render(turns: DataFrame) -> DataFrame:
    """Add ``rendered``, each turn between ``<|im_start|>role`` and ``<|im_end|>``; a transcript is its turns in order."""
    return turns.withColumn("rendered", F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n")))
