"""Sharding documents by extendible hashing.

A directory is indexed by the leading bits of each document's hash. It starts as
one bucket; only buckets above the byte limit split on one more bit, until every
shard fits. A histogram over the next bits of the oversized buckets decides several
splits in one pass over narrow rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.common import broadcast_if_small, materialise
from paysentry.sources.files import has_data_files

#: Hash bits: the leading ones come from the id, the rest tell apart rows that share an id.
HASH_BITS, ROW_BITS = 63, 15
STEP_BITS = 9

_CELLS = "cell long, shard string, shard_bytes long, shard_docs long, open boolean"


def _split(limit: int, depth: int, bits: int):
    """Split one bucket of ``depth`` bits by the sums of its cells, which have ``bits`` more."""

    def buckets(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("cell", ignore_index=True)
        low = cells["cell"].to_numpy() & ((1 << bits) - 1)
        sums, docs = cells["bytes"].to_numpy(), cells["docs"].to_numpy()
        out, todo = [], [(0, len(cells), 0)]
        while todo:
            a, b, more = todo.pop()
            if a == b:
                continue
            size, count = int(sums[a:b].sum()), int(docs[a:b].sum())
            over = size > limit and count > 1 and depth + more < HASH_BITS
            if over and more < bits:
                half = a + int((low[a:b] >> (bits - more - 1) & 1).searchsorted(1))
                todo += [(a, half, more + 1), (half, b, more + 1)]
                continue
            prefix = int(cells["cell"].iloc[a]) >> (bits - more)
            name = format(prefix, f"0{depth + more}b") if depth + more else ""
            out.append(cells[["cell"]].iloc[a:b].assign(shard=name, shard_bytes=size, shard_docs=count, open=over))
        return pd.concat(out)

    return buckets


def _place(id_col: str) -> Column:
    """A row's hash: bits of its id, then some of its own."""
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - HASH_BITS + ROW_BITS)
    return F.shiftleft(key, ROW_BITS) + F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << ROW_BITS))


def directory(documents: DataFrame, limit_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shards: ``shard`` (its hash bits as text), ``depth`` (how many), ``prefix`` (as a number), ``shard_bytes`` and ``shard_docs``."""
    left = materialise(documents.select(_place(id_col).alias("place"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes")))
    done, depth = None, 0
    while True:
        bits = min(STEP_BITS, HASH_BITS - depth)
        left = left.withColumn("cell", F.shiftright("place", HASH_BITS - depth - bits))
        sums = left.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs"))
        cells = materialise(sums.groupBy(F.shiftright("cell", bits)).applyInPandas(_split(limit_bytes, depth, bits), _CELLS))
        fit = cells.where("not open").select("shard", "shard_bytes", "shard_docs").distinct()
        done = fit if done is None else done.unionByName(fit)
        if cells.where("open").isEmpty():
            break
        left = left.join(broadcast_if_small(cells.where("open").select("cell")), "cell").select("place", "bytes")
        depth += bits
    return done.select("shard", F.length("shard").alias("depth"), F.coalesce(F.conv("shard", 2, 10).cast("long"), F.lit(0)).alias("prefix"),
                       "shard_bytes", "shard_docs")


def assign_shards(documents: DataFrame, limit_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard whose texts hold ``limit_bytes`` at most.

    Returns the rows of ``documents`` with ``shard`` (the bits that a row's hash shares with the others there; empty for
    the only shard), ``shard_bytes`` and ``shard_docs``; columns of these names are replaced. A text longer than the limit gets a shard of its
    own. Null and empty texts have 0 bytes. Rows that share an id, or have none, stay
    together unless they exceed the limit; then further hash bits split them as well. ``documents`` should be a stored table or a
    checkpoint, whose rows come in the same order each time.
    """
    shards = materialise(directory(documents, limit_bytes, id_col, text_col))
    depths = [r[0] for r in shards.select("depth").distinct().collect()]
    # a row meets one entry of the directory, at one of its few depths
    prefixes = F.array(*[F.struct(F.lit(d).alias("depth"), F.shiftright("_place", HASH_BITS - d).alias("prefix")) for d in depths])
    placed = documents.drop("shard", "shard_bytes", "shard_docs").withColumn("_place", _place(id_col))
    entry = broadcast_if_small(shards.select(F.struct("depth", "prefix").alias("_entry"), "shard", "shard_bytes", "shard_docs"))
    return placed.withColumn("_entry", F.explode(prefixes)).join(entry, "_entry").drop("_entry", "_place")


def write_shards(documents: DataFrame, path: str, limit_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all documents to the new folder ``path``, each shard to its own folder ``shard=s<bits>``; see ``assign_shards``.

    A shard is one file, as its texts fit the limit.
    """
    rows = assign_shards(documents, limit_bytes, id_col, text_col).drop("shard_bytes", "shard_docs")
    rows.withColumn("shard", F.concat(F.lit("s"), "shard")).repartition("shard").write.partitionBy("shard").parquet(path)


def describe_shards(spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What lies in the shards at ``path``: for each document its id, ``bytes``, ``shard``, ``shard_bytes`` and ``shard_docs``."""
    if not has_data_files(spark, path):
        return spark.createDataFrame([], f"{id_col} long, bytes long, shard string, shard_bytes long, shard_docs long")
    rows = spark.read.parquet(path).select(
        id_col, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"), F.substring("shard", 2, HASH_BITS).alias("shard"))
    sums = rows.groupBy(F.col("shard").alias("of")).agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_docs"))
    return rows.join(broadcast_if_small(sums), F.col("shard") == F.col("of")).drop("of")
