"""Mixing sources to target weights without sorting documents.

Every document has a pseudo-random place (a hash of its id); the few that hold a large
share of their source come first, so that the boundary falls among small ones. A source whose
target is below its size takes the documents placed below a threshold; one whose
target is above takes every document once or more, and those below the threshold
once again. Thresholds come from histograms: sum the words by source and hash
bucket, find the bucket where the running sum reaches the budget, and refine only
that bucket. Where the document at the boundary is too large for what is left of the budget, it is left out
and the rest goes to smaller documents behind it, by a threshold of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.llm.common import WORD_PATTERN, broadcast_if_small, materialise, positions

PLACE_BITS = 60
LEVEL_BITS = 12
#: Thresholds for each source at most, and the share of its target that may stay open before the last.
MOST_CUTS, OPEN_SHARE = 5, 0.005


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Add ``weight`` to a table of sources: the given ones in turn, in order of ``source``, null last."""
    ranked = positions(sources, [F.col("source").asc_nulls_last()], "place")
    turn = (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")
    return ranked.withColumn("weight", F.element_at(F.lit(list(weights)), turn)).drop("place")


def set_targets(sources: DataFrame, total: float, most_repeats: int) -> DataFrame:
    """Share ``total`` words among sources by weight, none above ``most_repeats`` times its size.

    What a full source can't take is shared again by weight among the others, until
    none is above its limit. Each round is one sum over the table of sources.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    rate, full = 0.0, -1
    while True:
        is_full = (F.col("weight") * F.lit(rate) >= cap) | (F.col("weight") <= 0)
        held, open_weight, now_full = sources.agg(
            F.sum(F.when(is_full & (F.col("weight") > 0), cap)), F.sum(F.when(~is_full, F.col("weight"))),
            F.count(F.when(is_full, 1))).first()
        if not open_weight or now_full == full:
            break
        rate, full = (total - (held or 0.0)) / open_weight, now_full
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(cap, F.col("weight") * F.lit(rate)))
                              .otherwise(F.lit(0.0)))


def _boundary(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """The bucket of places where each source's running sum of words reaches ``more``.

    Returns ``source``, ``start`` and ``end`` of the bucket, ``words`` in it and ``more``, those wanted of it. Mostly it holds one document.
    Sources without enough words have no row.
    """
    edge = sources.select("source", "more", F.lit(0).cast("long").alias("start"))
    level = PLACE_BITS
    while True:
        level -= LEVEL_BITS
        width = 1 << level
        inside = sized.alias("d").join(edge.alias("e"), F.expr(
            f"d.source <=> e.source and d.place >= e.start and d.place < e.start + {width << LEVEL_BITS}"))
        bucket = (F.shiftright(F.col("d.place"), level) * width).alias("start")
        sums = inside.groupBy("d.source", bucket).agg(
            F.first("e.more").alias("more"), F.sum("d.size").alias("words"), F.count("*").alias("docs"))
        upto = Window.partitionBy("source").orderBy("start")
        run = sums.withColumn("upto", F.sum("words").over(upto))
        # the first bucket whose running sum reaches the budget holds the boundary
        reached = run.where("upto >= more").groupBy("source").agg(
            F.min(F.struct("start", "upto", "words", "docs", "more")).alias("b"))
        edge = materialise(reached.select(
            "source", "b.start", "b.words", "b.docs", (F.col("b.more") - F.col("b.upto") + F.col("b.words")).alias("more")))
        if level == 0 or edge.where("docs > 1").isEmpty():
            break
    return edge.select("source", "start", (F.col("start") + width).alias("end"), "words", "more")


def _cuts(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source, which documents are taken once more: ``cuts``, an array of place ``start``, place ``end`` and ``most`` words.

    ``sources`` has ``source``, ``target`` and ``more`` (words still wanted after whole passes).
    """
    # ``since``: first place not yet decided; ``most``: size of the largest document that still fits; ``skipped``: the last one left out
    wanting, found = sources.select(
        "*", F.lit(0).cast("long").alias("since"), F.lit(1 << 62).alias("most"),
        F.lit(None).cast("struct<start: long, end: long, over: double>").alias("skipped")), None
    for turn in range(MOST_CUTS):
        left = sized.alias("d").join(F.broadcast(wanting.alias("w")), F.expr(
            "d.source <=> w.source and d.place >= w.since and d.size <= w.most")).select("d.*")
        edge = _boundary(left, wanting).select(*[F.col(c).alias(f"edge_{c}") for c in ("source", "start", "end", "words", "more")])
        rest = left.groupBy(F.col("source").alias("rest_source")).agg(F.sum("size").alias("rest"))
        at = wanting.join(F.broadcast(edge), F.expr("source <=> edge_source"), "left").join(
            F.broadcast(rest), F.expr("source <=> rest_source"), "left")
        over = F.col("edge_words") - F.col("edge_more")
        # the document at the boundary is taken if it hardly exceeds the budget, the last time if that comes nearer to it
        fits = over <= (F.col("edge_more") if turn == MOST_CUTS - 1 else F.least("edge_more", F.col("target") * OPEN_SHARE))
        # what is left may not fill the gap: then the document left out before can be the better choice
        back = F.col("edge_start").isNull() & (F.col("skipped.over") < F.col("more") - F.coalesce("rest", F.lit(0)))
        until = F.when(F.col("edge_start").isNull(), 1 << PLACE_BITS).when(fits, F.col("edge_end")).otherwise(F.col("edge_start"))
        cut = F.when(back, F.struct(F.lit(turn).alias("turn"), F.col("skipped.start").alias("start"), F.col("skipped.end").alias("end"),
                                    F.lit(1 << 62).alias("most"))).otherwise(
            F.struct(F.lit(turn).alias("turn"), F.col("since").alias("start"), until.alias("end"), "most"))
        at = materialise(at.select("*", cut.alias("cut"), fits.alias("fits"), over.alias("over")))
        cuts = at.select("source", "cut")
        found = cuts if found is None else found.unionByName(cuts)
        wanting = at.where(~F.col("fits") & (F.col("edge_more") > F.col("target") * OPEN_SHARE)).select(
            "source", "target", F.col("edge_more").alias("more"), F.col("edge_end").alias("since"), F.floor("edge_more").alias("most"),
            F.struct(F.col("edge_start").alias("start"), F.col("edge_end").alias("end"), F.col("over").cast("double").alias("over")).alias("skipped"))
        if wanting.isEmpty():
            break
    return found.groupBy("source").agg(F.sort_array(F.collect_list("cut")).alias("cuts"))


def _place(id_hash: Column, size: Column, source_size: Column) -> Column:
    """A document's place: pseudo-random by its id, behind those with a much larger share of their source.

    The ranks are a quarter of the source, a sixteenth, a sixty-fourth (63 documents at most) and all others.
    """
    large = sum(((size * share >= source_size).cast("long") for share in (4, 16, 64)), F.lit(0))
    return (3 - large) * (1 << (PLACE_BITS - 2)) + F.shiftrightunsigned(id_hash, 66 - PLACE_BITS)


def plan_mix(documents: DataFrame, weights=cyclic_weights, share: float = 1.0, most_repeats: int = 3,
             id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Decide for each source how often the mix takes its documents.

    Returns ``of`` (the source), ``source_size``, ``target`` (both in words), ``passes`` (times that every document is
    taken) and ``cuts`` (which ones are taken once more). See ``mix``.
    """
    sized = materialise(documents.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                                         F.xxhash64(id_col).alias("id_hash")))
    sources = materialise(weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = set_targets(sources, total * share, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = materialise(sources.withColumn("passes", F.least(whole, F.lit(most_repeats)).cast("long")).withColumn(
        "more", F.when(F.col("passes") < most_repeats, F.col("target") - F.col("passes") * F.col("source_size"))
        .otherwise(0.0)))
    wanting = sources.where("more > 0").select("source", "target", "more", "source_size")
    placed = sized.join(broadcast_if_small(wanting.select(F.col("source").alias("of"), "source_size")), F.expr("source <=> of")).select(
        "source", "size", _place(F.col("id_hash"), F.col("size"), F.col("source_size")).alias("place"))
    cuts = _cuts(materialise(placed), wanting.drop("source_size"))
    return materialise(sources.alias("s").join(cuts.alias("c"), F.expr("s.source <=> c.source"), "left").select(
        F.col("s.source").alias("of"), "source_size", "target", "passes", "cuts"))


def _repeats(id_hash: Column, size: Column, source_size: str, passes: str, cuts: str) -> Column:
    """How often a document is taken, by the columns of its source's plan."""
    place = _place(id_hash, size, F.col(source_size))
    once_more = F.exists(cuts, lambda c: (place >= c.start) & (place < c.end) & (size <= c.most))
    return F.col(passes) + F.coalesce(once_more, F.lit(False)).cast("long")


def mix(documents: DataFrame, weights=cyclic_weights, share: float = 1.0, most_repeats: int = 3,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Decide how many times the mix takes each document.

    ``weights`` turns a table (``source``, ``source_size``) into one with ``weight``;
    the sources share ``share`` times all words by weight, each at most
    ``most_repeats`` times its own words. Returns a row per document: the id,
    ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted of its
    source), ``repeats`` and ``taken`` (``size * repeats``).

    Null and empty texts have size 0. A null source is a source of its own. Rows that
    repeat an id and size are decided alike. Documents are taken whole, so a source may miss its
    target by a part of a document; smaller ones fill most of such gaps. An empty table gives an empty one.
    """
    plan = plan_mix(documents, weights, share, most_repeats, id_col, source_col, text_col)
    sized = documents.select(F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    repeats = _repeats(F.xxhash64(id_col), F.col("size"), "source_size", "passes", "cuts")
    return (sized.join(broadcast_if_small(plan), F.expr("source <=> of"))
            .select(id_col, "source", "size", "source_size", "target", repeats.alias("repeats"),
                    (F.col("size") * repeats).alias("taken")))


def take_mix(documents: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source",
             text_col: str = "text") -> DataFrame:
    """The documents of a mix, each as many times as its source's ``plan`` says, with their own columns."""
    by_source = broadcast_if_small(plan.select(*[F.col(c).alias(f"_{c}") for c in ("of", "source_size", "passes", "cuts")]))
    joined = documents.withColumn("_size", word_count(F.col(text_col))).join(by_source, F.col(source_col).eqNullSafe(F.col("_of")))
    repeats = _repeats(F.xxhash64(id_col), F.col("_size"), "_source_size", "_passes", "_cuts").cast("int")
    return joined.select(*documents.columns, F.explode(F.array_repeat(F.lit(True), repeats)).alias("_taken")).drop("_taken")
