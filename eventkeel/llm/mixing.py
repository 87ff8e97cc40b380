"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words from its weight. Among all document rates that
meet the targets, entropy balancing takes those nearest to 1. A document's rate is then the
exponential of its size times its source's multiplier: a source that must grow repeats its long
documents more often, and one that must shrink leaves them out first. The multipliers solve a
convex problem whose gradient and curvature are sums over documents, one grouped aggregation
for each Newton step. Rates then become whole copies: each rate's whole part, and one copy more
for a pseudo-random choice, likelier for larger remainders, that fills the target until no other
document fits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeel.llm.tables import WORD, free_name, stored, with_row_keys

TOLERANCE = 1e-9
BIN_DIGITS = 4
PAST_ALL = "~"  # comes after every hexadecimal digit


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Deal ``weights`` to the sources in the order of their code points, null last, and repeat them.

    Sources are range-partitioned and numbered inside each partition, then moved up by the
    number of sources before it, so no task needs to hold them all.
    """
    order = [F.col("source").isNull(), F.col("source")]
    placed = stored(sources.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "sources")
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    rank = F.col("earlier") + F.col("row") - F.col("first")
    dealt = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    return placed.join(F.broadcast(parts), "part").select("source", "source_size", dealt.cast("double").alias("weight"))


def fill_targets(weighted: DataFrame, limit: float) -> DataFrame:
    """Share all words by weight, with no source above ``limit`` times its own size.

    What a full source can't take is shared again among the others by weight. Each pass over
    the source table finds the share per unit of weight for those not yet full; the driver
    sees one row per pass. It ends when a pass fills no further source.
    """
    size, weight, most = F.col("source_size"), F.col("weight"), limit * F.col("source_size")
    total, share = weighted.agg(F.sum(size)).first()[0] or 0, 0.0
    while True:
        full = most <= share * weight
        taken, left = weighted.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, weight))).first()
        if not left:
            break
        new = (total - (taken or 0.0)) / left
        if new <= share * (1 + 1e-12):
            break
        share = new
    return weighted.withColumn("target", F.least(most, share * weight))


def tilt(size: Column, multiplier: Column, limit: float) -> Column:
    """The rate of a document with ``size`` words."""
    return F.least(F.exp(multiplier * size), F.lit(limit))


def balance(rows: DataFrame, targets: DataFrame, limit: float) -> DataFrame:
    """Add to each source the ``multiplier`` with which its tilted documents add up to ``target``.

    Newton steps on the logarithm of the sum start from the bound that the largest document
    gives. A step that leaves the interval known to hold the solution is replaced by the
    interval's geometric mean. Documents are counted by source and size once, so a step reads
    that count, not the documents. The driver sees whether any source is still open.
    """
    sizes = stored(rows.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")), "mix-counts")
    ends = sizes.groupBy(F.col("source").alias("s")).agg(F.min("size").alias("least"), F.max("size").alias("most"))
    growth, target = F.log(F.col("target") / F.col("source_size")), F.col("target")
    far = F.when(growth > 0, F.lit(math.log(limit))).otherwise(growth) / F.col("least")
    state = targets.join(ends, F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "target", (growth / F.col("most")).alias("multiplier"), (growth / F.col("most")).alias("near"), far.alias("far"), F.lit(True).alias("open"))
    rate, words = tilt(F.col("size"), F.col("multiplier"), limit), F.col("documents") * F.col("size")
    while True:
        state = stored(state, "mix-multipliers")
        if state.where("open").isEmpty():
            found = state.select(F.col("source").alias("s"), "multiplier")
            return targets.join(found, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
        asked = state.where("open").select(F.col("source").alias("s"), "multiplier")
        sums = sizes.join(asked, F.col("source").eqNullSafe(F.col("s"))).groupBy("s").agg(
            F.sum(words * rate).alias("total"), F.sum(F.when(rate < limit, words * F.col("size") * rate)).alias("slope"))
        short = F.log(target / F.col("total"))
        # The near end is the one towards 0: there a growing source is too small and a shrinking one too large.
        at_near = F.signum(short) == F.signum("far")
        near, end = F.when(at_near, F.col("multiplier")).otherwise(F.col("near")), F.when(at_near, F.col("far")).otherwise(F.col("multiplier"))
        step = F.col("multiplier") + F.try_divide(short * F.col("total"), F.col("slope"))
        state = state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "target", "multiplier", near.alias("near"), end.alias("far"), step.alias("step"),
            (F.col("open") & (F.abs(short) > TOLERANCE)).alias("open"))
        inside = (F.abs("step") > F.abs("near")) & (F.abs("step") < F.abs("far"))
        new = F.when(inside, F.col("step")).otherwise(F.signum("far") * F.sqrt(F.col("near") * F.col("far")))
        moves = F.col("open") & (new != F.col("near")) & (new != F.col("far"))
        state = state.select("source", "target", F.when(moves, new).otherwise(F.col("multiplier")).alias("multiplier"), "near", "far", moves.alias("open"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), limit: int = 3,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Say how often each document enters a mix in which sources have the given weights.

    Returns one row per input row: ``id``, ``size`` (words), ``source_size``, ``target`` (its
    source's words in the mix), ``copies`` and ``taken`` (``copies * size``). ``copies`` is at
    most ``limit``. A source stays below its target by less than the smallest document whose rate
    was rounded down. A null source is a source of its own. A document without
    words, or of a source without words, is taken 0 times. Rows that repeat an id or have none
    are documents of their own. An empty table gives an empty result.
    """
    return _copies(docs, F.monotonically_increasing_id(), weights, limit, id_col, text_col, source_col).drop("row")


def _copies(docs: DataFrame, row: Column, weights: tuple[int, ...], limit: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The result of ``mix_sources`` with ``row``, a number that no two rows share."""
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                              word_count(F.col(text_col)).alias("size"), row.alias("row"),
                              F.xxhash64(F.col(id_col), F.col(text_col), F.lit("mix")).alias("spot")), "mix-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = fill_targets(stored(source_weights(sources, weights), "mix-weights"), float(limit))
    solved = stored(balance(rows, targets, float(limit)), "mix-targets").withColumnRenamed("source", "s")
    rate = F.when(F.col("size") > 0, tilt(F.col("size"), F.col("multiplier"), float(limit))).otherwise(0.0)
    rounded = rows.join(solved, F.col("source").eqNullSafe(F.col("s"))).select(
        "id", "source", "size", "source_size", "target", "row", "spot", rate.alias("rate"), F.floor(rate + TOLERANCE).alias("whole"))
    # The larger the remainder, the earlier a document's place is likely to be. The order is the
    # same however rows are partitioned; only equal rows need their number.
    digits = lambda column, n=16: F.lpad(F.hex(column), n, "0")
    chance = (F.shiftrightunsigned("spot", 11) + 0.5) / 2.0**53
    wait = chance / F.greatest(F.col("rate") - F.col("whole"), F.lit(TOLERANCE))
    place = F.concat(digits(F.floor(wait / (1 + wait) * 2.0**52), 13), digits("spot"), digits("row"))
    rounded = stored(rounded.select("id", "source", "size", "source_size", "target", "row", "whole", F.when(
        (F.col("size") > 0) & (F.col("whole") < limit), place).alias("place")), "mix-rates")
    gap = F.greatest(F.first("target") - F.sum(F.col("whole") * F.col("size")), F.lit(0.0))
    gaps = fill_gaps(rounded, rounded.groupBy("source").agg(gap.alias("missing"))).withColumnRenamed("source", "s")
    extra = F.exists("spans", lambda span: (F.col("place") >= span["start"]) & (F.col("place") < span["stop"]) & (F.col("size") <= span["most"]))
    copies = F.col("whole") + F.coalesce(extra, F.lit(False)).cast("bigint")
    return rounded.join(gaps, F.col("source").eqNullSafe(F.col("s"))).select(
        "id", "size", "source_size", "target", copies.cast("bigint").alias("copies"),
        (copies * F.col("size")).cast("bigint").alias("taken"), "row")


def fill_gaps(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Choose the documents with a copy more, so that no other document fits what is ``missing`` in its source.

    Documents are taken in the order of ``place`` up to the first that doesn't fit. That one is
    left out with all larger than the gap, and the search goes on behind it until none fits.
    Each pass counts words per bin, and looks inside the bin where the gap is full until this
    holds one document. The order is random, so the sizes that still fit shrink fast and the
    passes grow with the logarithm of the source. The driver sees whether any source is open.

    Rows without a place take no part. Returns ``source`` and ``spans``: from ``start`` to
    before ``stop``, documents of at most ``most`` words are chosen.
    """
    running = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    rates = rates.select("*", F.lit("").alias("start"), F.col("missing").alias("most"), F.lit("").alias("bin"), (F.col("missing") > 0).alias("open"),
                         F.array().cast("array<struct<start:string,stop:string,most:double>>").alias("spans"))
    while True:
        rates = stored(rates, "mix-gaps")
        if rates.where("open").isEmpty():
            return rates.select("source", "spans")
        searched = rates.where("open").select(F.col("source").alias("s"), "start", "most", "missing", F.col("bin").alias("within"))
        inside = rows.where("place is not null").join(searched, F.col("source").eqNullSafe(F.col("s"))).where(
            (F.col("size") <= F.col("most")) & (F.col("place") >= F.col("start")) & F.col("place").startswith(F.col("within")))
        bins = inside.groupBy("source", F.substr("place", F.lit(1), F.length("within") + BIN_DIGITS).alias("bin")).agg(
            F.sum("size").alias("n"), F.count(F.lit(1)).alias("documents"), F.first("missing").alias("gap"))
        over = F.sum("n").over(running) > F.col("gap")
        found = bins.select(F.col("source").alias("s"), "bin", "n", "documents", over.alias("over")).groupBy("s").agg(
            F.min(F.when(F.col("over"), F.struct("bin", "documents"))).alias("next"), F.sum(F.when(~F.col("over"), F.col("n"))).alias("filled"))
        left = F.col("missing") - F.coalesce("filled", F.lit(0))
        deeper, ended = F.coalesce(F.col("next.documents") > 1, F.lit(False)), F.col("next").isNull()
        span = F.struct("start", F.coalesce("next.bin", F.lit(PAST_ALL)).alias("stop"), "most")
        rates = rates.join(found, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", left.alias("missing"),
            F.when(deeper | ended, F.col("start")).otherwise(F.col("next.bin")).alias("start"),
            F.when(deeper, F.col("most")).otherwise(left).alias("most"),
            F.when(deeper, F.col("next.bin")).otherwise("").alias("bin"),
            (F.col("open") & ~ended & (deeper | (left > 0))).alias("open"),
            F.when(F.col("open") & ~deeper, F.array_append("spans", span)).otherwise(F.col("spans")).alias("spans"))


def apply_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), limit: int = 3, id_col: str = "doc_id",
              text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The input's columns with each row repeated as often as the mix takes it."""
    keyed, key = with_row_keys(docs, id_col)
    turn = free_name(docs, "_turn")
    copies = _copies(keyed, F.col(key), weights, limit, id_col, text_col, source_col).where("copies > 0")
    turns = copies.select(F.col("row").alias(key), F.sequence(F.lit(1).cast("bigint"), "copies").alias(turn))
    return keyed.join(turns, key).select(*docs.columns, F.explode(turn).alias(turn)).drop(turn)
