"""Mixing sources to target weights by pivotal rounding of copy counts.

A source's target divided by its size is the number of copies that each of its
documents should have on average.  The whole part is given to all; the
fractions are settled between documents: two of them pool their fractions, one
at random ends with a whole number and the other carries the rest on.  So
every document keeps its expected number of copies, and the total hardly moves.
Documents meet in order of size, which keeps the words on target too.

Neighbours settle in blocks, the rests of neighbouring blocks in blocks again,
until each source has one rest: a reduction tree of bounded tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored
from churnscope.operators.ordering import running_totals

#: Fractions that one task of the reduction tree settles.
BLOCK = 256


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Columns ``source``, ``source_no``, ``source_size`` and ``target``, one row per source.

    Sources in code point order, null last, take the ``weights`` in turn.  They share
    ``share`` times the size of all; what exceeds ``most`` times a source's own size is shared
    anew among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    named = running_totals(totals, [], order, {"source_no": F.lit(1)})
    weight = F.array(*[F.lit(float(w)) for w in weights])
    sources = stored(named.withColumn(
        "weight", weight[F.pmod(F.col("source_no") - 1, F.lit(len(weights))).cast("int")]), "sources")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * level > most * F.col("source_size")
        capped, used, free = sources.agg(
            F.count_if(over), F.sum(F.when(over, most * F.col("source_size")).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        if capped == full or not free:
            break
        level, full = (wanted - used) / free, capped
    return sources.select("source", "source_no", "source_size", F.least(
        most * F.col("source_size"), level * F.col("weight")).alias("target"))


def _settle(units: Column, seed: str) -> Column:
    """Fold an array of (position, part) into the positions that won a copy and the open rest."""
    kind = "struct<position:long,part:double>"
    start = F.struct(F.array().cast("array<long>").alias("won"),
                     F.lit(None).cast(kind).alias("rest"))

    def meet(state: Column, unit: Column) -> Column:
        rest = state["rest"]
        total = rest["part"] + unit["part"]
        chance = F.pmod(F.xxhash64(F.lit(seed), rest["position"], unit["position"]),
                        F.lit(2**40)) / float(2**40)
        keeps = F.when(total < 1, chance * total < rest["part"]).otherwise(
            chance * (2 - total) >= 1 - unit["part"])
        carrier = F.when(keeps, rest["position"]).otherwise(unit["position"])
        winner = F.when(keeps, unit["position"]).otherwise(rest["position"])
        left = F.struct(carrier.alias("position"),
                        F.when(total < 1, total).otherwise(total - 1).alias("part")).cast(kind)
        return F.when(rest.isNull(), F.struct(state["won"].alias("won"),
                                              unit.cast(kind).alias("rest"))).otherwise(
            F.struct(F.when(total < 1, state["won"]).otherwise(
                F.concat(state["won"], F.array(winner))).alias("won"), left.alias("rest")))

    return F.aggregate(units, start, meet)


def _winners(units: DataFrame, block: int, seed: str) -> DataFrame:
    """``source_no`` and ``position`` of the documents whose fraction became one copy."""
    largest = units.agg(F.max("position")).first()[0] or 0
    won, width = None, 1
    while True:
        width *= block
        folded = stored(units.groupBy("source_no", F.floor(F.col("position") / width).alias("block"))
                        .agg(F.array_sort(F.collect_list(F.struct("position", "part"))).alias("units"))
                        .select("source_no", _settle(F.col("units"), seed).alias("state")), "settled")
        now = folded.select("source_no", F.explode("state.won").alias("position"))
        won = now if won is None else won.unionByName(now)
        units = folded.select("source_no", "state.rest.*")
        if width > largest:
            break
    last = F.pmod(F.xxhash64(F.lit("rest"), F.lit(seed), "position"), F.lit(2**40)) / float(2**40)
    return won.unionByName(units.where(last < F.col("part")).select("source_no", "position"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: int = 2, block: int = BLOCK, seed: str = "mix") -> DataFrame:
    """Words that a mix takes from each document.

    Per row of ``docs``: ``doc_id``, ``size`` in words, ``source_size``, its source's ``target``,
    ``taken`` (copies times size) and ``copies``.  See ``source_targets`` for the parameters.  The
    result depends only on the rows and ``seed``, so reruns agree.

    A null text has size 0, and a document of size 0 is never taken.  A null source is a
    source of its own.  Repeated rows count each; other columns of ``docs`` are ignored.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = source_targets(sizes, weights, float(share), float(most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = (sizes.join(sources.withColumnRenamed("source", "name"),
                        F.col("source").eqNullSafe(F.col("name")))
             .select("doc_id", "size", "source_no", "source_size", "target",
                     F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part")))
    placed = stored(running_totals(known, ["source_no"], [F.col("size"), F.col("doc_id")],
                                   {"position": F.lit(1)}, few_groups=False), "placed")
    open_ = placed.where("size > 0 AND part > 0").select("source_no", "position", "part")
    extra = _winners(open_, block, seed).withColumn("extra", F.lit(1))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0)
    return (placed.join(extra, ["source_no", "position"], "left")
            .select("doc_id", "size", "source_size", "target",
                    (copies * F.col("size")).cast("long").alias("taken"),
                    copies.cast("int").alias("copies")))
