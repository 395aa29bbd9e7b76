"""Mixing overlapping sources to target weights by min-cost flow.

Documents are aggregated by membership pattern (the set of sources they belong to), so the flow
problem has one node per pattern and per source, whatever the size of the corpus.  A pattern
offers its words once per epoch, each epoch dearer than the one before: repetition is used only
where a source's quota cannot be met without it.  The flow says how many words each pattern
gives; a seeded hash order then says which documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import cut, other_columns_aside
from tidepool.session import ship_package

BROADCAST_PATTERNS = 100_000
_HASH_BINS = 4096


def with_word_count(docs: DataFrame, out: str = "size") -> DataFrame:
    """Add the number of runs of bytes other than ASCII white space in ``text`` (null: 0)."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.as_py().encode().split()) if t.is_valid else 0 for t in texts],
                        pa.int64())

    return docs.withColumn(out, count(F.col("text").cast("string")))


def capped_targets(sizes: Sequence[float], weights: Sequence[float], total: float,
                   most: float = 2.0) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``most`` times its size, and what is cut off
    is shared again by weight among the others."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        total -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def route(patterns: Sequence[tuple[Sequence[int], float]], quotas: Sequence[float],
          epochs: int = 2) -> list[float]:
    """Words each pattern gives so that the quotas are met at least cost.

    ``patterns`` holds (positions of the sources, words).  Successive cheapest augmenting paths:
    the e-th epoch of a pattern costs e squared per word, so costs are convex and flow fills
    first passes before repeats; an augmenting path may reroute words between sources that
    share documents.
    """
    n = len(patterns)
    given = np.zeros(n)
    flow: dict[tuple[int, int], float] = {(p, s): 0.0 for p, (members, _) in enumerate(patterns)
                                          for s in members}
    missing = np.array(quotas, float)
    by_source: dict[int, list[int]] = {}
    for p, s in flow:
        by_source.setdefault(s, []).append(p)

    def price(p: int) -> tuple[float, float]:
        """Cost of the next word of a pattern, and the words left at that cost."""
        size = patterns[p][1]
        epoch = min(int(given[p] / size + 1e-12), epochs) if size > 0 else epochs
        return (np.inf, 0.0) if epoch >= epochs else ((epoch + 1) ** 2, (epoch + 1) * size - given[p])

    for start in range(len(quotas)):
        while missing[start] > 1e-6:
            # Sources reachable from ``start`` by taking over a pattern's words, breadth first.
            came: dict[int, tuple[int, int] | None] = {start: None}
            queue, best = [start], (np.inf, -1, -1, 0.0)
            for s in queue:
                for p in by_source.get(s, ()):
                    cost, room = price(p)
                    if cost < best[0]:
                        best = (cost, p, s, room)
                    for other in patterns[p][0]:
                        if other not in came and flow[p, other] > 1e-9:
                            came[other] = (s, p)
                            queue.append(other)
            if best[1] < 0:
                break
            _, p, s, amount = best
            steps, at = [], s
            while came[at] is not None:
                towards, shared = came[at]
                steps.append((shared, at, towards))
                amount, at = min(amount, flow[shared, at]), towards
            amount = min(amount, missing[start])
            given[p] += amount
            flow[p, s] += amount
            for shared, frm, to in steps:
                flow[shared, frm] -= amount
                flow[shared, to] += amount
            missing[start] -= amount
    return given.tolist()


def _per_pattern(table: DataFrame, patterns: int) -> DataFrame:
    """A table with one row per pattern, to be joined: broadcast as long as there are few."""
    return F.broadcast(table) if patterns <= BROADCAST_PATTERNS else table


@dataclass(frozen=True)
class Mix:
    """The mix of one corpus: per pattern, how often all its documents are taken, and up to
    which hash value (and which single document besides) they are taken once more."""

    cuts: DataFrame
    patterns: int
    seed: int

    def repeats(self, docs: DataFrame, pattern: str, out: str = "repeats") -> DataFrame:
        """Add ``out``, the times each document is taken."""
        c = _per_pattern(self.cuts.withColumnRenamed("pattern", "_pattern"), self.patterns)
        more = (priority(self.seed) <= F.col("_cut")) | F.coalesce(F.col("doc_id") == F.col("_extra"), F.lit(False))
        return (docs.join(c, F.col(pattern).eqNullSafe(F.col("_pattern")), "left")
                .withColumn(out, F.coalesce(F.col("_all"), F.lit(0))
                            + F.when(more, 1).otherwise(0))
                .drop("_pattern", "_all", "_cut", "_extra"))


def priority(seed: int) -> Column:
    """The seeded order in which documents are selected."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def select_documents(sized: DataFrame, words: Mapping[str | None, tuple[float, float]],
                     seed: int) -> Mix:
    """Turn the words that each pattern gives into a choice of documents.

    ``sized`` has doc_id, pattern and size; ``words`` maps a pattern to (its size, words it
    gives).  Documents are taken in seeded order until the next one would exceed the quota,
    then the one whose size comes closest to the rest.  The order is cut by histogram: only the
    hash bin in which the quota ends is sorted.
    """
    spark = sized.sparkSession
    plan = [(p, int(w // size) if size else 0, float(w - w // size * size) if size else 0.0)
            for p, (size, w) in words.items()]
    quota = _per_pattern(spark.createDataFrame(plan, "_pattern string, _all int, _rest double"), len(plan))
    bin_ = F.shiftrightunsigned(F.col("u"), 52).cast("int").bitwiseXOR(F.lit(_HASH_BINS // 2))
    rows = (sized.withColumn("u", priority(seed)).withColumn("bin", bin_)
            .join(quota, F.col("pattern").eqNullSafe(F.col("_pattern"))))
    upto = Window.partitionBy("_pattern").orderBy("bin")
    bins = (rows.groupBy("_pattern", "bin").agg(F.sum("size").alias("n"))
            .select("_pattern", "bin", (F.sum("n").over(upto) - F.col("n")).alias("before"),
                    F.sum("n").over(upto).alias("after")))
    within = Window.partitionBy("_pattern", "bin").orderBy("u") \
                   .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = rows.join(bins.withColumnsRenamed({"_pattern": "_p", "bin": "_b"}),
                     F.col("_pattern").eqNullSafe(F.col("_p")) & (F.col("bin") == F.col("_b"))) \
               .filter("before <= _rest and after > _rest") \
               .withColumn("sum", F.col("before") + F.sum("size").over(within))
    cuts = ends.groupBy("_pattern").agg(
        F.max(F.when(F.col("sum") <= F.col("_rest"), F.col("u"))).alias("_in"),
        F.min("u").alias("_first"),
        F.max(F.when(F.col("sum") <= F.col("_rest"), F.col("sum"))).alias("_sum"),
        F.min("before").alias("_before"))
    cuts = quota.join(cuts.withColumnRenamed("_pattern", "_p"),
                      F.col("_pattern").eqNullSafe(F.col("_p")), "left").select(
        "_pattern", "_all", F.coalesce("_in", F.col("_first") - 1).alias("_cut"),
        (F.col("_rest") - F.coalesce("_sum", "_before", F.lit(0))).alias("_left"))
    cuts = cut(cuts)
    c = _per_pattern(cuts.withColumnsRenamed({"_pattern": "_p", "_all": "_a"}), len(plan))
    open_ = rows.join(c, F.col("_pattern").eqNullSafe(F.col("_p"))).filter("u > _cut and size > 0 and doc_id is not null")
    off = F.abs(F.col("size") - F.col("_left"))
    extra = open_.groupBy("_pattern").agg(F.min(F.struct(off.alias("off"), "doc_id", "_left")).alias("x")) \
                 .select(F.col("_pattern").alias("_p"),
                         F.when(F.col("x.off") < F.col("x._left"), F.col("x.doc_id")).alias("_extra"))
    return Mix(cut(cuts.join(extra, F.col("_pattern").eqNullSafe(F.col("_p")), "left")
                   .select(F.col("_pattern").alias("pattern"), "_all", "_cut", "_extra")), len(plan), seed)


def mix_sources(sized: DataFrame, quotas: Mapping[str, float], epochs: int = 2, seed: int = 17,
                separator: str | None = None) -> Mix:
    """Mix documents so that each source gives its quota of words.

    ``sized`` has doc_id, size and pattern: the name of the document's source, or with a
    ``separator`` those of several (null is a source of its own, named by the key None).  The
    driver solves the flow over one row per pattern.
    """
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("n")).orderBy("pattern").collect()
    names = list(quotas)
    position = {name: i for i, name in enumerate(names)}
    members = [[position[s] for s in ([r["pattern"]] if r["pattern"] is None or not separator
                                      else r["pattern"].split(separator)) if s in position]
               for r in rows]
    given = route([(m, float(r["n"])) for m, r in zip(members, rows, strict=True)],
                  [quotas[n] for n in names], epochs)
    return select_documents(sized, {r["pattern"]: (float(r["n"]), g)
                                    for r, g in zip(rows, given, strict=True)}, seed)


def source_targets(sized: DataFrame, share: float = 1.5,
                   weights: Sequence[float] = (5, 2, 1)) -> dict[str | None, tuple[int, float]]:
    """Size and target of every source: ``weights`` repeat over the sources in code-point order
    (null last) and share ``share`` times all words, at most twice a source's own."""
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("n")).collect()
    rows.sort(key=lambda r: (r["pattern"] is None, r["pattern"] or ""))
    sizes = [r["n"] for r in rows]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(rows))],
                             share * sum(sizes))
    return {r["pattern"]: (r["n"], t) for r, t in zip(rows, targets, strict=True)}


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """How many words of every document the standard mix takes.

    Returns doc_id, size, source_size, target (both of its source) and taken, repeats counted.
    A null text has size 0 and a null source is a source of its own.  Rows that share a doc_id
    are taken together; an empty table gives an empty result.
    """
    sized = cut(with_word_count(docs).select("doc_id", F.col("source").alias("pattern"), "size"))
    targets = source_targets(sized)
    mix = mix_sources(sized, {s: t for s, (_, t) in targets.items()})
    known = _per_pattern(sized.sparkSession.createDataFrame(
        [(s, n, float(t)) for s, (n, t) in targets.items()],
        "_source string, source_size long, target double"), len(targets))
    return (mix.repeats(sized, "pattern")
            .join(known, F.col("pattern").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("repeats")).alias("taken")))


@other_columns_aside
def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the standard mix, each as often as it is taken; columns of ``docs``.

    A null text has no words, so its document may be taken or not; a null source is a source of
    its own.  An empty table gives an empty result.
    """
    sized = cut(with_word_count(docs, "_size").select("doc_id", F.col("source").alias("pattern"),
                                                      F.col("_size").alias("size")))
    mix = mix_sources(sized, {s: t for s, (_, t) in source_targets(sized).items()})
    return (mix.repeats(docs, "source", "_repeats")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_repeats"))))
            .select(*[f"`{c}`" for c in docs.columns]))
