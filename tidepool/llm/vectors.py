"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes a vector by the signs of random projections, concatenated into one key, and
sorts by it: similar vectors agree on a long prefix and come to lie close together.  Every
vector is compared exactly with its next neighbours in the order; passes with other projections
catch the pairs that one order tears apart.  Equal vectors are collapsed first, so a group of
copies never fills the windows.

The windows only have to join a group; a dense one has far more links than they can hold.  So
links are counted afterwards, among all members of each group, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidepool.llm.components import components
from tidepool.llm.tables import cut, partitions
from tidepool.session import ship_package

KEY_BITS = 62
BLOCK_VECTORS = 4096


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _projected(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """One row per vector and pass, with the pass's key."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.int64(1) << np.arange(KEY_BITS, dtype=np.int64)[::-1]
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == dim))
                unit = _matrix(rows["embedding"])
                for p in range(passes):
                    planes = np.random.default_rng([seed, p, int(dim)]).standard_normal((int(dim), KEY_BITS))
                    keys = (unit @ planes > 0) @ bits
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), p, np.int32)), rows["label"], pa.array(keys),
                         rows["vec"], rows["embedding"]],
                        names=["pass", "label", "key", "vec", "embedding"])

    return vectors.select("vec", "label", "embedding").mapInArrow(
        project, f"pass int, label {vectors.schema['label'].dataType.simpleString()}, key long, "
                 f"vec long, embedding {vectors.schema['embedding'].dataType.simpleString()}")


def _joined(passes: np.ndarray, labels: np.ndarray, lengths: np.ndarray, unit: np.ndarray,
            ids: np.ndarray, window: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (vector, first vector of its group) that join what verified pairs among rows at most
    ``window`` apart join: one link per row at most."""
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for step in range(1, min(window, len(ids) - 1) + 1):
        same = (passes[step:] == passes[:-step]) & (labels[step:] == labels[:-step]) \
            & (lengths[step:] == lengths[:-step])
        at = np.flatnonzero(same)
        at = at[np.einsum("ij,ij->i", unit[at], unit[at + step]) >= cosine]
        left.append(at)
        right.append(at + step)
    left, right = np.concatenate(left), np.concatenate(right)
    first, before = np.arange(len(ids)), None
    while not np.array_equal(first, before):
        before, least = first.copy(), np.minimum(first[left], first[right])
        np.minimum.at(first, left, least)
        np.minimum.at(first, right, least)
        first = first[first]
    linked = np.flatnonzero(first != np.arange(len(ids)))
    return ids[linked], ids[first[linked]]


def _padded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit rows padded to one length, and the true lengths."""
    lengths = column.value_lengths().to_numpy()
    unit = np.zeros((len(column), int(lengths.max(initial=0))))
    for dim in np.unique(lengths):
        own = lengths == dim
        unit[own, :dim] = _matrix(column.filter(pa.array(own)))
    return unit, lengths


def near_links(vectors: DataFrame, cosine: float, passes: int, window: int, seed: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, that join the groups of similar vectors found in any pass.
    Their number grows with that of the vectors, however many of a group are similar."""
    spark = vectors.sparkSession
    label = vectors.schema["label"].dataType.simpleString()
    kind = vectors.schema["embedding"].dataType.simpleString()
    ordered = (_projected(vectors, passes, seed)
               .repartitionByRange(partitions(spark), "pass", "label", "key", "vec")
               .sortWithinPartitions("pass", "label", "key", "vec"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs within one range, and the rows at its ends for the neighbouring ranges."""
        part, carry, first = TaskContext.get().partitionId(), None, True
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch] if carry is None else [carry, batch]).combine_chunks()
            table = rows.to_batches()[0]
            unit, lengths = _padded(table["embedding"])
            a, b = _joined(*(table[c].to_numpy() for c in ("pass", "label")), lengths, unit,
                         table["vec"].to_numpy(), window, cosine)
            yield _found(a, b)
            if first:
                yield _edge(table.slice(0, window), part - 1, 1)
                first = False
            carry = table.slice(max(0, len(table) - window))
        if carry is not None:
            yield _edge(carry, part, 0)

    def _found(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        n = len(a)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.nulls(n, pa.int32()),
             pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()),
             pa.nulls(n, arrow_label), pa.nulls(n, arrow_kind)], names=names)

    def _edge(rows: pa.RecordBatch, border: int, side: int) -> pa.RecordBatch:
        n = len(rows)
        return pa.RecordBatch.from_arrays(
            [rows["vec"], pa.nulls(n, pa.int64()), pa.array(np.full(n, border, np.int32)),
             pa.array(np.full(n, side, np.int32)), pa.array(np.arange(n, dtype=np.int32)),
             rows["pass"], rows["label"], rows["embedding"]], names=names)

    arrow_label = to_arrow_type(vectors.schema["label"].dataType)
    arrow_kind = to_arrow_type(vectors.schema["embedding"].dataType)
    names = ["a", "b", "border", "side", "at", "pass", "label", "embedding"]
    found = cut(ordered.mapInArrow(
        compare, f"a long, b long, border int, side int, at int, pass int, label {label}, "
                 f"embedding {kind}"))

    def across(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("side", "ascending"), ("at", "ascending")]).combine_chunks().to_batches()[0]
        unit, lengths = _padded(rows["embedding"])
        a, b = _joined(rows["pass"].to_numpy(), rows["label"].to_numpy(), lengths, unit,
                     rows["a"].to_numpy(), window, cosine)
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    borders = found.filter("border is not null").groupBy("border").applyInArrow(across, "a long, b long")
    return found.filter("border is null").select("a", "b").union(borders).filter("a <> b").distinct()


def _count_links(cosine: float):
    def count(table: pa.Table) -> pa.Table:
        """Links between the two blocks of each group here, for the vectors of both."""
        table = table.sort_by([(c, "ascending") for c in ("root", "one", "other")]).combine_chunks()
        keys = np.stack([table[c].to_numpy() for c in ("root", "one", "other")])
        starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        own, copies, vec = (table[c].to_numpy() for c in ("block", "copies", "vec"))
        found = np.zeros(len(table), np.int64)
        for start, end in zip(starts, np.r_[starts[1:], len(table)], strict=True):
            rows = np.arange(start, end)
            unit = _matrix(table["embedding"].slice(start, end - start).combine_chunks())
            left, right = (np.flatnonzero(own[rows] == keys[side, start]) for side in (1, 2))
            for at in range(0, len(left), 512):
                some = left[at:at + 512]
                linked = unit[some] @ unit[right].T >= cosine
                if keys[1, start] == keys[2, start]:
                    linked[np.arange(len(some)), np.arange(at, at + len(some))] = False
                else:
                    found[rows[right]] += copies[rows[some]] @ linked
                found[rows[some]] += linked @ copies[rows[right]]
        return pa.table({"vec": vec, "others": found})
    return count


def linked_vectors(members: DataFrame, cosine: float) -> DataFrame:
    """How many vectors each one is linked with: vec, others.

    ``members`` (root, vec, copies, embedding) holds the vectors of each group.  Every pair of a
    group is compared: a large group is cut into blocks, and each pair of blocks is a piece of
    work of its own, from which only counts return.
    """
    spark = members.sparkSession
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec"), F.col("blocks")).cast("int")
    rows = members.join(sizes, "root").withColumn("block", block)
    rows = rows.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
               .withColumns({"one": F.least("block", "partner"), "other": F.greatest("block", "partner")})
    # Small groups share pieces of work.
    small = max(partitions(spark), members.count() // BLOCK_VECTORS)
    piece = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(small))) \
             .otherwise(F.xxhash64("root", "one", "other"))
    return (rows.withColumn("piece", piece).drop("blocks", "partner").groupBy("piece")
            .applyInArrow(_count_links(cosine), "vec long, others long")
            .groupBy("vec").agg(F.sum("others").alias("others")))


def dedupe_vectors(embeddings: DataFrame, cosine: float = 0.98, passes: int = 12, window: int = 160,
                   seed: int = 11) -> DataFrame:
    """Link vectors of one label with a cosine of at least ``cosine`` and keep one per group.

    Returns vec_id, n_links, component_id (smallest vec_id reachable over links) and kept.  A
    vector links with nothing if its label is null or the vector is null, empty, zero or holds
    a null or non-finite component.  Rows that repeat a vec_id count as further copies;
    an empty table gives an empty result.
    """
    ship_package(embeddings.sparkSession)
    v = F.col("embedding")
    sound = (F.col("label").isNotNull() & v.isNotNull() & (F.size(v) > 0)
             & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(v, lambda x: x != 0))
    rows = cut(embeddings.select("vec_id", "label", "embedding",
                                 F.coalesce(sound, F.lit(False)).alias("sound")))
    # Copies are one vector; it goes by the smallest vec_id.
    vectors = cut(rows.filter("sound and vec_id is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").cast("long").alias("vec"), F.count(F.lit(1)).alias("copies")))
    links = cut(near_links(vectors, cosine, passes, window, seed))
    members = cut(vectors.join(components(links), F.col("vec") == F.col("node")).drop("node"))
    others = linked_vectors(members.select("root", "vec", "copies", "embedding"), cosine)
    found = members.select("vec", "root").join(others, "vec")
    groups = vectors.join(found, "vec", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n"),
        F.coalesce("root", "vec").alias("root"))
    joined = rows.filter("sound and vec_id is not null").join(groups, ["label", "embedding"]) \
                 .select("vec_id", F.col("n").alias("n_links"), F.col("root").alias("component_id"))
    alone = rows.filter("not sound or vec_id is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), (F.col("vec_id") + 0).alias("component_id"))
    return joined.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
