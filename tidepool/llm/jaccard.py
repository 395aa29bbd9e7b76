"""Similarity join of documents on word shingles: a grouped prefix join.

Two sets with a Jaccard similarity of at least t share most of their smallest hashes, so a
prefix of each set's sorted hashes decides who can match.  Documents with the same prefix and
set size form one group, and only groups are joined on prefix hashes.  Prefixes are about twice
as long as one shared hash would need, so similar sets share nearly half of theirs.  This rules
out documents that have little more than common lines, and it spares the join the most frequent
hashes of each prefix: all but one of those that must be shared.  Groups that may match are gathered in
clusters, expanded to their members, and verified on whole sets.

Chance hits chain unlike documents together, the more so the larger the corpus.  Clusters that
outgrow one block are therefore divided again, by parts of whole sets that must be equal in similar
ones, before their texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.llm.shingles import mix, shingle_sets, slices
from tidepool.llm.tables import cut, other_columns_aside
from tidepool.session import ship_package

BLOCK_DOCS = 512
MOST_BLOCKS = 8
_COLUMNS = 4096


def _least_overlap(size: int, threshold: Fraction) -> int:
    """Fewest hashes that a set of ``size`` shares with any set similar to it."""
    return -(-size * threshold.numerator // threshold.denominator)


def _slack(size: int, threshold: Fraction) -> int:
    """How much longer than necessary a prefix is: so many of its hashes must be shared."""
    return max(16, size - _least_overlap(size, threshold))


def _must_share(size: int, threshold: Fraction) -> int:
    """Prefix hashes that a set has in common with any similar one, down to the smallest."""
    least = _least_overlap(size, threshold)
    return min(least, _slack(least, threshold))


def linked_roots(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """For each set the position of the smallest one reachable by links among the given sets.

    All pairs are compared in column strips of one incidence matrix, so memory is bounded by
    the number of sets.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[uses[column] > 1], column[uses[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max()) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        strip = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        strip[owner[a:b], column[a:b] - first] = 1
        shared += strip @ strip.T
    inter = shared.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - inter
    linked = inter * threshold.denominator >= union * threshold.numerator
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        new = np.where(linked, root[None, :], len(sets)).min(axis=1)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _prefixes(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Per document: shingle count, digest of the whole set, and its prefix."""
    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                sets = shingle_sets(batch["text"].slice(a, b - a), n)
                heads = [s[:len(s) - _least_overlap(len(s), threshold) + _slack(len(s), threshold)].view(np.int64)
                         for s in sets]
                digests = [int(np.bitwise_xor.reduce(s * (s | np.uint64(1)), initial=np.uint64(0))
                               .view(np.int64)) for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), batch["text_hash"].slice(a, b - a),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_must_share(len(s), threshold) for s in sets], pa.int32()),
                     pa.array(digests, pa.int64()),
                     pa.ListArray.from_arrays(ends, np.concatenate(heads))],
                    names=["doc_id", "text_hash", "n", "need", "digest", "prefix"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash")).mapInArrow(
        prefix, f"doc_id {id_type}, text_hash long, n long, need int, digest long, prefix array<long>")


def _clusters(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """Gather the groups that may hold similar members: (group, cluster).

    ``prefixes`` has exactly (group, prefix), so that both of its uses here read one shuffle.
    """
    posts = prefixes.select("group", F.explode("prefix").alias("h"))
    shared = posts.groupBy("h").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1")
    rare_first = F.sort_array(F.collect_list(F.struct("uses", "h")))
    kept = (posts.join(shared, "h").groupBy("group").agg(rare_first.alias("hs"))
            .join(groups.select("group", "need"), "group")
            .filter(F.size("hs") >= F.col("need"))
            .select("group", F.explode(F.slice("hs", F.lit(1), (F.size("hs") - F.col("need") + 1).cast("int"))).alias("x"))
            .select("group", F.col("x.h").alias("h")))
    kept = cut(kept)
    hubs = kept.groupBy("h").agg(F.min("group").alias("hub"))
    links = kept.join(hubs, "h").select(F.col("group").alias("a"), F.col("hub").alias("b"))
    return components(links).select(F.col("node").alias("group"), F.col("root").alias("cluster"))


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100.

    Returns one row per input row: doc_id, n_shingles and component_id, the smallest doc_id that
    can be reached over links.  Null, empty and blank texts have no shingles and stand alone;
    copies of a document share its component; a null doc_id is reached by no other.
    """
    ship_package(docs.sparkSession)
    threshold = Fraction(percent, 100)
    # Prefixes are the bulk of the data: they are computed twice rather than stored and moved
    # along with every table below.
    hashed = _prefixes(docs, n, threshold).withColumn("group", F.xxhash64("n", "prefix"))
    rows = cut(hashed.drop("prefix"))
    # Equal sets are one member; members with equal prefix and size are one group.
    members = cut(rows.filter("n > 0").groupBy("n", "digest").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("source"),
        F.first("need").alias("need"), F.first("group").alias("group")))
    groups = cut(members.groupBy("group").agg(F.first("need").alias("need"),
                                              F.count(F.lit(1)).alias("size")))
    prefixes = hashed.filter("n > 0").groupBy("group").agg(F.first("prefix").alias("prefix"))
    clusters = _clusters(prefixes, groups)
    placed = (members.select("group", "digest", "source")
              .join(groups.select("group", F.col("size")), "group")
              .join(clusters, "group", "left")
              .filter("cluster is not null or size > 1")
              .select(F.coalesce("cluster", "group").alias("cluster"), "digest", "source.*"))
    links = _links(_with_texts(docs, placed), n, threshold)
    roots = components(links.withColumnsRenamed({"digest": "a", "root": "b"}))
    # A component is named by its smallest document, copies included.
    named = (members.join(roots, F.col("digest") == F.col("node"))
             .select("digest", "n", "root", "first_id"))
    least = named.groupBy("root").agg(F.min("first_id").alias("least_id"))
    named = members.select("digest", "n", "first_id").join(
        named.join(least, "root").select("digest", "n", "least_id"), ["digest", "n"], "left")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), "digest").join(
        named.withColumnRenamed("n", "n_shingles"), ["n_shingles", "digest"], "left").select(
        "doc_id", "n_shingles", F.coalesce("least_id", "first_id", "doc_id").alias("component_id"))


def _with_texts(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """The members of all clusters: (cluster, digest, text)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64(text).alias("_hash"), text.alias("text"))
    return cut(placed.join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
               .select("cluster", "digest", "text").dropDuplicates(["digest"]))


@lru_cache(1 << 16)
def _divisions(size: int, threshold: Fraction) -> list[tuple[int, int]]:
    """Into how many parts a set is divided, and how many of them it may leave out.

    Similar sets have sizes in the same range or in neighbouring ones.  So each set is divided as
    its own range asks and as the one below does, and any two similar sets agree on one division.
    Each element that only one of them has spoils one part at most; the others are equal.
    """
    tops = [0, 0]
    while tops[-1] < size:
        tops.append((tops[-1] + 1) * threshold.denominator // threshold.numerator)
    spoilt = [top * (threshold.denominator - threshold.numerator) // threshold.numerator for top in tops[-2:]]
    return [(top, s + 2 + s // 4, 1 + s // 4) for top, s in zip(tops[-2:], spoilt, strict=True) if top]


def signatures(hashes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hashes of parts of a set.  Similar sets have at least one in common, others rarely do.

    The smallest parts say least and are left out, as many as similar sets can spare.
    """
    found = []
    for top, parts, spare in _divisions(len(hashes), threshold):
        part = (hashes % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        sizes = np.bincount(part, minlength=parts)
        sums = np.zeros(parts, np.uint64)
        full = sizes > 0
        sums[full] = np.add.reduceat(mix(hashes[order]), (np.cumsum(sizes) - sizes)[full])
        sums = mix(sums + mix(np.arange(parts, dtype=np.uint64) + np.uint64(top << 32)))
        found.append(sums[np.lexsort((sums, -sizes))[:parts - spare]])
    return np.concatenate(found).view(np.int64)


def _divided(members: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Gather (digest, text) rows that may be similar, judged by whole sets: (digest, cluster, size)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"]):
                signed = [signatures(s, threshold) for s in shingle_sets(batch["text"].slice(a, b - a), n)]
                yield pa.RecordBatch.from_pydict({
                    "digest": np.repeat(batch["digest"].to_numpy()[a:b], [len(s) for s in signed]),
                    "signature": np.concatenate(signed)})

    posts = cut(members.select("digest", "text").mapInArrow(sign, "digest long, signature long"))
    hubs = posts.groupBy("signature").agg(F.min("digest").alias("hub"), F.count(F.lit(1)).alias("uses"))
    links = posts.join(hubs.filter("uses > 1"), "signature").select(F.col("digest").alias("a"), F.col("hub").alias("b"))
    found = cut(components(links).select(F.col("node").alias("digest"), F.col("root").alias("cluster")))
    return cut(found.join(found.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")), "cluster"))


def _links(members: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Spanning links (digest, root) between similar members of each cluster.

    All pairs of blocks are compared in clusters of up to ``MOST_BLOCKS``, so a text is copied no
    more often than that.  In larger clusters it meets two random blocks, which usually connects near
    copies; what may still be missing are links between different components, and only for these
    all pairs of blocks are compared.
    """
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    large = cut(sizes.filter(F.col("size") > BLOCK_DOCS).select("cluster"))
    fitting = members.join(large, "cluster", "left_anti").select(
        F.col("cluster").alias("i"), F.lit(0).cast("long").alias("j"), "digest", "text")
    if large.isEmpty():
        return cut(_verified(fitting, n, threshold))
    members = members.join(large, "cluster", "left_semi").select("digest", "text")
    divided = _divided(members, n, threshold)
    members = members.join(divided, "digest").withColumn("blocks", F.ceil(F.col("size") / BLOCK_DOCS))
    own = F.pmod(F.xxhash64("digest"), "blocks")
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.xxhash64("cluster", F.least(own, other)).alias("i"), F.greatest(own, other).alias("j")))
    drawn = F.array(*[F.struct(F.xxhash64("cluster", F.pmod(F.xxhash64("digest", F.lit(k)), "blocks")).alias("i"),
                               F.lit(-k).cast("long").alias("j")) for k in (1, 2)])
    blocks = members.select("digest", "text", F.explode(
        F.when(F.col("blocks") <= MOST_BLOCKS, pairs).otherwise(drawn)).alias("pair"))
    links = cut(_verified(fitting.union(blocks.select("pair.*", "digest", "text")), n, threshold))
    if divided.filter(F.col("size") > MOST_BLOCKS * BLOCK_DOCS).isEmpty():
        return links
    roots = components(links.select(F.col("digest").alias("a"), F.col("root").alias("b")))
    members = members.filter(F.col("blocks") > MOST_BLOCKS).join(roots, F.col("digest") == F.col("node"), "left") \
                     .select("cluster", "digest", "text", F.coalesce("root", "digest").alias("root"))
    return cut(links.union(_verified(_across(members), n, threshold)))


def _across(members: DataFrame) -> DataFrame:
    """Pairs of blocks (i, j) of each cluster that have members of different components.

    Components that fill a block have blocks of their own, which are not compared with each other.
    """
    found = cut(members.groupBy("cluster", "root").agg(F.count(F.lit(1)).alias("size")))
    several = found.groupBy("cluster").agg(F.count(F.lit(1)).alias("roots")).filter("roots > 1").select("cluster")
    found = found.join(several, "cluster").withColumn(
        "own", F.when(F.col("size") >= BLOCK_DOCS, F.struct("root")))
    kinds = found.groupBy("cluster", "own").agg(F.ceil(F.sum("size") / BLOCK_DOCS).alias("blocks"))
    found = found.select("cluster", "root", "own").join(
        kinds.withColumnsRenamed({"cluster": "_cluster", "own": "_own"}),
        (F.col("cluster") == F.col("_cluster")) & F.col("own").eqNullSafe(F.col("_own"))).drop("_cluster", "_own")
    others = kinds.select("cluster", F.col("own").alias("_own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("_k"))
    block = F.xxhash64("cluster", "own.root", F.pmod(F.xxhash64("digest"), "blocks"))
    other = F.xxhash64("cluster", "_own.root", "_k")
    return (members.join(found, ["cluster", "root"]).join(others, "cluster")
            .filter("own is null or _own is null or own <> _own")
            .select(F.least(block, other).alias("i"), F.greatest(block, other).alias("j"), "digest", "text"))


def _verified(blocks: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Compare all texts with equal (i, j) on their whole sets, in one task.

    Returns spanning links (digest, root) between members rather than all similar pairs.
    """
    def verify(table: pa.Table) -> pa.Table:
        digests, at = np.unique(table["digest"].to_numpy(), return_index=True)
        rows = table.take(pa.array(at)).combine_chunks()
        texts = rows["text"].chunk(0)
        sets = [s for a, b in slices(texts) for s in shingle_sets(texts.slice(a, b - a), n)]
        root = linked_roots(sets, threshold)
        moved = root != np.arange(len(root))
        return pa.table({"digest": digests[moved], "root": digests[root[moved]]})

    return blocks.groupBy("i", "j").applyInArrow(verify, "digest long, root long")


@other_columns_aside
def drop_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of similar ones.

    Returns the columns of ``docs``.  Rows that repeat the doc_id of a kept document stay, and so do
    documents without words; an empty table gives an empty result.
    """
    kept = similar_documents(docs, n, percent).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
