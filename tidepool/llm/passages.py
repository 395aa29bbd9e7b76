"""Removal of repeated passages, to the byte, with per-shard suffix arrays.

A passage counts as repeated when a string of ``MATCH`` bytes also occurs in a document with a
smaller id.  Building one suffix array over everything is out of reach, so equal strings are
first brought together.  Among the short grams inside a string, the one with the smallest hash
is its landmark; equal strings have equal landmarks.  Consecutive strings that share a landmark
travel as one stretch of text to the shard that the landmark names, and only when another place
has that landmark too, which sorted lists and binary search find out.  Each shard sorts the
suffixes of its stretches by doubling (only groups that are still tied are sorted again), until
suffixes in one group have ``MATCH`` bytes in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidepool.session import ship_package

MATCH = 50
GRAM = 20
BLOCK_BYTES = 4 << 20
_WEIGHTS = np.random.Generator(np.random.PCG64(50)).integers(1, 1 << 63, 160, dtype=np.uint64) | np.uint64(1)
_LOW = np.uint64(0xFFFFFFFF)


def _words(data: np.ndarray, kind: str) -> np.ndarray:
    """The integer that starts at every byte, zeros beyond the end."""
    size = np.dtype(kind).itemsize
    padded = np.concatenate([data, np.zeros(2 * size, np.uint8)])
    out = np.empty(-(-len(data) // size) * size, np.dtype(kind).newbyteorder("="))
    for i in range(size):
        out[i::size] = np.frombuffer(padded, kind, len(out) // size, offset=i)
    return out[:len(data)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into runs of match-long strings that share their landmark.

    Returns the start of each run, its number of strings and the landmark's hash.  Strings do
    not cross the ``bounds`` between texts.
    """
    if len(data) < MATCH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    quads, n = _words(data, "<u4"), len(data) - GRAM + 1
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM // 4):
        grams += quads[4 * i:4 * i + n] * _WEIGHTS[i]
    grams = _mixed(grams)
    least = (grams & ~_LOW) | np.arange(n, dtype=np.uint64)
    width, wanted = 1, MATCH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & _LOW).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(bounds) >= MATCH
    inside[bounds[:-1][long]] += 1
    inside[bounds[1:][long] - MATCH + 1] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:len(place)].astype(bool)
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    seen = np.cumsum(inside)
    counts = np.diff(np.append(seen[first] - 1, seen[-1]))
    return first, counts, grams[place[first]]


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of many slices, one after the other."""
    before = np.cumsum(lengths) - lengths
    return data[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def tied_suffixes(data: np.ndarray, ends: np.ndarray, depth: int = MATCH) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` and return those with ``depth`` bytes in common with a
    neighbour: their positions in suffix order, and where each group of equals starts.

    ``ends`` gives for each position the end of its stretch; shorter suffixes are left out.
    """
    at = np.flatnonzero(np.arange(len(data)) + 8 <= ends)
    keys, sorted_to = _words(data, ">u8")[at], 8
    rank, base = np.zeros(len(data), np.int64), np.zeros(len(at), np.int64)
    while True:
        order = np.argsort(keys)
        at, keys, base = at[order], keys[order], base[order]
        new = np.ones(len(at), bool)
        new[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(at)))
        # A group is numbered by its first place in the suffix order, so a split keeps ranks apart.
        group = np.ones(len(at), bool)
        group[1:] = base[1:] != base[:-1]
        outer = np.flatnonzero(group)
        outer = np.repeat(outer, np.diff(np.append(outer, len(at))))
        rank[at] = base + np.repeat(starts, sizes) - outer
        tied = np.repeat(sizes > 1, sizes)
        if sorted_to == depth:
            sizes = sizes[sizes > 1]
            return at[tied], np.cumsum(sizes) - sizes
        step = min(sorted_to, depth - sorted_to)
        sorted_to += step
        tied &= at + sorted_to <= ends[at]
        at = at[tied]
        base = rank[at]
        keys = base * len(data) + rank[at + step]


def contents(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of each of the slices that ``data`` is made of."""
    before = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(before, lengths)
    return _mixed(np.add.reduceat((data + np.uint64(1)) * _WEIGHTS[place], before))


def all_strings(counts: np.ndarray) -> np.ndarray:
    """Bit masks of stretches whose strings are all repeated."""
    return ((np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)


def repeated_strings(data: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each stretch a bit mask of its strings that a document with a smaller id has.

    Equal stretches are sorted once, for the smallest of their documents.
    """
    lengths = counts + MATCH - 1
    before = np.cumsum(lengths) - lengths
    _, one, group = np.unique(contents(data, lengths), return_index=True, return_inverse=True)
    least = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    data, lengths = gather(data, before[one], lengths[one]), lengths[one]
    ends = np.cumsum(lengths)
    at, groups = tied_suffixes(data, np.repeat(ends, lengths))
    masks = np.zeros(len(one), np.uint32)
    if len(at):
        owner = np.searchsorted(ends, at, "right")
        first = np.repeat(np.minimum.reduceat(least[owner], groups), np.diff(np.append(groups, len(at))))
        hit = first < least[owner]
        np.bitwise_or.at(masks, owner[hit],
                         np.uint32(1) << (at - (ends - lengths)[owner])[hit].astype(np.uint32))
    return np.where(ids > least[group], all_strings(counts), masks[group])


class _Block:
    """The texts of one block, in an order that does not depend on how they arrived."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = table["doc_id"]
        text = table["text"].chunk(0) if len(table) else pa.array([], pa.binary())
        self.bounds = np.frombuffer(text.buffers()[1], np.int32)[
            text.offset:text.offset + len(text) + 1].astype(np.int64)
        self.data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[self.bounds[0]:self.bounds[-1]]
        self.bounds -= self.bounds[0]

    def numbers(self) -> np.ndarray:
        return self.ids.cast(pa.int64()).to_numpy()


def _split(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Slices of equal values in a sorted array."""
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], len(shard)), strict=True):
        yield int(shard[a]), slice(a, b)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(1).compress(values.tobytes())


def _unpacked(blob: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(blob) if blob else b""


def _shard_of(marks: np.ndarray, shards: int) -> np.ndarray:
    return ((marks & _LOW) % np.uint64(shards)).astype(np.int64)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a ``MATCH``-byte string that also starts in a document with a
    smaller doc_id.

    Returns one row per document: doc_id, n_bytes, spans (the removed runs, start and end) and
    kept (the remaining bytes).  Strings are judged on the input, so overlaps and chains of
    copies count.  Null texts count as empty; texts shorter than a match stay whole, as do rows
    with a null doc_id, which are compared with nothing; repeated rows of one doc_id do not
    remove each other's text.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    shards = 4 * blocks
    rows = docs.select("doc_id", text.alias("text")) \
               .withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    named = rows.filter("doc_id is not null")

    def landmarks(table: pa.Table) -> pa.Table:
        block = _Block(table)
        marks = np.unique(stretches(block.data, block.bounds)[2])
        shard = _shard_of(marks, shards)
        order = np.argsort(shard, kind="stable")
        parts = [(s, marks[order[at]].tobytes()) for s, at in _split(shard[order])]
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
                         "shard": pa.array([s for s, _ in parts], pa.int64()),
                         "marks": pa.array([m for _, m in parts], pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(m.as_py(), np.uint64) for m in table["marks"]]
        merged = np.sort(np.concatenate(lists))
        twice = merged[1:][merged[1:] == merged[:-1]]
        found = []
        for marks in lists:
            near = np.searchsorted(twice, marks)
            near[near == len(twice)] = 0
            found.append(marks[twice[near] == marks].tobytes() if len(twice) else b"")
        return pa.table({"block": table["block"], "marks": pa.array(found, pa.binary())})

    def send(texts: pa.Table, common: pa.Table) -> pa.Table:
        schema = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("ids", pa.binary()),
                            ("rows", pa.binary()), ("starts", pa.binary()), ("counts", pa.binary()),
                            ("data", pa.binary())])
        if not len(texts):
            return schema.empty_table()
        block, number = _Block(texts), texts["block"][0].as_py()
        first, counts, marks = stretches(block.data, block.bounds)
        elsewhere = np.concatenate([np.empty(0, np.uint64)] + [
            np.frombuffer(m.as_py(), np.uint64) for m in common["marks"]])
        order = np.argsort(marks, kind="stable")
        ranked = marks[order]
        same = np.zeros(len(marks) + 1, bool)
        same[1:-1] = ranked[1:] == ranked[:-1]
        keep = np.zeros(len(marks), bool)
        keep[order] = same[1:] | same[:-1]
        keep |= np.isin(marks, elsewhere)
        first, counts, marks = first[keep], counts[keep], marks[keep]
        if not len(first):
            return schema.empty_table()
        row = np.searchsorted(block.bounds, first, "right") - 1
        ids, lengths = block.numbers()[row], counts + MATCH - 1
        data = gather(block.data, first, lengths)
        before = np.cumsum(lengths) - lengths
        content = marks ^ contents(data, lengths)
        # Of equal stretches in a block only the smallest document asks; the others have a
        # smaller one beside them.
        order = np.lexsort((ids, content))
        new = np.ones(len(order), bool)
        new[1:] = content[order][1:] != content[order][:-1]
        least = np.empty(len(order), np.int64)
        least[order] = np.repeat(ids[order][new], np.diff(np.append(np.flatnonzero(new), len(order))))
        local, asks = least < ids, np.flatnonzero(least == ids)
        asks = asks[np.argsort(_shard_of(marks[asks], shards), kind="stable")]
        starts = first - block.bounds[row]
        # What is known already rides along without its text, to any shard.
        parts = [(s, asks[at], True) for s, at in _split(_shard_of(marks[asks], shards))]
        parts += [(number, np.flatnonzero(local), False)] if local.any() else []
        return pa.table([
            pa.array([number] * len(parts), pa.int64()), pa.array([s for s, _, _ in parts], pa.int64()),
            *[pa.array([_packed(column[i].astype(kind)) for _, i, _ in parts], pa.binary())
              for column, kind in ((ids, np.int64), (row, np.uint32), (starts, np.uint32), (counts, np.uint8))],
            pa.array([_packed(gather(data, before[i], lengths[i])) if ask else b"" for _, i, ask in parts],
                     pa.binary())], schema=schema)

    def judge(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> list[np.ndarray]:
            return [np.frombuffer(_unpacked(x.as_py()), kind) for x in table[name]]

        counts, data = joined("counts", np.uint8), joined("data", np.uint8)
        asked = [i for i, d in enumerate(data) if len(d)]
        masks = [all_strings(c) for c in counts]
        if asked:
            ids = joined("ids", np.int64)
            judged = repeated_strings(np.concatenate([data[i] for i in asked]),
                                      np.concatenate([counts[i] for i in asked]).astype(np.int64),
                                      np.concatenate([ids[i] for i in asked]))
            for i, m in zip(asked, np.split(judged, np.cumsum([len(counts[i]) for i in asked])[:-1]),
                            strict=True):
                masks[i] = m
        hits = [np.flatnonzero(m) for m in masks]
        return pa.table({
            "block": table["block"],
            **{name: pa.array([v[h].tobytes() for v, h in zip(values, hits, strict=True)], pa.binary())
               for name, values in (("rows", joined("rows", np.uint32)),
                                    ("starts", joined("starts", np.uint32)), ("masks", masks))}})

    def remove(texts: pa.Table, found: pa.Table) -> pa.Table:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        schema = pa.schema([("doc_id", id_arrow), ("n_bytes", pa.int64()), ("spans", span),
                            ("kept", pa.binary())])
        if not len(texts):
            return schema.empty_table()
        block = _Block(texts)
        change = np.zeros(len(block.data) + 1, np.int32)
        for part in found.to_pylist():
            starts = np.frombuffer(part["starts"], np.uint32).astype(np.int64) \
                + block.bounds[np.frombuffer(part["rows"], np.uint32)]
            masks = np.frombuffer(part["masks"], np.uint32)
            for bit in range(MATCH - GRAM + 1):
                at = starts[(masks >> np.uint32(bit)) & np.uint32(1) == 1] + bit
                np.add.at(change, at, 1)
                np.add.at(change, at + MATCH, -1)
        gone = np.cumsum(change[:-1]) > 0
        spans, kept = [], []
        for a, b in zip(block.bounds, block.bounds[1:], strict=False):
            own = gone[a:b]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist() if own.any() else []
            spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
            kept.append((block.data[a:b][~own] if edges else block.data[a:b]).tobytes())
        return pa.table([block.ids, pa.array(np.diff(block.bounds)), pa.array(spans, span),
                         pa.array(kept, pa.binary())], schema=schema)

    from_blocks = named.groupBy("block").applyInArrow(landmarks, "block long, shard long, marks binary")
    common = from_blocks.groupBy("shard").applyInArrow(shared, "block long, marks binary")
    sent = named.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(
        send, "block long, shard long, ids binary, rows binary, starts binary, counts binary, data binary")
    judged = sent.groupBy("shard").applyInArrow(
        judge, "block long, rows binary, starts binary, masks binary")
    id_type = docs.schema["doc_id"].dataType
    id_arrow = to_arrow_type(id_type)
    done = named.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(
        remove, f"doc_id {id_type.simpleString()}, n_bytes long, "
                "spans array<struct<start long, end long>>, kept binary")
    unnamed = rows.filter("doc_id is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start long, end long>>").alias("spans"), F.col("text").alias("kept"))
    return done.union(unnamed)


def repeats_summary(docs: DataFrame) -> DataFrame:
    """Per document the bytes and spans that repeat earlier documents, and a hash of the rest."""
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
