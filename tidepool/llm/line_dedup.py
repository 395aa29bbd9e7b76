"""Line deduplication by runs of lines that an earlier document has.

A run is the shortest stretch of consecutive lines with enough words, once from every line on and
once up to every line.  Every block that two documents share is made up of such runs, so joining
them by hash finds all of it: blocks of short lines, moved blocks and repeated ones, whatever the
number of documents that hold them.  Lines travel as 128-bit hashes, long enough that no two different
ones meet by chance in any corpus; texts move once, to be rewritten.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.shingles import slices
from tidepool.llm.tables import cut, other_columns_aside
from tidepool.session import ship_package

# Scripts without spaces: two characters of Chinese or Japanese, or four of the others, are a word.
_DENSE = r"\p{Han}\p{Hiragana}\p{Katakana}"
_LOOSE = r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
_UNSPACED = regex.compile(f"[{_DENSE}{_LOOSE}]")
_WORD = regex.compile(rf"[{_DENSE}]{{1,2}}|[{_LOOSE}]{{1,4}}|[^\s{_DENSE}{_LOOSE}]+")
# One odd base for each half of a 128-bit hash.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SLICE_BYTES = 1 << 22


def _longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly rising subsequence."""
    tails, ends, back = [], [], []
    for i, v in enumerate(values):
        at = bisect_left(tails, v)
        back.append(ends[at - 1] if at else -1)
        if at == len(tails):
            tails.append(v)
            ends.append(i)
        else:
            tails[at], ends[at] = v, i
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(i)
        i = back[i]
    return chain[::-1]


def patience_matches(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Aligned equal lines of ``a`` and ``b`` as rising (position in a, position in b)."""
    matches, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {a[i]: i for i in range(a0, a1) if in_a[a[i]] == 1}
        anchors = [(where[b[j]], j) for j in range(b0, b1) if in_b[b[j]] == 1 and b[j] in where]
        chain = [anchors[i] for i in _longest_rising([i for i, _ in anchors])]
        if not chain:
            continue
        todo.append((a0, chain[0][0], b0, chain[0][1]))
        for (i, j), (next_i, next_j) in zip(chain, [*chain[1:], (a1, b1)], strict=True):
            matches.append((i, j))
            todo.append((i + 1, next_i, j + 1, next_j))
    return sorted(matches)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def hashed_lines(text: str) -> tuple[bytes, list[int]]:
    """The 128-bit hashes of a text's lines, one after the other, and the words of each line."""
    lines = text.split("\n")
    if text.isascii() or not _UNSPACED.search(text):
        words = [len(line.split()) for line in lines]
    else:
        words = [sum(1 for _ in _WORD.finditer(line)) for line in lines]
    return b"".join(map(xxhash.xxh3_128_digest, lines)), words


def line_runs(hashes: np.ndarray, words: np.ndarray, ends: np.ndarray,
              min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and hash of all shortest runs with ``min_words`` words.

    ``hashes`` has two 64-bit halves for each line, and so have the runs.  ``ends`` bounds the
    documents, from 0 on.  Runs start at lines with words and stay within one document.
    """
    before = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    at = np.arange(len(words))
    doc = np.searchsorted(ends, at, "right")
    to = np.searchsorted(before, before[:-1] + min_words)
    ahead = (words > 0) & (to <= ends[np.minimum(doc, len(ends) - 1)])
    since = np.searchsorted(before, before[1:] - min_words, "right") - 1
    back = since >= ends[doc - 1]
    runs = np.unique(np.concatenate([np.stack([at[ahead], to[ahead]], 1),
                                     np.stack([since[back], at[back] + 1], 1)]), axis=0)
    start, end = runs[:, 0], runs[:, 1]
    found = np.empty((len(runs), 2), np.uint64)
    for half, base in enumerate(_BASES):
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(hashes[:, half] * _powers(base, len(at)), dtype=np.uint64)])
        found[:, half] = (sums[end] - sums[start]) * _powers(pow(base, -1, 1 << 64), len(at) + 1)[start]
    return start, end, found.view(np.int64)


def repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """The lines to delete: (doc, removed), with ``doc`` a struct of doc_id and text hash and
    ``removed`` ranges of line positions from 0, ends exclusive.  Documents without any are absent."""
    ship_package(docs.sparkSession)
    rows = docs.filter("text is not null").select(
        F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc"), F.col("text").cast("string").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], SLICE_BYTES):
                hashes, words = zip(*[hashed_lines(t.as_py()) for t in batch["text"][a:b]], strict=True)
                ends = np.cumsum([0, *map(len, words)])
                start, end, run = line_runs(np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2),
                                            np.concatenate(words), ends, min_words)
                doc = np.searchsorted(ends, start, "right") - 1
                for i in range(0, len(run), 1 << 16):
                    some = slice(i, i + (1 << 16))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc"].take(pa.array(a + doc[some])), pa.array(run[some, 0]), pa.array(run[some, 1]),
                         pa.array((start - ends[doc])[some].astype(np.int32)),
                         pa.array((end - ends[doc])[some].astype(np.int32))],
                        names=["doc", "run", "rest", "start", "end"])

    runs = cut(rows.mapInArrow(find, f"doc {rows.schema['doc'].dataType.simpleString()}, "
                                     "run long, rest long, start int, end int"))
    # Written first, so that the join below is one that Spark can split at very frequent runs.
    shared = cut(runs.groupBy("run", "rest").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                 .filter("first <> last").drop("last"))
    return (runs.join(shared, ["run", "rest"]).filter("doc <> first")
            .groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("removed")))


@other_columns_aside
def dedupe_lines(docs: DataFrame, min_words: int = 5, drop_emptied: bool = True) -> DataFrame:
    """Delete from every document the blocks of lines that an earlier one (by doc_id) has.

    A block starts at a line with words and counts from ``min_words`` words on, over all its lines
    together; every occurrence goes, in whatever order.  Returns the columns of ``docs`` with ``text``
    (and ``n_chars``, if present) changed.  Documents of which nothing but white space is left
    go, unless ``drop_emptied`` is false; null and empty texts pass unchanged, repeated rows of one
    document stay alike, and an empty table gives an empty result.
    """
    @F.arrow_udf("string")
    def strip(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, removed, strict=True):
            if text.is_valid:
                lines = text.as_py().split("\n")
                steps = np.zeros(len(lines) + 1, np.int64)
                np.add.at(steps, gone.values.field("start").to_numpy(), 1)
                np.add.at(steps, gone.values.field("end").to_numpy(), -1)
                text = "\n".join(line for line, n in zip(lines, np.cumsum(steps), strict=False) if not n)
            else:
                text = None
            out.append(text)
        return pa.array(out, pa.string())

    gone = repeated_lines(docs, min_words).select(F.col("doc").alias("_doc"),
                                                  F.col("removed").alias("_removed"))
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    joined = docs.join(gone, key == F.col("_doc"), "left")
    changed = F.col("_removed").isNotNull()
    joined = joined.withColumn("_kept", strip(F.when(changed, F.col("text")), F.col("_removed")))
    if drop_emptied:
        joined = joined.filter(~changed | F.col("_kept").rlike(r"\S"))
    new = {"text": F.when(changed, F.col("_kept")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.char_length("_kept")).otherwise(F.col("n_chars")) \
                          .cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(new).select(*[f"`{c}`" for c in docs.columns])
