"""Packing tokenised documents into training sequences of equal length and balanced cost.

Attention makes a document of n tokens cost about ``linear * n + quadratic * n * n``.  Within a
pool of documents, whole sequences are cut off the long ones; what remains is taken in
descending order, and each piece goes to the sequence with the lowest cost so far that still
has room.  A piece that fits nowhere whole is cut, so only the last sequence of a pool has
padding.  Pools are packed where they are read: nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tokens import Tokenizer
from tidepool.session import ship_package

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
POOL_TOKENS = 1 << 21


def balance(lengths: np.ndarray, capacity: int, linear: float = 1.0,
            quadratic: float = 1 / 1024) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given token lengths.

    Returns pieces ``(document, start, length, sequence, offset)``: every token lies in exactly
    one piece, and the pieces of a sequence follow each other without gaps.
    """
    sequences = -(-int(lengths.sum()) // capacity)
    cost, used = np.zeros(sequences), np.zeros(sequences, np.int64)
    pieces, following = [], 0
    for doc in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[doc]) - capacity + 1, capacity):
            pieces.append((int(doc), start, capacity, following, 0))
            following += 1
    cost, used = cost[following:], used[following:]
    rest = lengths % capacity
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(lengths[doc] - rest[doc]), int(rest[doc])
        while left:
            fits = used + left <= capacity
            free = fits if fits.any() else used < capacity
            at = int(np.argmin(np.where(free, cost, np.inf)))
            size = min(left, capacity - int(used[at]))
            pieces.append((int(doc), start, size, following + at, int(used[at])))
            cost[at] += linear * size + quadratic * size * size
            used[at] += size
            start, left = start + size, left - size
    return pieces


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack every document; returns one row per piece.

    Columns: doc_id, start (tokens of the document before the piece), length, ids (the piece's
    token ids as little-endian unsigned 32-bit integers), doc_tokens (with the end token),
    sequence_id and offset (where the piece begins in its sequence).  A null or empty text is
    packed as its end token alone; repeated rows are packed each on their own.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(
        Tokenizer.read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.of(ranks.value)
        sequence = TaskContext.get().partitionId() << 32

        def flush(ids: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([len(t) for t in tokens], np.int64)
            pieces = balance(lengths, capacity)
            doc, start, length, at, offset = (np.array(c, np.int64)
                                              for c in zip(*pieces, strict=True))
            blobs = [tokens[d][s:s + n].tobytes() for d, s, n, _, _ in pieces]
            batch = pa.RecordBatch.from_arrays(
                [pa.array(ids, id_arrow).take(pa.array(doc)), pa.array(start), pa.array(length),
                 pa.array(blobs, pa.binary()), pa.array(lengths[doc]), pa.array(at + sequence),
                 pa.array(offset)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += int(at.max()) + 1
            return batch

        ids, tokens, total, id_arrow = [], [], 0, None
        for batch in batches:
            id_arrow = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                encoded = tokenizer.encode(text.as_py() or "")
                ids.append(doc_id.as_py())
                tokens.append(np.array([*encoded, END_OF_DOCUMENT], "<u4"))
                total += len(encoded) + 1
                if total >= POOL_TOKENS:
                    yield flush(ids, tokens)
                    ids, tokens, total = [], [], 0
        if ids:
            yield flush(ids, tokens)
        ids, tokens = [], []
        pa.default_memory_pool().release_unused()  # the worker lives on

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The packing as a table of pieces, each with a checksum of its token ids."""
    return pack_documents(docs).select("doc_id", "start", "length",
                                       F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                       "sequence_id", "offset")
