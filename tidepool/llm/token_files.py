"""A corpus as files of token ids, from which readers decompress only the documents they want.

A file is a sequence of standard zstandard frames:

- a skippable frame with the file's place in the corpus (text of fixed width, see ``Header``),
- one independent frame per document: its ids as little-endian unsigned 32-bit integers, with
  a content checksum,
- a skippable frame with the document ids (signed 64-bit; null ids come first and are counted
  in the header),
- the seek table of the zstandard seekable format: compressed size, size and checksum of every
  frame before it,
- an empty skippable frame, which ends every file.

Files hold consecutive documents in ascending order of their ids.  Spark's own writer puts them
into place, so a lost or repeated task leaves no half file and no file twice, in any file system
that Spark can write.
"""

from __future__ import annotations

import io
import os
import re
import struct
from collections.abc import Collection, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.shingles import slices
from tidepool.llm.tables import partitions
from tidepool.session import ship_package

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FILE_END = struct.pack("<II", SKIPPABLE, 0)  # plain ASCII, so it can end a "line" of Spark's writer
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FILE_BYTES = 8 << 20
SLICE_BYTES = 1 << 22


class DamagedFile(ValueError):
    """A frame or a seek table doesn't match its checksum or its marks."""


class Header(NamedTuple):
    """Where a file stands in the corpus, and how much it holds."""

    part: int
    number: int
    null_ids: int
    tokens: int

    def frame(self) -> bytes:
        text = "".join(f"{field:020d}" for field in self).encode()
        return struct.pack("<II", SKIPPABLE, len(text)) + text

    @classmethod
    def parse(cls, frame: bytes) -> Header:
        return cls(*(int(frame[at:at + 20]) for at in range(8, 88, 20)))


class TextEncoder:
    """Token ids of whole texts from a vocabulary file of the ``tokenizers`` library.

    A byte-level vocabulary never joins a letter to a mark behind it, and joins white space to
    what stands before it only if that is white space too.  So texts are cut there, and each
    distinct piece is encoded once.  Single words go straight to the vocabulary's merge rules.
    The pieces remembered are bounded; forgetting them changes no result.
    """

    REMEMBERED = 1 << 18
    # Letters in every version of Unicode: Latin and Cyrillic.
    WORD = re.compile("[ ]?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0400-\u0481\u048A-\u0527]+")
    # How byte-level vocabularies write the bytes that have no visible character of their own.
    HIDDEN = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
    _built: dict[int, TextEncoder] = {}

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark shares out the cores
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._known: dict[str, bytes] = {}
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._model = self._tokenizer.model
        self._merges_words = self._tokenizer.normalizer is None and not any(map(self.WORD.fullmatch, added))
        byte = np.arange(256)
        free = ~np.isin(byte, list("".join(added).encode()))  # added tokens stay whole
        self._letter = np.isin(byte | 32, np.arange(97, 123)) & (byte < 128)
        self._space = np.isin(byte, list(b" \t\n\r")) & free
        self._mark = (byte > 32) & (byte < 127) & ~self._letter & ~np.isin(byte, list(b"0123456789")) & free
        self._solid = (byte > 32) & (byte != 127)
        # All wide white space has one of these as its last byte but one.
        self._wide = np.isin(byte, [0x80, 0x81, 0x9A, 0xA0, 0xC2])

    @classmethod
    def of(cls, vocabulary: bytes) -> TextEncoder:
        """One encoder per process and vocabulary; building it takes a moment."""
        key = hash(vocabulary)
        if key not in cls._built:
            cls._built[key] = cls(vocabulary)
        return cls._built[key]

    def _cuts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the pieces of the texts start, given all their bytes; the end of the last comes last."""
        letter, solid = self._letter[data], self._solid[data]
        solid[1:] &= (data[1:] < 128) | ~self._wide[data[:-1]]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = solid[:-1] & self._space[data[1:]] | letter[:-1] & self._mark[data[1:]]
        cut[2:-1] |= cut[1:-2] & (data[1:-1] == ord("\n")) & letter[2:]  # a single line end
        cut[ends] = True
        return np.flatnonzero(cut).astype(np.int32)

    def _learn(self, pieces: list[str]) -> None:
        others = []
        for piece in pieces:
            if self._merges_words and self.WORD.fullmatch(piece):
                if piece.isascii():  # only the space is hidden
                    written = piece.replace(" ", "\u0120")
                else:
                    written = piece.encode().decode("latin-1").translate(self.HIDDEN)
                ids = [token.id for token in self._model.tokenize(written)]
                self._known[piece] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(piece)
        for piece, found in zip(others, self._tokenizer.encode_batch_fast(
                others, add_special_tokens=False), strict=True):
            self._known[piece] = struct.pack(f"<{len(found.ids)}I", *found.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        column = pa.array(texts, pa.string())
        ends = np.frombuffer(column.buffers()[1], np.int32)[:len(texts) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[:ends[-1]]
        if not len(data):
            return [b""] * len(texts)
        cuts = self._cuts(data, ends)
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)) \
                               .dictionary_encode()
        if len(self._known) > self.REMEMBERED:
            self._known.clear()
        distinct = pieces.dictionary.to_pylist()
        self._learn([piece for piece in distinct if piece not in self._known])
        ids = pa.array(map(self._known.__getitem__, distinct), pa.large_binary()).take(pieces.indices)
        bounds = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(cuts, ends)].tolist()
        packed = memoryview(ids.buffers()[2])
        return [bytes(packed[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]


class FileBuilder:
    """Collects the frames of one file."""

    def __init__(self, part: int, number: int):
        self.part, self.number = part, number
        self._zstd = zstandard.ZstdCompressor(write_checksum=True)
        self._ids: list[int | None] = []
        self._frames: list[bytes] = []
        self._entries: list[tuple[int, int, int]] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._zstd.compress(ids)
        self._ids.append(doc_id)
        self._frames.append(frame)
        self._entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.size += len(frame)

    def content(self) -> bytes:
        """The whole file but for its ``FILE_END``."""
        nulls = sum(i is None for i in self._ids)
        known = np.array([i for i in self._ids if i is not None], "<i8").tobytes()
        head = Header(self.part, self.number, nulls, sum(e[1] for e in self._entries) // 4).frame()
        names = struct.pack("<II", SKIPPABLE, len(known)) + known
        entries = np.array([(len(head), 0, 0), *self._entries, (len(names), 0, 0)], ENTRY)
        table = entries.tobytes() + struct.pack("<IBI", len(entries), 0x80, SEEKABLE)
        return b"".join([head, *self._frames, names,
                         struct.pack("<II", SEEK_TABLE, len(table)), table])


class TokenFile:
    """Random access to one file, given anything that can seek and read.

    Opening it reads the seek table and the document ids; ``read`` then fetches and
    decompresses a single document.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        end = file.seek(0, io.SEEK_END) - len(FILE_END)
        count, flags, mark = struct.unpack("<IBI", self._at(end - 9, 9))
        if mark != SEEKABLE or flags != 0x80 or self._at(end, len(FILE_END)) != FILE_END:
            raise DamagedFile("no seek table at the end of the file")
        self._entries = np.frombuffer(self._at(end - 9 - count * ENTRY.itemsize,
                                               count * ENTRY.itemsize), ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._entries["packed"], dtype=np.int64)])
        self.header = Header.parse(self._at(0, int(self._entries["packed"][0])))
        names = self._at(int(self._starts[-2]), int(self._entries["packed"][-1]))
        self.doc_ids: list[int | None] = [None] * self.header.null_ids + \
            np.frombuffer(names, "<i8", offset=8).tolist()
        self.lengths = self._entries["size"][1:-1].astype(np.int64) // 4
        self._zstd = zstandard.ZstdDecompressor()

    def _at(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def read(self, index: int) -> bytes:
        """The ids of the document at ``index`` of ``doc_ids``."""
        _, size, checksum = self._entries[index + 1].tolist()
        frame = self._at(int(self._starts[index + 1]), int(self._entries["packed"][index + 1]))
        try:
            ids = self._zstd.decompress(frame, max_output_size=size)
        except zstandard.ZstdError as error:
            raise DamagedFile(f"document {self.doc_ids[index]}: {error}") from error
        if len(ids) != size or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise DamagedFile(f"document {self.doc_ids[index]} doesn't match its checksum")
        return ids


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 2,
                      file_bytes: int = FILE_BYTES) -> None:
    """Encode every document and write the ids as files under ``path``, which must not exist.

    Each document's ids end with ``end_id``; a null text counts as empty.  Repeated rows are
    written each on their own, null document ids first; an empty table gives no documents.
    ``vocabulary`` is the file of a byte-level vocabulary, by default ``byte_bpe_50k.json`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = TextEncoder.of(shared.value), TaskContext.get().partitionId(), 0
        built = FileBuilder(part, number)

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([built.content()], pa.binary())],
                                              names=["content"])

        for batch in batches:
            for a, b in slices(batch.column("text"), SLICE_BYTES):
                some = batch.slice(a, b - a)
                texts = [text or "" for text in some.column("text").to_pylist()]
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(texts),
                                       strict=True):
                    built.add(doc_id, ids + end)
                    if built.size >= file_bytes:
                        yield done()
                        number += 1
                        built = FileBuilder(part, number)
        if built.size:
            yield done()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.col("text").cast("string").alias("text"))
               .withColumn("hash", F.xxhash64("text"))
               .repartitionByRange(partitions(spark), "doc_id", "hash")
               .sortWithinPartitions("doc_id", "hash").drop("hash"))
    (ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string"))
     .write.option("lineSep", FILE_END.decode("ascii")).option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str,
                     wanted: Collection[int] | None = None) -> DataFrame:
    """The documents in the files under ``path``, or only those whose ids are ``wanted``.

    Columns: doc_id, part and number (the file's place in the corpus), file_start (ids in the
    file before the document), n_tokens and ids.  Only the frames of wanted documents are
    decompressed; each is held against its checksum.
    """
    ship_package(spark)
    wanted = None if wanted is None else frozenset(wanted)
    names = ["doc_id", "part", "number", "file_start", "n_tokens", "ids"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(pa.BufferReader(content.as_buffer()))
                starts = np.cumsum(file.lengths) - file.lengths
                chosen = [i for i, doc_id in enumerate(file.doc_ids)
                          if wanted is None or doc_id in wanted]
                for at in range(0, len(chosen), 500):
                    some = chosen[at:at + 500]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.doc_ids[i] for i in some], pa.int64()),
                         pa.array([file.header.part] * len(some), pa.int64()),
                         pa.array([file.header.number] * len(some), pa.int64()),
                         pa.array(starts[some]), pa.array(file.lengths[some]),
                         pa.array([file.read(i) for i in some], pa.binary())], names=names)

    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
    return files.mapInArrow(documents, "doc_id long, part long, number long, file_start long, "
                                       "n_tokens long, ids binary")


def with_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before each one in the whole corpus.

    Takes all rows of ``read_token_files``, with or without their ids.  The running total goes
    over one row per file.
    """
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = (documents.groupBy("part", "number").agg(F.sum("n_tokens").alias("tokens"))
             .select("part", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0))
                     .alias("files_start")))
    return (documents.join(files, ["part", "number"])
            .withColumn("start", F.col("files_start") + F.col("file_start"))
            .drop("files_start"))
