"""Quality filter: an interpolated modified Kneser-Ney model of trusted text.

The model works on the characters themselves, in any script, so noise shows whatever its words:
shouting, tables, stray marks, repetition, scrambled letters.  Its counts are tables sharded by
n-gram.  The n-grams of the corpus are joined with them to get their log probabilities, which go
back to the texts in blocks: each block of documents gets those of its own n-grams, and nothing
else.  Every language is judged by quantiles of its own trusted documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.shingles import slices
from tidepool.llm.tables import cut, other_columns_aside
from tidepool.session import ship_package

ORDER = 4
BITS = 16  # of one UTF-16 unit; a whole n-gram is one 64-bit key
BLOCK_BYTES = 1 << 25
SLICE_BYTES = 1 << 21
MAX_LANGUAGES = 10_000
FILTER_WORDS = 1 << 22  # of 64 bits, each for about four ids
MAX_STRAYS = 1 << 18


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts in turn, and for each text how many lie before it.

    N-grams that would cross into the next text are left out.
    """
    units = [text.encode("utf-16-le", "surrogatepass") for text in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, units)]) // 2
    codes = np.frombuffer(b"".join(units), "<u2")
    n = max(0, len(codes) - ORDER + 1)
    grams = np.zeros(n, np.uint64)
    for i in range(ORDER):
        grams <<= np.uint64(BITS)
        grams |= codes[i:i + n]
    whole = np.ones(n, bool)
    for i in range(1, ORDER):
        at = ends[1:] - i
        whole[at[(at >= 0) & (at < n)]] = False
    before = np.concatenate([[0], np.cumsum(whole)])
    return grams[whole].view(np.int64), before[np.minimum(ends, n)]


def _distinct_grams(texts: Iterable[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of the texts, sorted, and how often each occurs."""
    parts = [np.unique(_grams(some.slice(a, b - a))[0], return_counts=True)
             for some in texts for a, b in slices(some, SLICE_BYTES)]
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    counts = np.zeros(len(grams), np.int64)
    np.add.at(counts, at, np.concatenate([n for _, n in parts]))
    return grams, counts


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Group rows with a column ``text`` into blocks of at most ``BLOCK_BYTES``, or one longer text."""
    held, size = [], 0
    for batch in batches:
        for a, b in slices(batch["text"], SLICE_BYTES):
            part = batch.slice(a, b - a)
            more = part["text"].nbytes
            if held and size + more > BLOCK_BYTES:
                yield held
                held, size = [], 0
            held.append(part)
            size += more
    if held:
        yield held


def _in_batches(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(next(iter(columns.values()))), 1 << 16):
        yield pa.RecordBatch.from_pydict({k: pa.array(v[at:at + (1 << 16)]) for k, v in columns.items()})


def gram_counts(texts: DataFrame) -> DataFrame:
    """Number of each n-gram in the column ``text``: (gram, n).  Added up block by block first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            grams, n = _distinct_grams(part["text"] for part in block)
            yield from _in_batches(gram=grams, n=n)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return texts.select(text.alias("text")).mapInArrow(count, "gram long, n long") \
                .groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for n-grams seen once, twice, and more often."""
    few = {r["n"]: r["c"] for r in counts.filter("n <= 4").groupBy("n").agg(
        F.count(F.lit(1)).alias("c")).collect()}
    n = [few.get(i, 0) for i in range(1, 5)]
    if not n[0] or not n[1]:
        return [0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.0), i + 1.0) if n[i] else 0.5
            for i in range(3)]


def log_probabilities(model: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join the n-grams of ``wanted`` with the model's counts: (gram, logp).

    Orders are interpolated from the shortest up.  Below the full order, an n-gram counts as
    often as different characters precede it.  Count tables and wanted n-grams are both spread by
    n-gram.
    """
    def last(k: int) -> Column:
        return F.col("gram").bitwiseAND(F.lit((1 << BITS * k) - 1 if k < ORDER else -1))

    tables = [model]
    for k in range(ORDER - 1, 0, -1):
        tables.insert(0, cut(tables[0].groupBy(last(k).alias("gram"))
                             .agg(F.count(F.lit(1)).alias("n"))))
    found = wanted.select("gram").withColumn("p", F.lit(1 / (1 << BITS)))
    for k, counts in enumerate(tables, 1):
        once, twice, more = _discounts(counts)
        off = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        own = counts.select(F.col("gram").alias("_g"), (F.col("n") - off).alias("_n"))
        context = counts.groupBy(F.shiftrightunsigned("gram", BITS).alias("_c")).agg(
            F.sum("n").alias("_total"), F.sum(off).alias("_off"))
        found = (found.join(own, last(k) == F.col("_g"), "left")
                 .join(context, F.shiftrightunsigned(last(k), BITS) == F.col("_c"), "left")
                 .select("gram", F.when(F.col("_total").isNull(), F.col("p")).otherwise(
                     (F.coalesce("_n", F.lit(0.0)) + F.col("_off") * F.col("p")) / F.col("_total")).alias("p")))
        found = cut(found)
    return found.select("gram", F.log("p").alias("logp"))


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Score every document of ``docs`` under a model of the texts of ``trusted``.

    Returns the columns of ``docs`` other than ``text``, and the ``perplexity`` per character, null
    where a text is too short for one n-gram.  Texts move once, compressed, a block to a row.
    """
    ship_package(docs.sparkSession)
    texts = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    found = cut(log_probabilities(cut(gram_counts(trusted)), gram_counts(docs)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for part in block:
                    out.write_batch(part)
            rows = sink.getvalue().to_pybytes()
            yield pa.RecordBatch.from_pydict({"block": [xxhash.xxh3_128_digest(rows)], "rows": [rows]})

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch["block"], batch["rows"], strict=True):
                grams, _ = _distinct_grams(part["text"] for part in pa.ipc.open_stream(rows.as_buffer()))
                for some in _in_batches(gram=grams):
                    yield some.add_column(0, "block", pa.array([block.as_py()] * len(some), pa.binary()))

    def score(texts: pa.Table, table: pa.Table) -> pa.Table:
        order = np.argsort(table["gram"].to_numpy())
        known, logp = table["gram"].to_numpy()[order], table["logp"].to_numpy()[order]
        done = []
        for rows in texts["rows"]:
            for part in pa.ipc.open_stream(rows.as_buffer()):
                grams, before = _grams(part["text"])
                at = np.searchsorted(known, grams)
                if len(grams) and (at.max() == len(known) or (known[at] != grams).any()):
                    raise RuntimeError("the documents changed while they were read")
                sums = np.concatenate([[0.0], np.cumsum(logp[at])])[before]
                with np.errstate(invalid="ignore", divide="ignore"):
                    result = np.exp(-np.diff(sums) / np.diff(before))
                done.append(pa.Table.from_batches([part]).drop_columns("text").append_column(
                    "perplexity", pa.array(result, pa.float64(), mask=np.isnan(result))))
        return pa.concat_tables(done)

    # Both uses read the same shuffled blocks.
    blocks = texts.mapInArrow(pack, "block binary, rows binary").repartition("block")
    tables = blocks.mapInArrow(wanted, "block binary, gram long").join(found, "gram")
    schema = StructType([f for f in docs.schema if f.name != "text"]).add("perplexity", "double")
    return blocks.groupBy("block").cogroup(tables.groupBy("block")).applyInArrow(score, schema)


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in the column ``_good`` of ``ids``, found where they lie.

    A join would move every text.  Instead a Bloom filter of the ids goes to the texts, with a list
    of the few documents that pass it by chance.  The filter is bounded; if that list outgrows a
    broadcast, Spark joins it as it sees fit.
    """
    size = min(ids.count() // 4 + 1, FILTER_WORDS)

    def word(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(size))

    def mask(name: str) -> Column:
        bits = F.xxhash64(F.col(name).cast("string"), F.lit("bits"))
        return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(
            bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(4)])

    built = ids.groupBy(word("_good").alias("word")).agg(F.bit_or(mask("_good")).alias("bits")).toArrow()
    words = np.zeros(size, np.int64)
    words[built["word"].to_numpy()] = built["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("boolean")
    def held(word: pa.Array, mask: pa.Array) -> pa.Array:
        bits = mask.to_numpy()
        return pa.array(shared.value[word.to_numpy()] & bits == bits)

    def passing(rows: DataFrame) -> DataFrame:
        return rows.filter("doc_id is not null").filter(held(word("doc_id"), mask("doc_id")))

    strays = cut(passing(docs.select("doc_id")).join(ids, F.col("doc_id") == F.col("_good"), "left_anti")
                 .select(F.col("doc_id").alias("_stray")).distinct())
    if strays.count() <= MAX_STRAYS:
        strays = F.broadcast(strays)
    return passing(docs).join(strays, F.col("doc_id") == F.col("_stray"), "left_anti")


def judged_documents(docs: DataFrame, labels: DataFrame, low: float = 0.0005, high: float = 0.999) -> DataFrame:
    """Score all documents and judge them by their language's trusted perplexities.

    Trusted are documents labelled good and not toxic.  The model is fitted on all of them, and so
    are the quantiles ``low`` and ``high``, between which a document passes.  A few documents say
    little about extremes, so the bounds from n documents are widened by 1.5 / sqrt(n).  Languages
    without trusted documents (null included) use the bounds of all languages together.

    Returns doc_id, lang and text hash of every row of ``docs`` with _perplexity, _least, _most and
    _kept.  Documents too short to score are kept, and so is everything if no document is trusted.
    """
    ship_package(docs.sparkSession)
    good = cut(labels.filter("quality = 1 and toxic = 0 and doc_id is not null")
               .select(F.col("doc_id").alias("_good")).distinct())
    trusted = _with_ids(docs, good)
    scored = cut(perplexities(docs.select("doc_id", "lang", F.xxhash64("text").alias("hash"), "text"), trusted)
                 .withColumnRenamed("perplexity", "_perplexity"))
    known = cut(scored.select("doc_id", "lang", "_perplexity").filter("_perplexity is not null")
                .join(good, F.col("doc_id") == F.col("_good"), "left_semi"))
    slack = 1 + 1.5 / F.sqrt(F.greatest(F.count(F.lit(1)), F.lit(1)))
    bounds = {"least": F.percentile_approx("_perplexity", low, 10_000) / slack,
              "most": F.percentile_approx("_perplexity", high, 10_000) * slack}
    own = known.groupBy(F.col("lang").alias("_lang")).agg(*[b.alias(f"_own_{n}") for n, b in bounds.items()])
    own = cut(own)
    if own.count() <= MAX_LANGUAGES:  # spares a shuffle in which one language may hold most rows
        own = F.broadcast(own)
    every = known.agg(*[b.alias(n) for n, b in bounds.items()]).first()
    judged = scored.join(own, F.col("lang") == F.col("_lang"), "left")
    for name in bounds:
        judged = judged.withColumn(f"_{name}", F.coalesce(f"_own_{name}", F.lit(every[name]).cast("double")))
    passes = F.col("_perplexity").between(F.col("_least"), F.col("_most"))
    return judged.withColumn("_kept", F.coalesce(passes, F.lit(True))) \
                 .drop("_lang", *[f"_own_{n}" for n in bounds])


@other_columns_aside
def drop_noise(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose perplexity lies within their language's bounds, columns unchanged.

    Null and empty texts are judged like others; repeated rows stay or go together; an empty table
    gives an empty result.
    """
    noise = judged_documents(docs, labels).filter("not _kept").select(F.struct("doc_id", "hash").alias("noise"))
    return docs.join(noise, F.struct("doc_id", F.xxhash64("text").alias("hash")) == F.col("noise"), "left_anti")
