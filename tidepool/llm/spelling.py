"""Spelling variants: words one edit apart, and the common form that a rare spelling stands for.

Two words one edit apart agree on the whole first half or the whole second half of either one.
So every word is sent to shards by its halves; a shard indexes its words, matches the agreed
half exactly and extends across the other half with one error.  The index is an FM-index, which
extends a match letter by letter as an interval of suffix ranks; one is built for extending to
the right, and one over reversed words for extending to the left.  All words of a shard are
searched at once, in numpy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import cut, partitions
from tidepool.session import ship_package

WORD = "[A-Za-zÀ-ÿ]+"
SHARD_ROWS = 100_000
QUERIES_AT_ONCE = 20_000


def word_runs(text: Column) -> Column:
    """All maximal runs of Latin letters in a text, with only A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Words of at least ``min_length`` code points that occur ``min_count`` times: word, n.

    A null text has no words; repeated rows count as often as they occur.
    """
    words = docs.select(F.explode(word_runs(F.col("text").cast("string"))).alias("word"))
    return (words.filter(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count))


class WordIndex:
    """An FM-index over distinct words that extends matches to the right.

    The indexed text holds the words reversed, each ended by a delimiter of its own, so a step
    backwards in it is the next letter of a word.  A match is an interval ``low, high`` of
    suffix ranks; ``step`` extends it by a letter with one binary search at each end.
    """

    def __init__(self, words: Sequence[str]):
        text = "".join(word[::-1] + "\0" for word in words).encode("utf-32-le")
        alphabet, codes = np.unique(np.frombuffer(text, "<u4"), return_inverse=True)
        self.letters, self.size, self.words = len(alphabet), len(codes), len(words)
        self.codes = codes.astype(np.int64)
        self.ends = np.flatnonzero(self.codes == 0)
        self.lengths = np.diff(self.ends, prepend=-1) - 1
        suffixes = self._sorted_suffixes()
        before = self.codes[suffixes - 1]
        self._word_at = np.searchsorted(self.ends, suffixes)
        self._steps = np.sort(before * (self.size + 1) + np.arange(self.size))

    def _sorted_suffixes(self) -> np.ndarray:
        """Suffixes in order, by doubling the length on which they are ranked."""
        rank = np.where(self.codes == 0, np.cumsum(self.codes == 0) - 1,
                        self.words + self.codes)
        length = 1
        while True:
            following = np.zeros(self.size, np.int64)
            following[:-length] = rank[length:]
            key = rank * (self.size + self.letters + 1) + following
            order = np.argsort(key, kind="stable")
            new = np.ones(self.size, np.int64)
            new[1:] = np.diff(key[order]) != 0
            rank[order] = np.cumsum(new) - 1
            if new.all():
                return order
            length *= 2

    def letter(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.codes[self.ends[word] - 1 - at]

    def step(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._steps, letter * (self.size + 1) + rank)

    def one_edit_away(self, query: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, found) of words one edit apart that agree on the first ``exact``
        letters of the query.  Queries are positions of indexed words; no pair comes twice."""
        low, high = np.zeros(len(query), np.int64), np.full(len(query), self.words)
        for at in range(int(exact.max(initial=0))):
            on = np.flatnonzero(exact > at)
            letter = self.letter(query[on], np.full(len(on), at))
            low[on], high[on] = self.step(letter, low[on]), self.step(letter, high[on])
        at, edited = exact.copy(), []
        while True:
            # An interval of one suffix holds the query itself and nothing else.
            on = high - low > 1
            query, at, low, high = query[on], at[on], low[on], high[on]
            if not len(query):
                break
            edited += self._edits(query, at, low, high)
            on = at < self.lengths[query]
            query, at, low, high = query[on], at[on], low[on], high[on]
            letter = self.letter(query, at)
            low, high, at = self.step(letter, low), self.step(letter, high), at + 1
        if not edited:
            return query, query
        return self._finish(*(np.concatenate(part) for part in zip(*edited, strict=True)))

    def _edits(self, query: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> list:
        """The matches after one edit at ``at``, as (query, at, low, high).  Of equal results
        of several edits, only the one furthest to the right is made."""
        inside = at < self.lengths[query]
        own = np.where(inside, self.letter(query, np.where(inside, at, 0)), 0)
        # Queries that share a match share its extensions.
        _, first, same = np.unique(low * (self.size + 1) + high, return_index=True,
                                   return_inverse=True)
        letters = np.arange(1, self.letters)
        lows = self.step(letters, low[first][:, None])
        highs = self.step(letters, high[first][:, None])
        match, letter = np.nonzero(highs > lows)
        starts = np.searchsorted(match, np.arange(len(first) + 1))
        counts = np.diff(starts)[same]
        row = np.repeat(np.arange(len(query)), counts)
        child = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) \
            + starts[same][row]
        other = letters[letter[child]] != own[row]
        row, child = row[other], child[other]
        wider = lows[match[child], letter[child]], highs[match[child], letter[child]]
        added = (query[row], at[row], *wider)
        changed = tuple(column[inside[row]] for column in (query[row], at[row] + 1, *wider))
        last = at + 1 >= self.lengths[query]
        run_ends = inside & (last | (self.letter(query, np.where(last, 0, at + 1)) != own))
        removed = tuple(column[run_ends] for column in (query, at + 1, low, high))
        return [added, changed, removed]

    def _finish(self, query: np.ndarray, at: np.ndarray, low: np.ndarray,
                high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match the rest of each query exactly; keep the matches that are whole words."""
        done = []
        while len(query):
            ended = at == self.lengths[query]
            first, past = self.step(0, low[ended]), self.step(0, high[ended])
            whole = past > first
            done.append((query[ended][whole], self._word_at[self._steps[first[whole]]]))
            query, at, low, high = query[~ended], at[~ended], low[~ended], high[~ended]
            letter = self.letter(query, at)
            low, high, at = self.step(letter, low), self.step(letter, high), at + 1
            on = high > low
            query, at, low, high = query[on], at[on], low[on], high[on]
        return tuple(np.concatenate(part) for part in zip(*done, strict=True))


def _search(table: pa.Table) -> pa.Table:
    """Near words of one shard: how many each query has, and the most frequent of them."""
    leftwards = table.column("side")[0].as_py() == "second"
    exact, counts = {}, {}
    for word, n, half in zip(*(table.column(c).to_pylist() for c in ("word", "n", "exact")),
                             strict=True):
        exact[word], counts[word] = max(half, exact.get(word, 0)), n
    words = sorted(exact)
    n = np.array([counts[word] for word in words])
    half = np.array([exact[word] for word in words])
    index = WordIndex([word[::-1] for word in words] if leftwards else words)
    asked, out = np.flatnonzero(half), []
    for at in range(0, len(asked), QUERIES_AT_ONCE):
        query, found = index.one_edit_away(some := asked[at:at + QUERIES_AT_ONCE], half[some])
        if leftwards:  # pairs that agree on the first half as well are found there
            new = np.array([words[q][:(k := len(words[q]) // 2)] != words[f][:k]
                            for q, f in zip(query.tolist(), found.tolist(), strict=True)], bool)
            query, found = query[new], found[new]
        order = np.lexsort((found, -n[found], query))
        query, found = query[order], found[order]
        each, first, near = np.unique(query, return_index=True, return_counts=True)
        out += [(words[q], k, int(n[f]), words[f]) for q, k, f in
                zip(each.tolist(), near.tolist(), found[first].tolist(), strict=True)]
    word, near, best_n, best = zip(*out, strict=True) if out else ([],) * 4
    return pa.table({"word": pa.array(word, pa.string()), "n_near": pa.array(near, pa.int64()),
                     "best_n": pa.array(best_n, pa.int64()), "best": pa.array(best, pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` (word, n) that has near ones: word, n_near, and the
    near word with the largest n (of several, the first in code-point order) as best_n, best.

    Two words are near if one inserted, deleted or replaced code point tells them apart.  Words
    need two code points at least.  Those that agree on half of their letters meet in one task.
    """
    spark = words.sparkSession
    ship_package(spark)
    length = F.char_length("word")
    shards = max(partitions(spark), 4 * words.count() // SHARD_ROWS)
    halves = []
    for side, half, key in (
            ("first", lambda n: F.floor(n / 2), lambda k: F.expr(f"left(word, {k})")),
            ("second", lambda n: F.ceil(n / 2), lambda k: F.expr(f"right(word, {k})"))):
        # A near word may be a letter shorter or longer, and its half with it.
        sizes = F.array_distinct(F.array(*[half(length + d).cast("int") for d in (-1, 0, 1)]))
        halves.append(words.select("word", "n", F.lit(side).alias("side"), half(length).cast("int")
                                   .alias("own"), F.explode(sizes).alias("half"))
                      .withColumn("key", key("half")))
    rows = halves[0].union(halves[1]).select(
        "side", F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"), "word", "n",
        F.when(F.col("half") == F.col("own"), F.col("half")).otherwise(0).alias("exact"))
    found = rows.groupBy("side", "shard").applyInArrow(
        _search, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", (-F.col("b.n")).alias("best_n"), F.col("b.best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms (word, form) to the last one; each pass doubles the steps taken."""
    roots = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut(roots.join(on, "root", "left"))
        if not further.filter("next is not null").head(1):
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_forms(docs: DataFrame, min_length: int = 7, min_count: int = 2,
                   ratio: int = 10) -> DataFrame:
    """The words of all texts with their spelling variants.

    Returns one row per word of ``word_counts``: word, form (its most frequent near word, if
    that occurs at least ``ratio`` times as often), root (the last form reached from form to
    form, or the word itself), n, n_near and form_n.  An empty table gives an empty result.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("words need two letters, and a form must be more frequent than its word")
    words = cut(word_counts(docs, min_length, min_count))
    near = words.join(near_words(words), "word", "left")
    common = F.col("best_n") >= ratio * F.col("n")
    near = cut(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(common, F.col("best")).alias("form"),
                           F.when(common, F.col("best_n")).alias("form_n")))
    roots = _roots(near.filter("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
