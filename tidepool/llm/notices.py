"""License scan: short notices found with a bounded number of typing errors.

A notice with k allowed edits is split into k + 1 pieces; any match within k edits holds at
least one piece unchanged.  A plain substring search for the pieces therefore finds every
candidate place, and the ``regex`` library's bounded-error matching verifies the few places
that hold one.  Texts are compared as lower-case words joined by single spaces, so punctuation
and line breaks inside a notice do not matter.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import ship_package

LICENSE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# ASCII letters in lower case, digits kept, every other ASCII byte a space; bytes from 0x80 on
# belong to words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else
                    b + 32 if chr(b).isupper() else 32 for b in range(256))

MATCHES = "array<struct<label string, first_word long, last_word long, edits int>>"


@dataclass(frozen=True)
class Notice:
    """A notice's words, its label, the edits it may carry, and its exact seeds."""

    text: str
    label: str
    edits: int
    seeds: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern

    @classmethod
    def of(cls, text: str, label: str, chars_per_edit: int) -> Notice:
        edits = len(text) // chars_per_edit
        bounds = [len(text) * i // (edits + 1) for i in range(edits + 2)]
        seeds = tuple((a, text[a:b].encode())
                      for a, b in zip(bounds, bounds[1:], strict=False))
        # The license's own name and version stay exact: another name is another license.
        own = set(label.split("-"))
        parts = "".join(f"\0{w}\0" if w in own else w for w in re.split("( )", text)).split("\0")
        fuzzy = "".join(rf"(?<![^ ]){part}(?![^ ])" if part in own
                        else f"(?:{regex.escape(part)}){{e<={edits}}}" for part in parts if part)
        return cls(text, label, edits, seeds, regex.compile(rf"(?e)(?<![^ ])(?:{fuzzy})(?![^ ])"))


def _exact(notice: Notice, text: bytes) -> list[tuple[int, int, int]]:
    """Every place where the notice's words stand consecutively, overlaps included."""
    found, needle = [], f" {notice.text} ".encode()
    at = text.find(needle)
    while at >= 0:
        found.append((at + 1, at + len(needle) - 1, 0))
        at = text.find(needle, at + 1)
    return found


def _fuzzy(notice: Notice, text: bytes) -> list[tuple[int, int, int]]:
    """Places within the allowed edits: seeds first, then bounded-error matching around them."""
    spans: list[list[int]] = []
    reach = len(notice.text.encode()) + 4 * notice.edits + 2
    for offset, seed in notice.seeds:
        at = text.find(seed)
        while at >= 0:
            spans.append([max(0, at - offset - 4 * notice.edits - 2), at - offset + reach])
            at = text.find(seed, at + 1)
    merged: list[list[int]] = []
    for span in sorted(spans):
        if merged and span[0] <= merged[-1][1]:
            merged[-1][1] = max(span[1], merged[-1][1])
        else:
            merged.append(span)
    found = []
    for start, end in merged:
        # A span may start or end inside a word: widen it to whole words.
        start, end = text.rfind(b" ", 0, start + 1), text.find(b" ", end)
        start, end = max(start, 0), len(text) if end < 0 else end + 1
        part, at = text[start:end].decode(), 0
        for m in notice.pattern.finditer(part):
            if (edits := sum(m.fuzzy_counts)) <= notice.edits and m[0].strip():
                first = m.start() + len(m[0]) - len(m[0].lstrip(" "))
                start, at = start + len(part[at:first].encode()), first
                found.append((start, start + len(m[0].strip(" ").encode()), edits))
    return found


def _beside(inexact: list[tuple[int, int, int]], exact: list[tuple[int, int, int]]) -> list:
    """The inexact places that no exact one overlaps; both lists are in order."""
    starts = [start for start, _, _ in exact]
    return [f for f in inexact if not (i := bisect_left(starts, f[1])) or exact[i - 1][1] <= f[0]]


def scan_text(text: str | None, notices: list[Notice]) -> tuple[int, list[dict]]:
    """Word count of a text and its matches: label, first and last word (from 0), edits."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    flat = b" " + b" ".join(words) + b" "
    matches = []
    for notice in notices:
        if not any(seed in flat for _, seed in notice.seeds):
            continue
        exact = _exact(notice, flat)
        places = exact + _beside(_fuzzy(notice, flat), exact) if notice.edits else exact
        at = word = 0
        for start, end, edits in sorted(places):
            word, at = word + flat.count(b" ", at, start), start
            matches.append({"label": notice.label, "first_word": word - 1, "edits": edits,
                            "last_word": word - 1 + flat.count(b" ", start, end)})
    return len(words), matches


def find_notices(docs: DataFrame, notices: Mapping[str, str] = LICENSE_NOTICES,
                 chars_per_edit: int = 10) -> DataFrame:
    """Scan every whole text for the notices (words to label).

    A notice may carry one edit per ``chars_per_edit`` characters; shorter ones must match
    exactly, and so must the words that its label repeats.  Returns doc_id, n_words and ``matches``, one entry per place with its label, first
    and last word and edits.  A null text counts as empty and has no matches.
    """
    ship_package(docs.sparkSession)
    compiled = [Notice.of(text, label, chars_per_edit) for text, label in notices.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                   ("last_word", pa.int64()), ("edits", pa.int32())]))
        for batch in batches:
            found = [scan_text(t.as_py(), compiled) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([m for _, m in found], kind)], names=["doc_id", "n_words", "matches"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")) \
               .mapInArrow(scan, f"doc_id {id_type}, n_words long, matches {MATCHES}")


def license_labels(docs: DataFrame) -> DataFrame:
    """License labels of every document.

    Exact places give n_base, first_word, last_word (null without one) and base_labels;
    ``labels`` adds those found with typing errors.  ``score`` is 1 for an exact notice, less
    0.1 per edit of the best inexact one, and 0 without any.  An empty table gives an empty result.
    """
    found = find_notices(docs)
    exact = F.filter("matches", lambda m: m["edits"] == 0)
    names = [F.array_join(F.array_sort(F.array_distinct(m["label"])), ",")
             for m in (exact, F.col("matches"))]
    least = F.array_min(F.col("matches")["edits"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["first_word"]).alias("first_word"),
        F.array_max(exact["first_word"]).alias("last_word"),
        names[0].alias("base_labels"), names[1].alias("labels"),
        F.coalesce(F.greatest(1 - 0.1 * least, F.lit(0.0)), F.lit(0.0)).alias("score"))
