"""Spelling variants against brute force, on small vocabularies made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidepool.llm import spelling
from tidepool.llm.spelling import WordIndex, near_words, spelling_forms


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter tells two different words apart."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def made_up_words(seed, letters, count, lengths):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.choice(lengths))) for _ in range(count)})


@pytest.mark.parametrize("letters,lengths", [("ab", (2, 3, 4, 5, 6, 7)), ("abcé", (7, 8, 9)), ("aя", (5, 6, 30))])
def test_index_finds_every_pair_once(letters, lengths):
    words = made_up_words(1, letters, 300, lengths)
    index = WordIndex(words)
    for exact in (lambda w: len(w) // 2, lambda w: 1):
        half = np.array([exact(w) for w in words])
        query, found = index.one_edit_away(np.arange(len(words)), half)
        got = sorted(zip(query.tolist(), found.tolist()))
        assert got == [(i, j) for i, a in enumerate(words) for j, b in enumerate(words)
                       if one_edit(a, b) and a[:half[i]] == b[:half[i]]]


def want_near(counts):
    for word in counts:
        near = [w for w in counts if one_edit(w, word)]
        if near:
            best = min(near, key=lambda w: (-counts[w], w))
            yield word, len(near), counts[best], best


@pytest.mark.parametrize("letters,lengths", [("ab", (2, 3, 4, 5)), ("abcé", (7, 8, 9))])
def test_near_words_over_shards(spark, monkeypatch, letters, lengths):
    monkeypatch.setattr(spelling, "SHARD_ROWS", 50)
    words = made_up_words(2, letters, 400, lengths)
    counts = {w: random.Random(w).randint(1, 9) for w in words}
    got = near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted(map(tuple, got)) == sorted(want_near(counts))


def test_forms_lead_to_the_most_common_spelling(spark):
    texts = ["orchards " * 300, "orchard, ORCHARD; orchards! " * 12, "orchrd orchard_orchrd", "orchad orchad",
             "Élégance élégance Élégance", "short words only", None, "", "x" * 5000 + " " + "x" * 5000 + " " + "x" * 4999]
    docs = spark.createDataFrame([(i, t, "de", 0) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w)
                     for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 2}
    near = {w: rest for w, *rest in want_near(counts)}
    forms = {w: near[w][2] for w in counts if w in near and near[w][1] >= 10 * counts[w]}
    want = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        want[word] = (forms.get(word), root, n, near.get(word, [0])[0], counts.get(forms.get(word)))
    got = {r["word"]: tuple(r)[1:] for r in spelling_forms(docs, min_length=6).collect()}
    assert got == want and got["orchrd"][:2] == ("orchard", "orchards")


def test_nothing_to_find(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_forms(empty).count() == 0
    alone = spark.createDataFrame([(1, "solitary solitary"), (2, None)], "doc_id long, text string")
    assert [tuple(r) for r in spelling_forms(alone).collect()] == [("solitary", None, "solitary", 2, 0, None)]
    with pytest.raises(ValueError):
        spelling_forms(empty, ratio=1)
