"""The running fold against a plain loop, on small rows made up here, and failure streaks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from tidepool.operators.fold import running_fold

FUNCTIONS = {
    "text": (lambda: {"text": F.col("word")}, lambda a, b: (a[0] + b[0],)),  # the order matters
    "matrix": (lambda: {"a": F.col("n") + 1, "b": F.lit(1).cast("long"), "c": F.col("n"), "d": F.lit(2).cast("long")},
               lambda x, y: tuple(sum(p * q for p, q in zip(r, c)) % 1_000_003 for r in (x[:2], x[2:])
                                  for c in (y[::2], y[1::2]))),
    "first and last": (lambda: {"first": F.col("word"), "last": F.col("word"), "n": F.lit(1)},
                       lambda a, b: (a[0], b[1], a[2] + b[2])),
}


@pytest.mark.parametrize("name", FUNCTIONS)
def test_any_associative_function(spark, name):
    state, combine = FUNCTIONS[name][0](), FUNCTIONS[name][1]
    rng = random.Random(7)
    rows = [(i, rng.choice([None, "hot", "hot", "hot", "b"]), rng.choice("xyz") + str(i % 7), i % 5)
            for i in range(700)]
    df = spark.createDataFrame(rows, "at long, k string, word string, n long").repartition(6)
    first = {r["at"]: tuple(r)[1:] for r in df.select("at", *[v.alias(f"s{i}") for i, v in enumerate(state.values())]).collect()}
    want = {}
    for key in {r[1] for r in rows}:
        own = [r[0] for r in rows if r[1] == key]
        want |= dict(zip(own, accumulate((first[at] for at in own), combine)))
    kept = [c for c in df.columns if c not in state]
    got = running_fold(df, state, combine, ["k"], ["at"], F.expr("at div 37")).collect()
    assert {r["at"]: tuple(r[c] for c in state) for r in got} == want
    assert sorted(tuple(r[c] for c in kept) for r in got if r["k"]) == sorted(
        tuple(v for c, v in zip(df.columns, r) if c in kept) for r in rows if r[1])


def test_no_rows_and_no_key(spark):
    df = spark.range(9)
    total = {"total": F.col("id")}
    add = lambda a, b: (a[0] + b[0],)
    assert running_fold(df.limit(0), total, add, [], ["id"], F.lit(0)).count() == 0
    got = running_fold(df, total, add, [], ["id"], F.expr("id div 2")).orderBy("id").collect()
    assert [r["total"] for r in got] == list(accumulate(range(9)))
