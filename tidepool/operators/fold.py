"""A running fold with a user's own function, spread over tasks.

The function combines the states of two neighbouring stretches of rows into that of both.  As it
is associative, a key needn't be folded from its first row to its last in one task: each bucket
of a key is folded on its own, a scan over the bucket results gives what came before each bucket,
and a second pass starts every bucket from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import ship_package

State = tuple
_GROUP, _BUCKET, _STATE, _BEFORE = "_group", "_bucket", "_state", "_before"


def _states(batch: pa.RecordBatch, column: str) -> list[State | None]:
    return [None if s is None else tuple(s.values()) for s in batch.column(column).to_pylist()]


def _with_states(batch: pa.RecordBatch, states: list[State | None]) -> pa.RecordBatch:
    """The batch with its states replaced."""
    at = batch.schema.get_field_index(_STATE)
    kind = batch.schema.field(at).type
    rows = [None if s is None else {kind.field(i).name: v for i, v in enumerate(s)} for s in states]
    return batch.set_column(at, pa.field(_STATE, kind), pa.array(rows, kind))


def _bucket_results(combine: Callable[[State, State], State]):
    """One row per key and bucket: the state over all of its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, state, last = None, None, None
        for batch in batches:
            ends, states = [], []
            places = list(zip(batch.column(_GROUP).to_pylist(), batch.column(_BUCKET).to_pylist()))
            for i, (here, own) in enumerate(zip(places, _states(batch, _STATE))):
                if here == place:
                    state = combine(state, own)
                    continue
                if place is not None and i:
                    ends.append(i - 1)
                    states.append(state)
                elif place is not None:
                    yield _with_states(last, [state])
                place, state = here, own
            if len(batch):
                yield _with_states(batch.take(pa.array(ends, pa.int64())), states)
                last = batch.slice(len(batch) - 1)
        if place is not None:
            yield _with_states(last, [state])
    return run


def _running(combine: Callable[[State, State], State], bucketed: bool):
    """Replace each row's state: over a ``bucketed`` key by the one up to and with the row, on
    top of what came before its bucket; else by the one before the row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, state = None, None
        for batch in batches:
            out, buckets = [], batch.column(_BUCKET).to_pylist()
            before = _states(batch, _BEFORE) if bucketed else [None] * len(batch)
            for group, bucket, own, carried in zip(batch.column(_GROUP).to_pylist(), buckets,
                                                   _states(batch, _STATE), before):
                here = (group, bucket if bucketed else None)
                if here != place:
                    place, state = here, carried
                if not bucketed:
                    out.append(state)
                state = own if state is None else combine(state, own)
                if bucketed:
                    out.append(state)
            yield _with_states(batch, out)
    return run


def running_fold(df: DataFrame, state: dict[str, Column], combine: Callable[[State, State], State],
                 partition_by: Sequence[str], order_by: Sequence[str], bucket: Column) -> DataFrame:
    """Add the columns of ``state``: the fold over the rows of the same key up to each row.

    ``state`` gives the state of a single row, and ``combine(left, right)`` that of two stretches
    that follow each other, as tuples in the order of ``state``.  It must be associative; it needs
    no inverse and no neutral element, and left and right may not be swapped.  ``order_by`` names
    ascending columns that break all ties, and ``bucket`` must not decrease along them.  A null is
    a key like others; an empty table gives an empty result.
    """
    ship_package(df.sparkSession)
    own = F.struct(*[value.alias(name) for name, value in state.items()])
    key = F.struct(*partition_by) if partition_by else F.struct(F.lit(0))
    rows = df.withColumns({_GROUP: key, _BUCKET: bucket, _STATE: own})
    small = rows.select(_GROUP, _BUCKET, _STATE, *[F.col(c).alias(f"_order{i}")
                                                   for i, c in enumerate(order_by)])
    order = [f"_order{i}" for i in range(len(order_by))]
    totals = (small.repartition(_GROUP, _BUCKET).sortWithinPartitions(_GROUP, _BUCKET, *order)
              .mapInArrow(_bucket_results(combine), _nullable(small)).drop(*order))
    before = (totals.repartition(_GROUP).sortWithinPartitions(_GROUP, _BUCKET)
              .mapInArrow(_running(combine, bucketed=False), _nullable(totals))
              .withColumnRenamed(_STATE, _BEFORE))
    joined = rows.join(before, [_GROUP, _BUCKET])
    folded = (joined.repartition(_GROUP, _BUCKET).sortWithinPartitions(_GROUP, _BUCKET, *order_by)
              .mapInArrow(_running(combine, bucketed=True), _nullable(joined)))
    return folded.withColumns({name: F.col(_STATE)[name] for name in state}) \
                 .drop(_GROUP, _BUCKET, _STATE, _BEFORE)


def _nullable(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
