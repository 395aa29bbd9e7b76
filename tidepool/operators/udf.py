"""User-defined functions: row functions, functions with task set-up, mergeable aggregates
and whole-window functions, all on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidepool.session import ship_package


class MergeableAggregate:
    """A user's aggregate with an accumulator that can be merged.

    ``partial`` turns one batch of rows (a pandas frame) into accumulator columns per key;
    ``merge`` combines accumulator rows of one key; ``result`` turns merged accumulators into
    output columns.  Subclasses give ``acc_schema`` and ``result_schema`` as DDL lists.
    """

    acc_fields: Sequence[tuple[str, str]] = ()
    result_fields: Sequence[tuple[str, str]] = ()

    def partial(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def merge(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def result(self, accs: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError


def _ddl(fields: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"{n} {t}" for n, t in fields)


def mergeable_aggregate(df: DataFrame, keys: Sequence[str], agg: MergeableAggregate,
                        key_types: Sequence[str]) -> DataFrame:
    """Run ``agg`` in two stages, like a built-in aggregate.

    Stage one folds every Arrow batch of every partition into accumulators per key
    (``mapInPandas``), so no key's rows travel together.  Stage two hash-partitions only the
    accumulators by key and merges each partition's accumulators in one vectorised call: a
    key receives at most one accumulator per upstream batch, however many rows it holds.
    The result therefore does not depend on how rows are split among tasks.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    key_fields = list(zip(keys, key_types))
    acc_schema = _ddl([*key_fields, *agg.acc_fields])
    out_schema = _ddl([*key_fields, *agg.result_fields])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield agg.partial(batch, keys)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs = [b for b in batches if len(b)]
        if accs:
            merged = agg.merge(pd.concat(accs, ignore_index=True), keys)
            yield agg.result(merged)[[*keys, *[n for n, _ in agg.result_fields]]]

    partials = df.mapInPandas(fold, acc_schema)
    return partials.repartition(*keys).mapInPandas(finish, out_schema)


class MeanAggregate(MergeableAggregate):
    """Mean of one column, skipping nulls: accumulator (sum, n)."""

    def __init__(self, column: str, out: str = "avg_value", count_out: str = "n"):
        self.column = column
        self.out = out
        self.count_out = count_out
        self.acc_fields = (("acc_sum", "double"), ("acc_n", "bigint"))
        self.result_fields = ((out, "double"), (count_out, "bigint"))

    def partial(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        values = rows[self.column]
        frame = rows[keys].assign(acc_sum=values.where(values.notna(), 0.0),
                                  acc_n=values.notna().astype("int64"))
        return frame.groupby(keys, dropna=False, as_index=False).sum()

    def merge(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        return accs.groupby(keys, dropna=False, as_index=False)[["acc_sum", "acc_n"]].sum()

    def result(self, accs: pd.DataFrame) -> pd.DataFrame:
        n = accs["acc_n"].astype("int64")
        mean = (accs["acc_sum"] / n).where(n > 0)
        return accs.assign(**{self.out: mean, self.count_out: n})


def map_with_task_setup(df: DataFrame, schema: StructType | str,
                        setup: Callable[[object], object],
                        fn: Callable[[pd.DataFrame, object], pd.DataFrame],
                        teardown: Callable[[object], None] | None = None) -> DataFrame:
    """Apply ``fn`` to every Arrow batch with a per-task resource.

    ``setup(task_context)`` runs once per task before its first batch (opening a connection,
    loading a model), ``teardown`` once after its last, even on failure.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        resource = setup(TaskContext.get())
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            if teardown is not None:
                teardown(resource)
    return df.mapInPandas(run, schema)


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size_s: float,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """A user's function from all rows of one key and tumbling window (with the columns
    ``window_start`` and ``window_end``) to zero or more rows (``applyInPandas``).

    The function sees the whole window, so its size must be bounded by the window, as for any
    per-window function; prefer a built-in or mergeable aggregate when one fits.
    """
    from tidepool.operators.windows import with_tumbling_window
    ship_package(df.sparkSession)
    keyed = with_tumbling_window(df, ts, size_s)
    return keyed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)


def vectorized(fn: Callable[..., pd.Series], return_type: str):
    """A user's scalar function on Arrow batches (``pandas_udf``): series in, series out.

    Use it only where no column expression exists; it leaves whole-stage code generation.
    """
    from pyspark.sql.functions import pandas_udf
    return pandas_udf(fn, return_type)
