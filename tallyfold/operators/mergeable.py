"""User-defined aggregate functions (UDAFs) with map-side partial aggregation."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, MapType, StructType

from tallyfold.functions.casts import coerce, coerce_array
from tallyfold.functions.columns import ColumnLike, alias_columns
from tallyfold.functions.registry import require_non_builtin_name
from tallyfold.session import shuffle_partitions
from tallyfold.sources.tables import inline_table

# A task merges its buffered states when they reach this limit, and flushes them if at least half
# the limit remains. This bounds its memory use regardless of the number of groups.
_MAX_HELD_STATES = 200_000
_NULLABLE_DTYPES = {
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
    pa.bool_(): pd.BooleanDtype(),
}


@dataclass(frozen=True)
class Aggregate:
    """A user-defined aggregate consisting of a typed state and four callbacks.

    `start()` returns the initial state, keyed by field name. The other callbacks are vectorized
    across groups: they take row-aligned pandas DataFrames and return one row per input row.

    - `update(states, inputs)`: update each state with its input row.
    - `merge(left, right)`: combine two partial states. It must be associative and commutative,
      with the initial state as its identity.
    - `finish(states)`: compute the final result for each state.
    """

    input_schema: StructType
    state_schema: StructType
    result_schema: StructType
    start: Callable[[], Mapping[str, object]]
    update: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]
    merge: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]
    finish: Callable[[pd.DataFrame], pd.DataFrame]


def aggregate(
    df: DataFrame,
    rules: Aggregate,
    inputs: Sequence[ColumnLike],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `inputs` using `rules`, returning the `group_by` columns and the result fields.

    Inputs are cast to their declared types, and malformed strings become null. A global aggregate
    returns exactly one row; for empty input, this is the finalized initial state.
    """
    states, keys = _aggregate_map_side(df.select(*group_by, *inputs), rules)
    schema = StructType([*states.schema[: len(keys)], *rules.result_schema])
    results = (
        states.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(partial(_finalize_states, rules, keys), schema)
    )
    return results.withColumnsRenamed(dict(zip(keys, group_by))).drop(*keys)


@dataclass(frozen=True)
class SqlAggregate:
    """An `Aggregate` registered in a Spark session by `register_aggregate`."""

    spark: SparkSession
    rules: Aggregate

    def create_partial_view(self, view: str, query: str) -> None:
        """Create the temporary view `view` by partially aggregating `query` within each task.

        The query must select any grouping columns followed by the aggregate's arguments. The view
        has the grouping columns and a `partial` column to pass to the aggregate. Without grouping
        columns it also includes the initial state, so that even an empty query yields a result row.
        """
        input_df = self.spark.sql(query)
        states, keys = _aggregate_map_side(input_df, self.rules)
        group_names = input_df.columns[: -len(self.rules.input_schema)]
        group_cols = (F.col(key).alias(name) for key, name in zip(keys, group_names))
        state = F.struct(*self.rules.state_schema.names).alias("partial")
        if group_names:
            # A Python aggregate's cost is per group, so Spark must not coalesce partitions by size.
            states = states.repartition(shuffle_partitions(self.spark), *keys)
        states.select(*group_cols, state).createOrReplaceTempView(view)


def register_aggregate(
    spark: SparkSession, name: str, rules: Aggregate, result: str | None = None
) -> SqlAggregate:
    """Register `rules` as the SQL aggregate `name`, which returns field `result` or a full struct.

    Call it on the `partial` column of a view from `create_partial_view`. It also accepts its
    declared arguments directly, including raw strings, but this suits only small groups: Spark has
    no partial aggregation for Python UDAFs, so each group is loaded in full, and empty input
    produces no rows.
    """
    require_non_builtin_name(spark, name)
    input_schema = to_arrow_schema(rules.input_schema)
    result_schema = to_arrow_schema(rules.result_schema)

    def aggregate_group(*columns: pa.Array) -> object:
        first_type = columns[0].type
        if (
            pa.types.is_struct(first_type)
            and first_type.names == rules.state_schema.names
        ):
            states = _to_pandas(pa.Table.from_struct_array(columns[0]))
        else:
            arrays = [
                _cast_array(*pair)
                for pair in zip(columns, input_schema.types, strict=True)
            ]
            states = _compute_row_states(
                rules, _to_pandas(pa.table(arrays, input_schema))
            )
        while len(states) > 1:
            idx = np.arange(len(states))
            merged = rules.merge(
                _take_rows(states, idx[:-1:2]), _take_rows(states, idx[1::2])
            )
            states = pd.concat([merged, states[-1:]]) if len(idx) % 2 else merged
        results = rules.finish(states)
        values = {
            f.name: pa.array(results[f.name], f.type)[0].as_py() for f in result_schema
        }
        return values[result] if result else values

    return_type = (
        rules.result_schema[result].dataType if result else rules.result_schema
    )
    spark.udf.register(name, F.arrow_udf(aggregate_group, return_type))
    return SqlAggregate(spark, rules)


def _aggregate_map_side(
    rows: DataFrame, rules: Aggregate
) -> tuple[DataFrame, list[str]]:
    """Return per-task states and key names for `rows` (grouping columns followed by inputs)."""
    num_keys = len(rows.columns) - len(rules.input_schema)
    if num_keys < 0:
        raise ValueError(f"the aggregate takes {', '.join(rules.input_schema.names)}")
    for field in rows.schema[:num_keys]:
        if isinstance(field.dataType, StructType | ArrayType | MapType):
            raise ValueError(
                f"cannot group by the nested column {field.name}; group by its parts"
            )

    keys = [f"_key_{i}" for i in range(num_keys or 1)]
    renamed_df = rows.toDF(*keys[:num_keys], *rules.input_schema.names)
    is_string = {name: dtype == "string" for name, dtype in renamed_df.dtypes}
    inputs = {
        name: coerce(name, dtype) if is_string[name] else F.col(name).cast(dtype)
        for name, dtype in (
            (field.name, field.dataType) for field in rules.input_schema
        )
    }
    typed_df = renamed_df.select(
        *(keys if num_keys else [F.lit(0).alias(*keys)]), *alias_columns(inputs)
    )
    schema = StructType([*typed_df.schema[: len(keys)], *rules.state_schema])
    states = typed_df.mapInArrow(partial(_compute_partial_states, rules, keys), schema)
    if num_keys:
        return states, keys
    initial_state = [rules.start()[name] for name in rules.state_schema.names]
    return (
        states.union(inline_table(rows.sparkSession, [(0, *initial_state)], schema)),
        keys,
    )


def _cast_array(values: pa.Array, kind: pa.DataType) -> pa.Array:
    is_string = values.type in (pa.string(), pa.large_string())
    return (
        coerce_array(values, kind)
        if is_string and kind != pa.string()
        else values.cast(kind)
    )


class _States(NamedTuple):
    """Rows split into grouping keys (kept in Arrow) and values (in pandas, for the callbacks)."""

    keys: pa.Table
    values: pd.DataFrame

    @classmethod
    def of(cls, batch: pa.RecordBatch, keys: list[str]) -> "_States":
        table = pa.Table.from_batches([batch])
        return cls(table.select(keys), _to_pandas(table.drop_columns(keys)))

    def take(self, rows: np.ndarray) -> "_States":
        return _States(self.keys.take(rows), _take_rows(self.values, rows))

    def batches(self, schema: StructType) -> list[pa.RecordBatch]:
        values = pa.Table.from_pandas(
            self.values, to_arrow_schema(schema), preserve_index=False
        )
        names = self.keys.column_names + values.column_names
        return pa.table(self.keys.columns + values.columns, names).to_batches()


def _compute_partial_states(
    rules: Aggregate, keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        rows = _States.of(batch, keys)
        buffer.append(_States(rows.keys, _compute_row_states(rules, rows.values)))
        if sum(len(states.keys) for states in buffer) >= _MAX_HELD_STATES:
            buffer = [_merge_states(rules, buffer)]
            if len(buffer[0].keys) >= _MAX_HELD_STATES // 2:
                yield from buffer.pop().batches(rules.state_schema)
    if buffer:
        yield from _merge_states(rules, buffer).batches(rules.state_schema)


def _finalize_states(
    rules: Aggregate, keys: list[str], sorted_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def finalize(states: _States) -> list[pa.RecordBatch]:
        return _States(states.keys, rules.finish(states.values)).batches(
            rules.result_schema
        )

    # The last group of a batch may continue in the next batch.
    pending_group = []
    for batch in sorted_batches:
        groups = _merge_states(rules, [*pending_group, _States.of(batch, keys)])
        indices = np.arange(len(groups.keys))
        pending_group = [groups.take(indices[-1:])]
        if len(indices) > 1:
            yield from finalize(groups.take(indices[:-1]))
    if pending_group:
        yield from finalize(pending_group[0])


def _compute_row_states(rules: Aggregate, inputs: pd.DataFrame) -> pd.DataFrame:
    """Compute one state per input row by applying `update` to the initial state."""
    initial_state = pd.DataFrame([rules.start()], columns=rules.state_schema.names)
    return rules.update(
        _take_rows(initial_state, np.zeros(len(inputs), dtype=np.intp)), inputs
    )


def _merge_states(rules: Aggregate, chunks: Sequence[_States]) -> _States:
    """Merge partial states into one state per key, with keys in order of first appearance.

    Adjacent states are merged pairwise across all groups at once, so `merge` is called about
    log2(largest group size) times rather than once per row or group.
    """
    keys = pa.concat_tables([chunk.keys for chunk in chunks])
    values = pd.concat([chunk.values for chunk in chunks], ignore_index=True)
    group_ids = _assign_group_ids(keys)
    _, first_idx = np.unique(group_ids, return_index=True)
    while True:
        order = np.argsort(group_ids, kind="stable")
        group_ids = group_ids[order]
        values = _take_rows(values, order)
        if len(group_ids) == len(first_idx):
            return _States(keys.take(first_idx), values)
        is_right = (
            np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
        ) % 2 == 1
        right_idx = np.flatnonzero(is_right)
        unpaired_idx = np.flatnonzero(~is_right & ~np.roll(is_right, -1))
        merged = rules.merge(
            _take_rows(values, right_idx - 1), _take_rows(values, right_idx)
        )
        values = (
            pd.concat([merged, _take_rows(values, unpaired_idx)])
            if len(unpaired_idx)
            else merged
        )
        group_ids = np.concatenate([group_ids[right_idx], group_ids[unpaired_idx]])


def _assign_group_ids(keys: pa.Table) -> np.ndarray:
    ids = np.zeros(len(keys), dtype=np.int64)
    for column in keys.columns:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        ids, _ = pd.factorize(
            ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
    return ids


def _take_rows(pdf: pd.DataFrame, rows: np.ndarray) -> pd.DataFrame:
    return pdf.take(rows).reset_index(drop=True)


def _to_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas column by column, which is much faster than `to_pandas` on small tables."""
    columns = {
        name: column.to_pandas(
            types_mapper=_NULLABLE_DTYPES.get,
            date_as_object=False,
            maps_as_pydicts="strict",
        )
        for name, column in zip(table.column_names, table.columns)
    }
    return pd.DataFrame(columns, copy=False)
