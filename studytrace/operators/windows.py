"""Ordered window functions that stay parallel on skewed data.

``Window.partitionBy("user_id")`` sends all rows of a hot key, such as a shared guest account, to
one task. This module splits such a group into contiguous pieces and windows them separately. Each
piece is prefixed with the state it needs from the others: an offset row with their aggregates, and
overlap rows copied from the end of the previous piece. The results match a regular window, and the
table is still shuffled only once, with the partition count based on its row count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from studytrace.operators.pieces import PIECE, Pieces, ordered_window
from studytrace.session import spread

_ROLE, _SCOPE = "_role", "_scope"
_OPENING, _COPIED, _OWN = range(3)


def _cumulative_frame(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


@dataclass(frozen=True, eq=False)
class Running:
    """A running sum, minimum or maximum up to and including the current row.

    ``within`` lists additional columns to partition the window by.
    """

    value: Column
    within: tuple[str, ...] = ()
    aggregate: Callable[[str], Column] = F.sum
    lookback = 0

    def over(self, name: str, window: WindowSpec) -> Column:
        """Build the window expression over column ``name``, which holds ``value``."""
        return self.aggregate(name).over(_cumulative_frame(window))

    def brought_forward(self, name: str, piece_window: WindowSpec) -> Column:
        """Compute a piece's offset from a window over its group's per-piece subtotals."""
        return self.aggregate(name).over(_cumulative_frame(piece_window, -1))


class Total(Running):
    """The sum over the whole group, or over the subgroup defined by ``within``."""

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(_cumulative_frame(window, Window.unboundedFollowing))

    def brought_forward(self, name: str, piece_window: WindowSpec) -> Column:
        return self.over(name, piece_window) - F.coalesce(name, F.lit(0))


@dataclass(frozen=True, eq=False)
class Previous:
    """The previous row's value (``lag``); null for the first row."""

    value: Column
    within = ()
    lookback = 1

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.lag(name).over(window)


@dataclass(frozen=True, eq=False)
class RollingSum:
    """An integer sum over the last ``size`` rows; null with fewer than ``size`` non-null values."""

    value: Column
    size: int
    within = ()

    @property
    def lookback(self) -> int:
        return self.size - 1

    def over(self, name: str, window: WindowSpec) -> Column:
        # Spark recomputes a sliding frame for every row; subtracting running sums avoids that.
        def rolling_total(aggregate: Column) -> Column:
            running = aggregate.over(_cumulative_frame(window))
            return running - F.coalesce(
                F.lag(running, self.size).over(window), F.lit(0)
            )

        return F.when(
            rolling_total(F.count(name)) == self.size, rolling_total(F.sum(name))
        )


WindowColumn = Running | Previous | RollingSum


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    base_df: DataFrame | None = None,
    **columns: WindowColumn,
) -> DataFrame:
    """Add window ``columns``, partitioned by ``keys`` and ordered by ``order``.

    ``order`` is ascending with nulls last and must be unique within a group. Without keys the
    table is a single group, and the result is globally sorted across partitions.

    Finding the split points takes two scans of a few columns. If ``df`` is expensive to compute,
    materialize it first, or pass the cheaper table it adds columns to as ``base_df``. Every row of
    ``base_df`` must be in ``df``; only the rows of hot keys are then computed twice.
    """
    lookback = max(spec.lookback for spec in columns.values())
    base_df = df if base_df is None else base_df
    n_rows = base_df.count()
    pieces = Pieces.of(base_df, keys, order, lookback, n_rows)
    running_specs = {
        name: spec for name, spec in columns.items() if isinstance(spec, Running)
    }
    rows = df.withColumns({name: spec.value for name, spec in running_specs.items()})
    if keys and not pieces:
        return _apply_windows(spread(rows, n_rows, *keys), keys, order, columns)
    if not pieces:
        single_partition = rows.repartition(1).withColumn(PIECE, F.spark_partition_id())
        return _apply_windows(single_partition, [PIECE], order, columns).drop(PIECE)

    data_rows = pieces.assign(rows).withColumn(_ROLE, F.lit(_OWN))
    rows = (
        _with_overlap_rows(data_rows, pieces, running_specs) if lookback else data_rows
    )
    run_columns = {
        name: pieces.run_columns(spec.within) for name, spec in running_specs.items()
    }
    for run_key in dict.fromkeys(run_columns.values()):
        specs = {
            name: spec
            for name, spec in running_specs.items()
            if run_columns[name] == run_key
        }
        offset_rows = _build_offset_rows(
            pieces.rows_of_cut_runs(data_rows, run_key), keys, specs
        )
        rows = rows.unionByName(offset_rows, allowMissingColumns=True)

    if keys:
        rows = spread(rows, n_rows, *keys, PIECE)
    else:
        rows = rows.repartitionById(len(pieces.cuts) + 1, F.col(PIECE))
    windowed = _apply_windows(rows, [*keys, PIECE], [_ROLE, *order], columns)
    return windowed.filter(F.col(_ROLE) == _OWN).drop(PIECE, _ROLE)


def _apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, WindowColumn],
) -> DataFrame:
    """Apply the windows. Inputs that need no offset are deferred until here to shuffle less data."""
    deferred = {
        name: spec.value
        for name, spec in columns.items()
        if not isinstance(spec, Running)
    }
    if _ROLE in order:
        deferred = {
            name: F.when(F.col(_ROLE) != _OPENING, expr)
            for name, expr in deferred.items()
        }
    subgroups = {spec.within for spec in columns.values()}
    windows = {within: ordered_window([*keys, *within], order) for within in subgroups}
    return df.withColumns(deferred).withColumns(
        {name: spec.over(name, windows[spec.within]) for name, spec in columns.items()}
    )


def _build_offset_rows(
    df: DataFrame, keys: Sequence[str], specs: Mapping[str, Running]
) -> DataFrame:
    """Build one row per piece and subgroup, holding the other pieces' contribution to its columns.

    All scopes (distinct ``within`` keys) share one scan and one aggregation: each row is exploded
    once per scope, with the columns that scope doesn't use set to null.
    """
    scopes = list(dict.fromkeys(spec.within for spec in specs.values()))
    subkeys = sorted({name for within in scopes for name in within} - {*keys})
    scope_ids = {
        name: [i for i, within in enumerate(scopes) if name in within]
        for name in subkeys
    }
    scope_ids |= {name: [scopes.index(spec.within)] for name, spec in specs.items()}
    masked = {
        name: F.when(F.col(_SCOPE).isin(ids), F.col(name))
        for name, ids in scope_ids.items()
    }
    group_keys = [*keys, _SCOPE, *subkeys]
    piece_window = ordered_window(group_keys, [PIECE])
    return (
        df.withColumn(_SCOPE, F.explode(F.lit(list(range(len(scopes))))))
        .withColumns(masked)
        .groupBy(*group_keys, PIECE)
        .agg(*(spec.aggregate(name).alias(name) for name, spec in specs.items()))
        .withColumns(
            {
                name: spec.brought_forward(name, piece_window)
                for name, spec in specs.items()
            }
        )
        .withColumn(_ROLE, F.lit(_OPENING))
        .drop(_SCOPE)
    )


def _with_overlap_rows(
    df: DataFrame, pieces: Pieces, specs: Mapping[str, Running]
) -> DataFrame:
    """Copy each piece's last rows into the next, nulling the values that offset rows cover."""
    roles = F.when(pieces.is_in_tail(), F.lit([_OWN, _COPIED])).otherwise(F.lit([_OWN]))
    is_copy = F.col(_ROLE) == _COPIED
    masked = {name: F.when(~is_copy, F.col(name)) for name in specs}
    return df.withColumn(_ROLE, F.explode(roles)).withColumns(
        {PIECE: F.col(PIECE) + is_copy.cast("int"), **masked}
    )
