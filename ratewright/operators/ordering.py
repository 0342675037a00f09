"""Ordered window operations that avoid processing a large group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, row_number

from ratewright.functions import money
from ratewright.operators.frames import derive, summarize
from ratewright.operators.sizing import find_hot_keys, materialize_summary
from ratewright.sources.storage import stage

SLICE_COLUMN = "_slice"
BOUNDARY_SLICE = -1

# Takes a DataFrame and the columns to partition its windows by.
WindowTransform = Callable[[DataFrame, list[str]], DataFrame]


def over(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
    )


def _with_slice_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` into slices of roughly equal size and add the slice ID."""
    return derive(
        df.repartitionByRange(*order_by), **{SLICE_COLUMN: "spark_partition_id()"}
    )


def apply_window_by_group(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    untie: Callable[[DataFrame], DataFrame],
    step: WindowTransform,
) -> DataFrame:
    """Apply ``step``, a window transform over adjacent rows, to each group.

    ``untie`` first aggregates each group so that there are no ties on ``order_by``. If a group is
    too large for one task, ``step`` runs twice: within slices of each group, then across slices on
    only their first and last rows. It must therefore preserve values it has already computed.
    """
    if not find_hot_keys(df, key_cols):
        return step(untie(df.repartition(*key_cols)), list(key_cols))
    partition_by = [*key_cols, SLICE_COLUMN]
    first_pass = step(_with_slice_id(untie(df), [*key_cols, *order_by]), partition_by)
    slice_window = over(partition_by, order_by)
    is_boundary = f"lag({SLICE_COLUMN}) {slice_window} IS NULL OR lead({SLICE_COLUMN}) {slice_window} IS NULL"
    regrouped = derive(
        first_pass,
        **{SLICE_COLUMN: f"IF({is_boundary}, {BOUNDARY_SLICE}, {SLICE_COLUMN})"},
    )
    return step(regrouped, partition_by).drop(SLICE_COLUMN)


def make_neighbour_transform(
    output_col: str, order_by: Sequence[str], offset: int
) -> WindowTransform:
    """Return a transform that adds the previous (-1) or next (+1) row's ``order_by`` as a struct."""

    def add_neighbour(df: DataFrame, partition_by: list[str]) -> DataFrame:
        neighbour = f"lead(struct({', '.join(order_by)}), {offset}) {over(partition_by, order_by)}"
        existing = output_col if output_col in df.columns else "NULL"
        return derive(df, **{output_col: f"coalesce({existing}, {neighbour})"})

    return add_neighbour


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add a global ``position``, ``running_total`` and ``grand_total``, ordered by ``order_by``.

    Each slice is summed independently and offset by the totals of the preceding slices. The slices
    are staged because their range boundaries are sampled and both consumers must see the same ones.
    """
    sliced = stage(_with_slice_id(materialize_summary(df), order_by))
    slice_totals = summarize(
        sliced, [SLICE_COLUMN], size="count(*)", subtotal=money.sum_amount(amount_col)
    )
    # One row per shuffle partition, so the unpartitioned window and the broadcast stay small.
    preceding_window = f"OVER (ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = slice_totals.selectExpr(
        SLICE_COLUMN,
        f"coalesce(sum(size) {preceding_window}, 0) AS _rows_before",
        f"CAST(coalesce(sum(subtotal) {preceding_window}, 0) AS {money.TOTAL_TYPE}) AS _total_before",
        f"CAST(sum(subtotal) OVER () AS {money.TOTAL_TYPE}) AS grand_total",
    )
    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = sliced.withColumns(
        {
            "_rows": row_number().over(running_window),
            "_total": F.sum(amount_col).over(running_window),
        }
    )
    return summed.join(broadcast(offsets), SLICE_COLUMN).selectExpr(
        *df.columns,
        "_rows_before + _rows AS position",
        f"CAST(_total_before + CAST(_total AS {money.TOTAL_TYPE}) AS {money.TOTAL_TYPE}) AS running_total",
        "grand_total",
    )
