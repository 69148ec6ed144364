"""Running totals and ranks within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.frames import aggregate, with_expressions, totals
from riskloom.runtime import checkpoint

WINDOW_ROWS_SETTING = "spark.riskloom.windowRows"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    /,
    **value_exprs: str,
) -> DataFrame:
    """Add each expression's running sum as `<name>` and its group total as `<name>_total`.

    The expression "1" produces a rank. `keys` must not be null, and `order` should have no ties.

    A plain window processes each group in a single task, so it is only used when no group has more than
    `spark.riskloom.windowRows` rows. Otherwise the data is range-partitioned evenly, and each partition's
    running sums are offset by the totals of the preceding partitions.
    """
    checkpointed_df = checkpoint(df)
    max_window_rows = int(df.sparkSession.conf.get(WINDOW_ROWS_SETTING, "1000000"))
    if (
        totals(
            aggregate(checkpointed_df, keys, n="count(*)"),
            {"largest": "coalesce(max(n), 0)"},
        )["largest"]
        <= max_window_rows
    ):
        return _with_window_totals(checkpointed_df, keys, order, value_exprs)

    # Range boundaries are sampled, so checkpoint to keep them identical for both uses below.
    partitioned_df = checkpoint(
        checkpointed_df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    partition_sums_df = aggregate(
        partitioned_df,
        partition_keys,
        **{f"_in_{name}": f"sum({expr})" for name, expr in value_exprs.items()},
    )
    offsets_df = _with_window_totals(
        partition_sums_df,
        keys,
        ["_slice"],
        {f"_upto_{name}": f"_in_{name}" for name in value_exprs},
    )
    local_totals_df = _with_window_totals(
        partitioned_df.join(offsets_df, partition_keys),
        partition_keys,
        order,
        value_exprs,
    )
    global_totals_df = with_expressions(
        local_totals_df,
        **{name: f"{name} + _upto_{name} - _in_{name}" for name in value_exprs},
        **{f"{name}_total": f"_upto_{name}_total" for name in value_exprs},
    )
    return global_totals_df.drop(
        *(name for name in offsets_df.columns if name not in keys)
    )


def _with_window_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence, value_exprs: dict[str, str]
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {name: F.sum(F.expr(expr)) for name, expr in value_exprs.items()}
    return df.withColumns(
        {name: total.over(running_window) for name, total in sums.items()}
        | {f"{name}_total": total.over(full_window) for name, total in sums.items()}
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with the 1-based row number in `place`.

    Spark applies the group limit within each task before the shuffle, so groups may be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def report_rank_expr(order: str) -> str:
    """Return an unpartitioned row number expression for reports with one row per feature or model."""
    return f"row_number() OVER (ORDER BY {order})"


def ordered_list_expr(column: str) -> str:
    """Return an aggregate expression collecting a `top_n_per_group` output column, ordered by `place`."""
    return f"sort_array(collect_list(struct(place, {column}))).{column}"
