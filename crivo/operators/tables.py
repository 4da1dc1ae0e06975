"""DataFrame helpers for unions, previews, repartitioning, reshaping and prior-year joins."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from crivo.errors import MissingInputError
from crivo.functions.dates import year_earlier
from crivo.operators.columns import column, rename_columns, require_columns

PRIOR_YEAR_SUFFIX = "_ANO_ANTERIOR"

ROWS_PER_TASK = 250_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    if not dfs:
        raise MissingInputError("there are no tables to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def preview(df: DataFrame, order_by: Sequence[str], rows: int = 5) -> DataFrame:
    """Return the first rows in sort order. Each task keeps its own top N, avoiding a shuffle."""
    require_columns(df, order_by)
    return df.orderBy(*map(column, order_by)).limit(rows)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all shuffle partitions, before a step that explodes rows.

    Spark sizes tasks by their input, so it would otherwise process a small table in a single task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, column(key))


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count of one per ``ROWS_PER_TASK`` rows, and at least one per core.

    ``df`` should be cheap to count. Spark partitions by a fixed number and by compressed size, so
    its per-task sorts would otherwise grow with the table.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(df.count() / ROWS_PER_TASK), num_cores)


def select_with_suffix(
    df: DataFrame, names: Sequence[str], suffix: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Select ``keys`` unchanged and the ``names`` columns renamed with ``suffix``."""
    require_columns(df, [*keys, *names])
    selected_df = df.select(*map(column, [*keys, *names]))
    return rename_columns(selected_df, {name: name + suffix for name in names})


def with_prior_year(
    days: DataFrame,
    date_col: str,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    suffix: str = PRIOR_YEAR_SUFFIX,
) -> DataFrame:
    """Append the date one calendar year earlier and that day's measures, named with ``suffix``.

    ``days`` must have one row per key and date, and the result has the same grain. Dates are
    matched by a self-join, so leap years and missing dates never misalign the rows.
    """
    prior_year_df = select_with_suffix(days, [date_col, *measures], suffix, keys)
    current_df = days.withColumn(date_col + suffix, year_earlier(column(date_col)))
    joined_df = current_df.join(prior_year_df, [*keys, date_col + suffix], "left")
    return joined_df.select(
        *map(column, current_df.columns + [name + suffix for name in measures])
    )


def collect_check_results(
    df: DataFrame,
    keep: Sequence[str],
    checks: Mapping[str, Column],
    label: str,
    value: str,
) -> DataFrame:
    """Evaluate the checks on each row and unpivot them to one row per non-null result.

    The output columns are ``keep``, ``label`` (the check name) and ``value`` (the check result).
    All checks run in a single pass over the data.
    """
    results_df = df.select(
        *keep, *(check.alias(name) for name, check in checks.items())
    )
    unpivoted_df = results_df.unpivot(
        list(keep), list(map(column, checks)), label, value
    )
    return unpivoted_df.where(column(value).isNotNull())
