"""Mergeable aggregations whose results do not depend on row order, partitioning or batching."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from crivo.functions import sums
from crivo.functions.numbers import nan_to_null
from crivo.operators.columns import column, map_columns


@dataclass(frozen=True)
class Aggregator:
    """A three-phase aggregation: compute partial aggregates, merge them, finalize the result."""

    start: Callable[[Column], Column]
    merge: Callable[[Column], Column]
    finish: Callable[[Column], Column] = lambda partial: partial


SUM = Aggregator(sums.tally, sums.merge_tallies, sums.tally_sum)
MEAN = Aggregator(sums.tally, sums.merge_tallies, sums.tally_mean)
MAX = Aggregator(F.max, F.max)
MIN = Aggregator(F.min, F.min)
COUNT = Aggregator(count, F.sum)


@dataclass(frozen=True)
class Measure:
    """An output column that aggregates a source column, or the rows if ``source`` is None."""

    name: str
    statistic: Aggregator
    source: str | None = None


def get_source_columns(measures: Sequence[Measure]) -> list[str]:
    """Return the distinct source columns of the given measures."""
    return list(dict.fromkeys(measure.source for measure in measures if measure.source))


def compute_partial_aggregates(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Compute per-key partial aggregates to store and merge later. NaN is treated as null."""

    def build_partial(measure: Measure) -> Column:
        values = column(measure.source) if measure.source else lit(1)
        return measure.statistic.start(values).alias(measure.name)

    cleaned_df = map_columns(df, nan_to_null, get_source_columns(measures))
    return cleaned_df.groupBy(*map(column, keys)).agg(*map(build_partial, measures))


def merge_partial_aggregates(
    partials_df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Merge the partial aggregates that share a key."""
    return partials_df.groupBy(*map(column, keys)).agg(
        *(
            measure.statistic.merge(column(measure.name)).alias(measure.name)
            for measure in measures
        )
    )


def finalize_aggregates(
    partials_df: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Finalize partial aggregates. With no values, the sum is 0 and mean, min and max are null."""
    return partials_df.withColumns(
        {
            measure.name: measure.statistic.finish(column(measure.name))
            for measure in measures
        }
    )


def aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate the measures per key, ignoring null values. Rows with a null key are dropped."""
    for key in keys:
        df = df.where(column(key).isNotNull())
    return finalize_aggregates(compute_partial_aggregates(df, keys, measures), measures)
