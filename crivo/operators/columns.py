"""Operators for renaming, dropping and transforming columns.

Spark silently ignores unknown columns in ``drop`` and in renames. These operators fail fast
instead, while the plan is being built. Column names may contain spaces, hyphens and dots.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StringType

from crivo.errors import LayoutError

ColumnRule = Callable[[Column], Column]


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


@lru_cache(maxsize=4096)
def column(name: str) -> Column:
    """Return the column with this literal name. Cached, as chained rules reuse the same columns."""
    return col(quote_identifier(name))


def text_columns(table: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]


def columns_except(table: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the names of all non-key columns. The keys must exist."""
    require_columns(table, keys)
    return [name for name in table.columns if name not in keys]


def require_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Raise ``LayoutError`` if any of the named columns is missing."""
    available = table.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise LayoutError(f"unknown columns {missing}; the table has {available}")


def require_unique_names(names: Iterable[str]) -> None:
    """Raise ``LayoutError`` if any names collide when uppercased."""
    duplicates = [
        name for name, count in Counter(map(str.upper, names)).items() if count > 1
    ]
    if duplicates:
        raise LayoutError(f"several columns are named {duplicates} once upper-cased")


def rename_positional(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(table.columns):
        raise LayoutError(
            f"{len(names)} names were given for {len(table.columns)} columns"
        )
    require_unique_names(names)
    return table.toDF(*names)


def rename_columns(table: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns simultaneously, so that two names can be swapped."""
    require_columns(table, mapping)
    return rename_positional(table, [mapping.get(name, name) for name in table.columns])


def uppercase_headers(table: DataFrame) -> DataFrame:
    """Uppercase the column names, preserving spaces, hyphens and accents."""
    return rename_positional(table, [name.upper() for name in table.columns])


def underscore_headers(table: DataFrame) -> DataFrame:
    """Replace spaces and punctuation in column names with underscores to avoid SQL quoting."""
    return rename_positional(
        table, [re.sub(r"\W", "_", name) for name in table.columns]
    )


def drop_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, all of which must exist."""
    require_columns(table, columns)
    return table.drop(*columns)


def map_columns(table: DataFrame, rule: ColumnRule, names: Sequence[str]) -> DataFrame:
    """Apply a rule to the named columns, in place and in one projection."""
    require_columns(table, names)
    return table.withColumns({name: rule(column(name)) for name in names})


def map_text_columns(
    table: DataFrame, rule: ColumnRule, names: Sequence[str] | None = None
) -> DataFrame:
    """Apply a rule to the named columns or, by default, to every string column."""
    return map_columns(table, rule, text_columns(table) if names is None else names)


def with_required_column(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or overwrite a column, and drop the rows in which it is null.

    Predicate pushdown inlines an expression into any filter on its result, so an expensive parse
    would run twice per row. Spark does not inline across a generator, so exploding a
    single-element array acts as an optimisation barrier.
    """
    return table.withColumn(name, explode(array(value))).where(column(name).isNotNull())
