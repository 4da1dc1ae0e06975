"""Map raw categorical values to standard codes."""

from collections.abc import Mapping
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, trim, try_element_at, upper

UNKNOWN = "UNKNOWN"

TOTAL = "(all)"
"""Key of a report's total row. Cleaned names are uppercase, so they cannot collide with it."""

# Maps the booking system's Yes/No values to the trusted zone's binary flags.
YES_NO = {"Yes": 1, "No": 0}

# Maps the clinics' raw sex values to the trusted zone's codes.
SEX_CODES = {
    "M": "M",
    "MALE": "M",
    "MASCULINO": "M",
    "F": "F",
    "FEMALE": "F",
    "FEMININO": "F",
}


def lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up a key in a small mapping, returning null for unknown keys."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col, key)


def standardize_code(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a code, ignoring case and leading or trailing spaces."""
    upper_mapping = {raw_value.upper(): code for raw_value, code in mapping.items()}
    return lookup(upper(trim(text)), upper_mapping)


def yes_no_to_binary(
    text: Column, unmapped: Literal["keep", "null"] = "keep"
) -> Column:
    """Map ``Yes`` to 1 and ``No`` to 0, using exact matching.

    With ``unmapped="keep"``, other values pass through and the result is a string. With ``"null"``,
    they become null and the result is an integer.
    """
    flag = lookup(text, YES_NO)
    if unmapped == "null":
        return flag
    if unmapped == "keep":
        return coalesce(flag.cast("string"), text)
    raise ValueError(f"unmapped must be 'keep' or 'null', not {unmapped!r}")


def or_unknown(label: Column) -> Column:
    """Replace null with ``UNKNOWN``, for use in report grouping keys."""
    return coalesce(label, lit(UNKNOWN))


def flag_label(flag: Column) -> Column:
    """Map 1 to ``YES``, 0 to ``NO`` and anything else to ``UNKNOWN``."""
    return or_unknown(lookup(flag, {1: "YES", 0: "NO"}))
