"""DuckDB equivalents of the column functions, used by the ``sql`` modules to build queries.

They are implemented independently of the Spark expressions so the two can be cross-checked.
"""

import unicodedata
from collections.abc import Callable

from crivo.functions.text import MISSING_MARKS

# DuckDB supports neither NFKD normalization nor multi-character uppercase mappings. Its functions
# are patched for Latin letters, general punctuation and Latin ligatures.
_PATCHED_CHARS = [
    chr(code) for code in (*range(0xA0, 0x180), *range(0x2000, 0x2030), 0xFB01, 0xFB02)
]


def _apply_char_patches(
    text: str, convert: Callable[[str], str], needs_patch: Callable[[str], bool]
) -> str:
    for character in filter(needs_patch, _PATCHED_CHARS):
        text = f"replace({text}, chr({ord(character)}), '{convert(character)}')"
    return text


def _to_ascii(character: str, form: str = "NFKD") -> str:
    return "".join(
        part for part in unicodedata.normalize(form, character) if part.isascii()
    )


def folded(text: str) -> str:
    """Fold text to ASCII."""
    patched = _apply_char_patches(
        text, _to_ascii, lambda c: _to_ascii(c) != _to_ascii(c, "NFD")
    )
    return rf"regexp_replace(strip_accents({patched}), '[^\x00-\x7F]', '', 'g')"


def upper(text: str) -> str:
    """Convert text to uppercase using full Unicode case mapping."""
    return (
        f"upper({_apply_char_patches(text, str.upper, lambda c: len(c.upper()) > 1)})"
    )


def present(text: str) -> str:
    """Replace missing-value markers with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKS)
    return f"(CASE WHEN {text} NOT IN ({markers}) THEN {text} END)"


def single_spaced(text: str) -> str:
    """Collapse repeated spaces and trim both ends."""
    return f"trim(regexp_replace({text}, ' +', ' ', 'g'), ' ')"


def clean_clinic_text(text: str) -> str:
    """Clean text the same way as the appointment job."""
    return f"nullif(upper({folded(present(text))}), '')"


def clean_salon_text(text: str) -> str:
    """Clean text the same way as the salon jobs."""
    return f"nullif({folded(upper(present(text)))}, '')"


def salon_key(text: str) -> str:
    """Clean text like ``clean_salon_text`` and also trim it."""
    return f"nullif(trim({folded(upper(present(text)))}, ' '), '')"


def name_key(text: str) -> str:
    """Clean text like ``clean_clinic_text`` and also collapse and trim spaces."""
    return f"nullif(upper({single_spaced(folded(present(text)))}), '')"


def standardize_sex(text: str) -> str:
    """Map a raw sex value to M or F, or null if unrecognized."""
    return f"""CASE WHEN upper(trim({text}, ' ')) IN ('M', 'MALE', 'MASCULINO') THEN 'M'
        WHEN upper(trim({text}, ' ')) IN ('F', 'FEMALE', 'FEMININO') THEN 'F' END"""


def parse_yes_no(text: str) -> str:
    """Map Yes to 1, No to 0 and anything else to null."""
    return f"CASE {text} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"


def number(text: str) -> str:
    """Parse a number with a decimal comma or point, returning null if invalid."""
    normalized = f"replace(trim({text}, ' '), ',', '.')"
    return rf"""(CASE WHEN regexp_full_match({normalized}, '[+-]?(\d+\.?\d*|\.\d+)')
        THEN {normalized}::DOUBLE END)"""


def measure(text: str, replacement: str) -> str:
    """Parse with ``number`` and replace the sentinel value with ``replacement``."""
    return (
        f"(CASE WHEN {number(text)} = -9999 THEN {replacement} ELSE {number(text)} END)"
    )


def _parsed(text: str, regex: str, value: str, fmt: str) -> str:
    parsed = f"try_strptime({value}, '{fmt}')"
    is_valid = f"regexp_full_match({text}, '{regex}') AND year({parsed}) > 0"
    return f"(CASE WHEN {is_valid} THEN {parsed} END)"


def parse_year_first_date(text: str) -> str:
    """Parse a year-first date, returning null if invalid."""
    regex = r"\d{4}(-\d\d?-|/\d\d?/)\d\d?"
    return _parsed(text, regex, f"replace({text}, '/', '-')", "%Y-%m-%d") + "::DATE"


def month_first(text: str) -> str:
    """Parse a month-first date, returning null if invalid."""
    return _parsed(text, r"\d\d?/\d\d?/\d{4}", text, "%m/%d/%Y") + "::DATE"


def parse_day_first_date(text: str) -> str:
    """Parse a day-first date, returning null if invalid."""
    return _parsed(text, r"\d\d?/\d\d?/\d{4}", text, "%d/%m/%Y") + "::DATE"


def iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp as wall-clock time, returning null if invalid."""
    regex = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
    return _parsed(text, regex, f"left({text}, 19)", "%Y-%m-%dT%H:%M:%S")


def parse_clock_time(text: str) -> str:
    """Parse a time in hours and minutes, returning null if invalid."""
    return _parsed(text, r"\d\d?:\d\d?", text, "%H:%M") + "::TIME"


def all_parseable_or_missing(parse: Callable[[str], str], *texts: str) -> str:
    """Check that every value is either missing or parseable."""
    return " AND ".join(
        f"({present(text)} IS NULL OR {parse(text)} IS NOT NULL)" for text in texts
    )


def trusted_date(text: str) -> str:
    """Reformat a month-first date as a day-first string."""
    return f"strftime({month_first(text)}, '%d/%m/%Y')"


def trusted_timestamp(text: str) -> str:
    """Reformat an ISO timestamp as a day-first string."""
    return f"strftime({iso_timestamp(text)}, '%d/%m/%Y %H:%M:%S')"


def exact_sum(value: str) -> str:
    """Aggregate: return the double nearest to the decimal sum, or 0 if there are no values."""
    return f"coalesce(sum(({value})::VARCHAR::DECIMAL(38, 17))::VARCHAR::DOUBLE, 0)"


def exact_mean(value: str) -> str:
    """Aggregate: return ``exact_sum`` divided by the non-null count."""
    return f"({exact_sum(value)} / nullif(count({value}), 0))"


def rounded(value: str) -> str:
    """Round to two decimal places, with ties to even."""
    return f"(round_even({value} * 100, 0) / 100 + 0.0)"


def season(day: str) -> str:
    """Return the Southern Hemisphere season of a date."""
    month_day = f"strftime({day}, '%m-%d')"
    return f"""CASE WHEN {month_day} BETWEEN '03-21' AND '06-20' THEN 'OUTONO'
        WHEN {month_day} BETWEEN '06-21' AND '09-21' THEN 'INVERNO'
        WHEN {month_day} BETWEEN '09-22' AND '12-20' THEN 'PRIMAVERA'
        WHEN {day} IS NOT NULL THEN 'VERAO' END"""


def temperature_band(celsius: str) -> str:
    """Return the temperature band."""
    return f"""CASE WHEN {celsius} >= 30 THEN 'MUITO_QUENTE' WHEN {celsius} >= 24 THEN 'QUENTE'
        WHEN {celsius} >= 17 THEN 'AGRADAVEL' WHEN {celsius} >= 10 THEN 'FRIO'
        WHEN {celsius} < 10 THEN 'MUITO_FRIO' END"""


def weekday(day: str) -> str:
    """Return the Portuguese weekday name of a date."""
    return f"""['SEGUNDA-FEIRA', 'TERÇA-FEIRA', 'QUARTA-FEIRA', 'QUINTA-FEIRA', 'SEXTA-FEIRA',
        'SÁBADO', 'DOMINGO'][isodow({day})]"""
