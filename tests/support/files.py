"""Helpers for writing synthetic raw files and reading job output."""

from pathlib import Path

from crivo.sources.layouts import STATION_FIELDS

STATION_HEADER = "".join(f"Medição {index};" for index in range(19))
STATION_PREAMBLE = [
    "REGIÃO:;SUL",
    "",
    'ESTAÇÃO:;"PRAÇA',
    "2024-09-22;0:00;500",
    "",
    "",
    "X:;1",
    "",
]


def station_line(
    day: str, rain="", temperature="", humidity="", wind="", **overrides: str
) -> str:
    """Build a station data line from raw values, leaving the remaining fields empty."""
    values = {
        "data": day,
        "hora_utc": "7:00",
        "precipitacao_mm": rain,
        "temp_ar_c": temperature,
        "umidade_relativa": humidity,
        "vento_velocidade_ms": wind,
        **overrides,
    }
    return ";".join(values.get(name, "") for name in STATION_FIELDS)


def write_file(path: Path, content: str, encoding: str = "utf-8") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode(encoding))


def write_station_file(
    path: Path, *lines: str, header: str = STATION_HEADER, line_end: str = "\n"
) -> None:
    write_file(
        path, line_end.join([*STATION_PREAMBLE, header, *lines]) + line_end, "latin-1"
    )


def read_csv_parts(directory: Path) -> list[str]:
    """Return the text of each part file in filename order, preserving line endings."""
    return [part.read_bytes().decode() for part in sorted(directory.glob("*.csv"))]


def read_csv_lines(directory: Path) -> list[str]:
    """Return the first part file's header followed by the data lines of all part files."""
    parts = [part.splitlines() for part in read_csv_parts(directory)]
    return [parts[0][0], *(line for part in parts for line in part[1:])]
