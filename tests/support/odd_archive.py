"""Generate a small archive of dirty data and edge cases.

All names, notes and corrupted values are synthetic. Rows concentrate on cases that are likely
to break jobs: month and year boundaries, a leap day, the daylight saving time gap, duplicate
keys, orphaned foreign keys, and a skewed key that holds a third of the rows.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from crivo.sources.archive import SCHEMAS
from crivo.sources.layouts import STATION_MEASURES
from tests.support.tables import arrow_table

HEADER = "".join(f"Campo nº {index};" for index in range(19))

MISSING = [None, None, "", "NA", "N/A", "null", "NaN", "#N/A N/A"]
EDGE_CASE_TEXT = [
    *MISSING,
    *[
        "   ",
        " na",
        "nä",
        "maßa",
        "1º ½ ﬁm",
        "Łódź",
        "中文",
        "🙂 🙂",
        "a\u00a0b",
        "c\u0327a",
    ],
    *[
        'say "hi"',
        '"',
        "a,b",
        "a;b",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "\n",
        "back\\",
        '\\"',
        "#1",
        "\t",
    ],
    *["\0,\0", "longa nota… " * 300],
]
EDGE_CASE_NUMBERS = [
    *MISSING,
    *[
        "-9999",
        "-9999,0",
        "-09999.",
        "-99990",
        ",5",
        "5,",
        "-,5",
        "+7",
        " 3,5 ",
        "9,996",
        "-0",
    ],
    *[
        "1.013,2",
        "1e3",
        "Infinity",
        "3d",
        "--",
        ",",
        "1 2",
        "٣",
        "2\n",
        "\t2",
        "1;2",
        '4"',
        "€",
    ],
    *['"\n;', "x\r\n\ny", "\r"],
]
EDGE_CASE_DATES = [
    *MISSING,
    "2024-02-30",
    "2024-1/5",
    "24-01-05",
    "2024-01-05 ",
    "0000-01-01",
    "Dia",
]
EDGE_CASE_TIMES = [
    *MISSING,
    "24:00",
    "0100 UTC",
    "7:5",
    "12:60",
    "07:00:00",
    " 7:00",
    "7:00\n",
]
EDGE_CASE_TIMESTAMPS = [
    *MISSING,
    *[
        "2024-03-10T02:30:00Z",
        "2024-02-29T23:59:59.9999999999-03:00",
        "2024-01-05T10:00:00",
    ],
    *[
        "2023-02-29T10:00:00Z",
        "2024-01-05 10:00:00",
        "2024-01-05T24:00:00Z",
        "2024-01-05",
    ],
    *[
        "2024-01-05T10:00:00+0300",
        "2024-01-05T10:00:00Z\n",
        "2024-01-05T10:00:60Z",
        "logo",
    ],
]
EDGE_CASE_SALON_DATES = [
    *MISSING,
    "13/01/2024",
    "02/30/2024",
    "1/5/24",
    "2024-01-05",
    "1/5/2024 ",
]

STATIONS = {
    "CITY": ("-23,5", "-46,6"),
    "TWIN": ("-23,5", "-46,6"),
    "NEAR": ("-23.58", "-46.6"),
    "NEXT": ("-23,66", "-46,6"),
    "EAST": ("0", "179,99"),
    "WEST": ("0", "-179,99"),
    "POLE": ("-90", "12"),
    "LOST": ("-9999", "181"),
}
PERIOD_STARTS = [
    datetime(2023, 2, 25),
    datetime(2023, 12, 19),
    datetime(2023, 12, 29),
    datetime(2024, 2, 15),
    datetime(2024, 2, 26),
    datetime(2024, 3, 8),
    datetime(2024, 6, 28),
]
PLACES = ["São João", "Sao Joao", "Vila Nova", "Vila Nove", "Sé", "Jardim das Flores"]
PLACES_WITH_TYPOS = [
    *PLACES,
    " vila  nova",
    "VILA NOV",
    "Vlia Nova",
    "S",
    "Jardim dsa Flore",
    "Outro",
]
SERVICES = ["COR", "cor", "CÔR ", "TES", "HID", "NA"]
BRANDS = ["Açaí", " acai", "Boa  Vista"]


class _ArchiveGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(
        self, value: Any, edge_cases: Sequence = (None,), edge_case_rate: float = 0.08
    ) -> Any:
        return self.pick(edge_cases) if self.random.random() < edge_case_rate else value

    def weather(self) -> tuple[list[dict], list[dict]]:
        files, readings = [], []
        for file_id in range(1, 71):
            station = self.pick([*STATIONS, "CITY", "CITY", "CITY"])
            start = self.pick(PERIOD_STARTS)
            if file_id % 17:
                files.append(self.file(file_id, station, start))
            if file_id % 19:
                readings += self.lines(file_id, station, start)
        return files, readings

    def file(self, file_id: int, station: str, start: datetime) -> dict:
        latitude, longitude = STATIONS[station]
        preamble = [
            self.pick(
                ["REGIÃO:;SUL", "", None, 'OPERADOR:;"SEM FIM', "2024-01-01;00:00;99"]
            ),
            self.pick(["ESTAÇÃO", " estacao "])
            + ":;"
            + self.mostly(" Praça:;1 ", ["", "Outra"]),
            "ESTAÇÃO:;ignored",
            "LATITUDE:;" + self.mostly(latitude, ["", "1e1"], 0.05),
            f"Longitude:;{longitude}",
            "ALTITUDE" + self.mostly(":;760,5", [": 3", ":;s/ dado", ":;1"], 0.3),
            "",
            "INSTALAÇÃO:;2001-01-01",
        ]
        suffix = self.mostly(".csv", [".CSV", ".csv.tmp", " [1]+%.Csv", "/é:.csv"], 0.3)
        return {
            "file_id": file_id,
            "file_name": f"{self.mostly('', ['_', '.'])}{station}_{file_id}{suffix}",
            "station": station,
            "received_at": start + timedelta(days=self.pick([9, 9, 200])),
            "preamble": preamble,
            "header_line": self.mostly(
                HEADER, [HEADER + "Extra;", HEADER.upper(), ""], 0.15
            ),
        }

    def lines(self, file_id: int, station: str, timestamp: datetime) -> list[dict]:
        base_temp = self.pick([5, 15, 20, 27, 33])
        missing_measures = self.random.sample(STATION_MEASURES, 3)
        readings, values = [], {}
        for line_no in range(10, 70):
            if not values or self.random.random() < 0.45:
                values = {
                    name: self.measure(name, base_temp) for name in STATION_MEASURES
                }
                values |= dict.fromkeys(missing_measures, self.pick([None, "-9999"]))
            day = self.pick(
                [
                    f"{timestamp:%Y-%m-%d}",
                    f"{timestamp.year}/{timestamp.month}/{timestamp.day}",
                ]
            )
            readings.append(
                {
                    "file_id": file_id,
                    "line_no": line_no,
                    "station": station,
                    "data": self.mostly(day, EDGE_CASE_DATES, 0.04),
                    "hora_utc": self.mostly(
                        f"{timestamp.hour}:{timestamp:%M}", EDGE_CASE_TIMES, 0.04
                    ),
                    "descartar": self.mostly(None, EDGE_CASE_TEXT, 0.03),
                    **values,
                }
            )
            timestamp += timedelta(
                minutes=self.pick([0, 30, 60, 60, 60, 60, 180, 360, 390, 750])
            )
        return readings

    def measure(self, name: str, base_temp: int) -> str | None:
        if name.startswith("temp"):
            value = base_temp + self.pick([0.1, 0.1, 0.25, 1.3, -0.7, 10.1, 10.2, -11])
        elif name == "precipitacao_mm":
            value = self.pick([0, 0, 0, 0.2, 0.1, 12.5, 25, -0.2])
        else:
            value = self.pick([0, 1.5, 22.5, 81.25, 100, 101, 337.5, 360, 361, -1])
        return self.mostly(
            f"{value:g}".replace(".", self.pick(",,.")), EDGE_CASE_NUMBERS
        )

    def appointments(self) -> list[tuple]:
        return [
            self.appointment(row_no) for row_no in self.random.sample(range(5000), 900)
        ]

    def appointment(self, row_no: int) -> tuple:
        booked_at = self.pick(PERIOD_STARTS) + timedelta(
            self.pick([0, 1, 2, 90, 91]), 3600
        )
        appointment_at = booked_at + timedelta(
            days=self.pick([0, 0, 1, 2, 7, 8, 30, 31, -1, -90, -91])
        )
        return (
            row_no,
            self.mostly(self.pick([1, *self.random.sample(range(2, 120), 2)])),
            self.mostly(self.random.randrange(700), [7, -3, 2**40], 0.2),
            self.mostly(
                self.pick("FFFFM"), [" female", "Masculino ", "m", *EDGE_CASE_TEXT], 0.2
            ),
            self.mostly(f"{booked_at:%Y-%m-%dT%H:%M:%S}Z", EDGE_CASE_TIMESTAMPS),
            self.mostly(f"{appointment_at:%Y-%m-%d}T00:00:00Z", EDGE_CASE_TIMESTAMPS),
            self.pick([None, -1, 0, 17, 18, 39, 40, 59, 60, 120, 121]),
            self.mostly(
                self.pick(PLACES), [*PLACES_WITH_TYPOS * 3, *EDGE_CASE_TEXT], 0.3
            ),
            *(self.mostly(self.pick([0, 1]), [None, 2]) for _ in range(4)),
            self.mostly(None, EDGE_CASE_TEXT, 0.3),
            self.mostly(
                self.pick(["Yes", "No", "No"]),
                ["yes", "Yes ", "Não", *EDGE_CASE_TEXT],
                0.1,
            ),
        )

    def booking(self) -> tuple[int, date, str | None, str | None]:
        day = self.pick(PERIOD_STARTS[2:5]).date() + timedelta(
            self.pick([0, 3, 89, 90])
        )
        code = self.mostly(
            self.pick(["AB1", "ab1 ", "ÁB2", "AVULSO", "avulso"]), EDGE_CASE_TEXT, 0.15
        )
        return (
            self.pick([1, 1, 2, 3, 9]),
            day,
            code,
            self.mostly(self.pick(SERVICES), EDGE_CASE_TEXT),
        )

    def salon_day(self, day: date) -> str | None:
        date_str = self.pick([f"{day:%m/%d/%Y}", f"{day.month}/{day.day}/{day.year}"])
        return self.mostly(date_str, EDGE_CASE_SALON_DATES)

    def staff(self) -> str | None:
        return self.mostly(
            self.pick(["Inês", "ines ", "Rui", "unknown"]), EDGE_CASE_TEXT, 0.2
        )

    def cancellations(self) -> list[tuple]:
        return [
            self.cancellation(row_no) for row_no in self.random.sample(range(999), 400)
        ]

    def cancellation(self, row_no: int) -> tuple:
        salon_id, day, code, service = self.booking()
        notice_days = self.pick([0, 0, 1, 4, 30, -2])
        cancel_date = self.salon_day(day - timedelta(notice_days))
        booking_date = self.salon_day(day)
        recorded_days = self.mostly(notice_days, [None, 3], 0.2)
        return (
            row_no,
            salon_id,
            cancel_date,
            code,
            service,
            self.staff(),
            booking_date,
            self.staff(),
            recorded_days,
        )

    def no_show(self) -> tuple:
        salon_id, day, code, service = self.booking()
        return salon_id, self.salon_day(day), code, service, self.staff()

    def product(self) -> tuple:
        on_hand = self.pick([-2, 0, 1, 3, 9])
        cost = self.pick([0.0, 1.015, 2.345, 81.125, 12.0])
        names = (self.mostly(self.pick(BRANDS), EDGE_CASE_TEXT, 0.3) for _ in range(4))
        return (
            self.pick([1, 1, 2]),
            self.pick([True, True, False, None]),
            self.pick(["P1", "007", "NA", "1ª"]),
            *names,
            self.pick([10.0, 1e7, 0.0001, None]),
            *map(
                self.mostly, (on_hand, self.pick([0, 2, 4]), self.pick([0, 3, 8]), cost)
            ),
            self.mostly(round(on_hand * cost + self.pick([0, 0, 0.001]), 3)),
            self.mostly(self.pick([0.0, 19.999])),
            self.pick([True, False, None]),
        )

    def tables(self) -> dict[str, list]:
        files, readings = self.weather()
        no_shows = [self.no_show() for _ in range(200)]
        products = [self.product() for _ in range(150)]
        stations = [None, "CITY", "CITY", "NEAR", "NOWHERE", "TWIN", "CITY", "CITY"]
        prices = [40, 40, None, 0, 25, 10]
        return {
            "weather_files": files,
            "weather_readings": self.random.sample(readings, len(readings)),
            "appointments": self.appointments(),
            "neighbourhoods": list(zip(range(8), [*PLACES, "N/A", "中"], stations)),
            "salons": [
                (1, "Um", "CITY"),
                (2, "Dois", "CITY"),
                (3, None, None),
                (4, "X", "NEAR"),
            ],
            "salon_cancellations": self.cancellations(),
            "salon_no_shows": no_shows + no_shows[:20],
            "salon_services": [
                (
                    code,
                    self.mostly(True),
                    self.pick(EDGE_CASE_TEXT),
                    self.staff(),
                    price,
                    self.mostly(3),
                )
                for code, price in zip(SERVICES, prices)
            ],
            "salon_products": products + products[:20],
        }


def write_archive(directory: Path, tables: dict[str, list]) -> str:
    """Write the rows as a Parquet archive. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = arrow_table(schema, tables.get(name, []))
        pq.write_table(table, directory / f"{name}.parquet", row_group_size=1000)
    return str(directory)


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for all eleven archive tables, keyed by table name."""
    files, readings = _ArchiveGenerator(seed + 1).weather()
    return _ArchiveGenerator(seed).tables() | {
        "observer_files": files[:9],
        "observer_readings": readings[:600],
    }
