"""Builders for small test tables. All data is synthetic, and malformed lines are intentional."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from beatbook.schema import COLUMNS
from beatbook.sources.tables import SCHEMAS, table_path

HOUR_MILLIS = 3_600_000
DAY_MILLIS = 24 * HOUR_MILLIS
HEADER = ",".join(COLUMNS)

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "Unknown",
        "null",
        "NULL",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "\\",
        "\\\\",
        "end\\",
        '\\"',
        '"\\',
    ),
    *(
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "\n",
        "tab\t",
        "#hash",
        "~",
        "1:|",
        "é",
        "é",
        "市場",
        "🚲",
        "～",
    ),
]


def epoch_millis(*parts: int) -> int:
    return int(datetime(*parts, tzinfo=UTC).timestamp() * 1000)


def make_incident(id: int | None, **changes) -> dict:
    defaults = {
        "id": id,
        "case_number": f"C{id}",
        "date": epoch_millis(2020, 1, 5, 13, 30),
        "block": "001XX N FIRST ST",
        "iucr": "0110",
        "primary_type": "THEFT",
        "description": "PLAIN",
        "location_description": "STREET",
        "arrest": False,
        "domestic": False,
        "beat": "0111",
        "district": 1,
        "ward": 2,
        "community_area": 3,
        "fbi_code": "06",
        "x_coordinate": 1_150_000,
        "y_coordinate": 1_900_000,
        "year": 2020,
        "updated_on": epoch_millis(2020, 2, 1),
        "latitude": 41.85,
        "longitude": -87.65,
        "location": "(41.85, -87.65)",
    }
    return defaults | changes


def update(update_id: int, id: int | None, **changes) -> dict:
    return {
        "update_id": update_id,
        "published_at": datetime(2020, 1, 6),
        **make_incident(id),
    } | changes


def score(
    id: int, label: float, probability: float | None, model: str = "m", **changes
) -> dict:
    attributes = {"year": 2020, "district": 1, "primary_type": "THEFT"}
    return {
        "id": id,
        "model": model,
        "label": float(label),
        "probability": probability,
        **attributes,
    } | changes


def make_area_boundary(area: int, *vertices: tuple[float, float]) -> dict:
    ring = [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in (*vertices, vertices[0])
    ]
    return {"community_area": area, "area_name": f"Area {area}", "ring": ring}


def csv_line(id: object, **changes: str) -> str:
    """Build a valid CSV line, then override the given fields with raw, unescaped text."""
    fields = {name: str(value) for name, value in make_incident(id).items()}
    fields |= {
        "date": "01/05/2020 01:30:00 PM",
        "updated_on": "2020-02-01T00:00:00",
        "location": '"(41.85, -87.65)"',
    }
    return ",".join((fields | changes).values())


def make_extract_lines(**files: list[str]) -> list[dict]:
    """Build one row per line of the given files, including headers, in download order."""
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    return [
        {
            "line_id": 10 * position,
            "file_name": f"{name}.csv",
            "line_no": line_no,
            "line": line,
        }
        for position, (name, line_no, line) in enumerate(lines, start=1)
    ]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for table, rows in tables.items():
        write_rows(Path(table_path(data_dir, table)), table, rows)
    return str(data_dir)


def append_stream_file(data_dir: Path, table: str, name: str, rows: list[dict]) -> str:
    """Atomically add a Parquet file to a streaming source table and return the data directory."""
    temp_path = Path(table_path(data_dir, table), f".{name}")
    write_rows(temp_path, table, rows)
    temp_path.rename(temp_path.with_name(f"{name}.parquet"))
    return str(data_dir)


def _make_edge_case_values(rng: random.Random) -> dict:
    """Sample column values that cover skewed keys, boundary values, and DST gaps and overlaps."""
    timestamps = [
        epoch_millis(2020, 3, 8, 2, 30),
        epoch_millis(2020, 11, 1, 1, 30),
        epoch_millis(2020, 3, 29, 1, 30),
        epoch_millis(1969, 12, 31, 23) + 1,
    ]
    choices = {
        "case_number": [
            None,
            "",
            "c1",
            "C1",
            "C1 ",
            *(f"K{number}" for number in range(60)),
        ],
        "date": [
            None,
            epoch_millis(1000, 1, 1),
            *timestamps,
            *(epoch_millis(2020, 1, 1) + 12 * HOUR_MILLIS * step for step in range(90)),
        ],
        "block": [None, "", "HOT", "HOT", "HOT", "hot", "COLD"],
        "iucr": [None, "0110", "110", "Unknown", "031A"],
        "primary_type": [
            "THEFT",
            "THEFT",
            "theft",
            " THEFT",
            "",
            "🚲",
            "～",
            *(f"T{number}" for number in range(14)),
        ],
        "description": [None, *EDGE_CASE_TEXTS],
        "location_description": [None, "", "Unknown", "STREET", "street"],
        "arrest": [True, False, False],
        "domestic": [True, False],
        "beat": [None, "0111", "111", "0112"],
        "district": [None, -1, 1, 1, 1, 9, 10, 32767],
        "community_area": [None, 0, 1, 2, 3],
        "x_coordinate": [None, 0, 1_150_000, 1_150_500, 2_147_483_647],
        "y_coordinate": [None, 0, 1_900_000, 1_900_700],
        "year": [None, -5, 2000, 2001, 2002, *range(2015, 2024), 2027],
        "updated_on": [
            None,
            -1,
            epoch_millis(2020, 2, 1),
            epoch_millis(2020, 2, 1),
            epoch_millis(2021, 1, 1) + 123,
        ],
        "latitude": [
            None,
            41.6,
            41.75,
            41.75,
            41.7505,
            41.8,
            42.1,
            36.6,
            0.0,
            -0.0,
            95.0,
            41.1234567895,
        ],
        "longitude": [
            None,
            -87.9,
            -87.75,
            -87.75,
            -87.7505,
            -87.625,
            -87.5,
            -91.2,
            -0.0025,
        ],
        "location": [None, *EDGE_CASE_TEXTS],
    }
    return {column: rng.choice(values) for column, values in choices.items()}


def _make_edge_case_lines() -> list[dict]:
    timestamps = [
        *(
            "12/31/2019 12:00:00 AM",
            "12/31/2019 12:59:59 PM",
            "03/08/2020 02:30:00 AM",
            "2020-03-29T01:30:00.123",
        ),
        *(
            "02/30/2020 01:00:00 AM",
            "02/29/1900 01:00:00 AM",
            "01/05/2020 13:00:00 PM",
            "01/05/2020 00:10:00 AM",
        ),
        *(
            "1/5/2020 01:30:00 PM",
            "01/05/2020 01:30:00 pm",
            "2020-01-05 13:30:00",
            "2020-01-05T24:00:00",
        ),
        *(
            "2020-01-05T13:30:60",
            "2020-01-05T13:30:00.1",
            "2020-01-05T13:30:00Z",
            "0000-01-01T00:00:00",
            "1582-10-10T00:00:00",
        ),
    ]
    changes = [
        *({"date": text} for text in timestamps),
        *(
            {"district": text}
            for text in (
                "32767",
                "32768",
                "-32768",
                "-0",
                "007",
                "+1",
                " 1",
                "1.0",
                "١",
                "1 ",
                '"4"',
            )
        ),
        *(
            {"latitude": text}
            for text in (
                "41",
                "-0.0",
                "41.",
                ".5",
                "1e3",
                "NaN",
                "Infinity",
                "1d",
                "9" * 400,
                "0" * 400,
            )
        ),
        *(
            {"arrest": text}
            for text in ("TRUE", "fAlSe", "", '""', "t", "1", "true ", "falſe")
        ),
        *(
            {"description": text}
            for text in (
                '"a,b"',
                '"a""b"',
                '""""',
                "a\\",
                '"a\\"',
                " a ",
                'a"b',
                '"a"b',
                '"a',
                ' "a"',
            )
        ),
        *(
            {"description": text}
            for text in (
                "🚲" * 300,
                "🚲" * 301,
                '"' + '""' * 300 + '"',
                '"' + 'x""' * 20_000 + '"',
            )
        ),
        *({"primary_type": text} for text in ("", " ", "x" * 51)),
        *({"year": text} for text in ("", "1999", "2031", "99999")),
        {
            "date": "",
            "x_coordinate": "2147483648",
            "domestic": "",
            "case_number": "x" * 21,
        },
    ]
    ids = [
        "1",
        "01",
        '"1"',
        "-1",
        "9223372036854775807",
        "9223372036854775808",
        "",
        "n/a",
    ]
    return make_extract_lines(
        b=[
            HEADER,
            csv_line(2, arrest=""),
            *(csv_line(100 + n, **change) for n, change in enumerate(changes)),
        ],
        a=[
            HEADER.upper(),
            *map(csv_line, ids),
            csv_line(2, arrest="true"),
            csv_line(2),
            csv_line(100),
            "",
            ",",
            HEADER,
        ],
        short=[
            HEADER.rsplit(",", 1)[0],
            csv_line(3).rsplit(",", 2)[0],
            csv_line(4) + ",",
            csv_line(5)[:-1],
            "," * 21,
        ],
        bare=['"broken header'],
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    incidents = [
        make_incident(id, **_make_edge_case_values(rng))
        for id in (-(2**63), -3, 0, 2**63 - 1, *range(1, 400))
    ]
    incidents += [
        row | {"id": 1000 + index, "updated_on": None}
        for index, row in enumerate(incidents[:20])
    ]

    updates = []
    for update_id in range(300):
        row = update(
            update_id,
            rng.choice([None, 7, 7, 7, *range(390, 420)]),
            **_make_edge_case_values(rng),
        )
        delay = rng.choice(
            [0, HOUR_MILLIS, 7 * DAY_MILLIS, 7 * DAY_MILLIS + 1, 30 * DAY_MILLIS]
        )
        row["published_at"] = datetime(1970, 1, 1) + timedelta(
            milliseconds=max(row["date"] or 0, 0) + delay
        )
        row |= rng.choice(
            [{}] * 8
            + [
                {"arrest": None},
                {"primary_type": None},
                {"domestic": None},
                {"iucr": "NEW"},
            ]
        )
        updates += [row | ({"year": 2023} if row["year"] == 2027 else {})] * rng.choice(
            [1, 1, 1, 2, 5]
        )

    probabilities = [
        None,
        0.0,
        0.1,
        0.3,
        0.5,
        0.7,
        0.9,
        1.0,
        1e-300,
        *(rng.random() for _ in range(200)),
    ]
    scores = [
        score(
            rng.randrange(200),
            rng.random() < 0.3,
            rng.choice(probabilities[: rng.choice([9, None])]),
            year=rng.choice([None, 2020, 2021]),
            district=rng.choice([None, 1, 1, 1, 2]),
            primary_type=rng.choice([None, "", "null", "THEFT", "theft"]),
        )
        for _ in range(500)
    ]
    scores += [row | {"model": "M"} for row in scores]
    scores += [
        score(1, 1, 0.4, "only arrests"),
        score(1, 0, 0.6, "no arrests"),
        score(1, 1, None, "unscored"),
    ]

    boundaries = [
        make_area_boundary(
            2, (41.6, -87.9), (41.6, -87.75), (41.8, -87.75), (41.8, -87.9)
        ),
        make_area_boundary(
            1,
            (41.6, -87.75),
            (41.8, -87.75),
            (41.7, -87.625),
            (41.8, -87.5),
            (41.6, -87.5),
        ),
        make_area_boundary(
            3, (41.7, -87.8), (42.1, -87.8), (42.1, -87.6), (41.7, -87.6)
        ),
    ]
    return {
        "incidents": incidents,
        "incident_updates": updates,
        "extract_lines": _make_edge_case_lines(),
        "holdout_scores": scores,
        "area_boundaries": boundaries,
    }
