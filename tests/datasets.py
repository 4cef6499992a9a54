"""Small test datasets. All names and text are synthetic, and the malformed records are intentional."""

import random
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.dataset import SCHEMAS, table_path
from tallymill.sources.visits import FIELD_POSITIONS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
}

BIG_ID = 999_999_999_999_999_999


def write_rows(path: Path | str, table: str, rows: Sequence[tuple]) -> str:
    """Write the rows to one Parquet file using the schema of the named table."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_dataset(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table in the dataset. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def make_log_line(*values: str | None) -> str:
    """Build a raw log line from last, first and middle name; arrival, booking and appointment time; and host names."""
    fields = [""] * 24
    for position, value in zip(FIELD_POSITIONS.values(), values, strict=True):
        fields[position] = value or ""
    return ",".join(fields)


def _number_lines(lines: Sequence[str | None]) -> list[tuple]:
    return list(enumerate(lines, 1))


_TITLES = [
    "The_Red_Fox",
    "Red-Fox_(film)",
    "A_Tale_of_the_Red_Sea",
    "Sea, _Fox",
    "The_Red_Fox",
    "fox_of_fox_FOX",
    None,
    "",
    "_-_",
    "of_the",
    "\tRed\tSea\t_ \x01 _no break",
    "line\rone\nline two",
    "back\\slash^caret]bracket–dash",
    "Élan_élan_ЛИСА_狐_🦊",
    "_".join(["long", "title"] * 300),
]

_LINK_LINES = [
    "1: 2 3 3",
    "2: 3 9",
    "3: 2",
    "4: 2 8",
    "5: 5 8",
    "6:",
    "6:",
    "  007::  2   0003 ",
    "4 1",
    "10: 2 x",
    "11: -2",
    "12: 2\t3",
    "13: 1234567890123456789",
    "14: ٣",
    f"{BIG_ID}: 10 {BIG_ID - 1}",
    ": 2",
    "# a comment",
    "",
    "   ",
]

_PAGE_LINKS = [
    *[
        (1, 2),
        (1, 3),
        (1, 3),
        (2, 3),
        (2, None),
        (3, 1),
        (4, 2),
        (4, 8),
        (5, 5),
        (5, 5),
        (6, None),
        (6, None),
    ],
    *[
        (7, 6),
        (20, 21),
        (21, 22),
        (22, 20),
        (23, 20),
        (23, 7),
        (-4, 1),
        (BIG_ID, -4),
        (30, None),
    ],
]

_TIMES = [
    *[
        "3/5/2023 9:00",
        "03/05/2023 09:10",
        "3/5/2023 8:30:40 PM",
        "  3/6/2023   8:59",
        "3/6/2023 9:00",
    ],
    *[
        "3/12/2023 9:00",
        "3/19/2023 9:01",
        "2/30/2023 24:00",
        "13/0/2023 7:99",
        "1/1/1960 0:00",
        "7/4/2024 9:000",
    ],
    *["3/5/2023", "junk", " ", "", None],
]

_VISITORS = [
    *[
        ("DOE", "JO", "A"),
        ("DOE", "JO", ""),
        ("DOE", "JO", None),
        ("Doe", "Jo", "A"),
        (" DOE ", "JO", "A"),
    ],
    *[("ROE", "AL", ""), ("PÖE", "ED", "C"), ('"MOE', "BO", "B"), (None, None, None)],
]

_HOSTS = [("KIM", "LEE"), ("KIM", "LEE"), ("NG", "SAM"), (None, "")]

_POSTS = [
    (1, 10, 11, None, 5, "Fox"),
    (1, 10, 11, None, 5, "Fox"),
    (2, 11, None, 10, 1, None),
    (2, 11, None, 10, 2, None),
    (2, 12, None, 10, 7, None),
    (3, 13, None, 10, 9, None),
    (1, 20, 12, None, None, "Fox"),
    (1, 20, None, None, -1, "fox "),
    (1, 30, 99, None, 0, None),
    (1, 30, None, None, 4, None),
    (1, 40, 41, None, 0, "Sea"),
    (2, 41, None, 40, None, None),
    (2, 42, None, 40, 3, None),
    (1, 50, None, None, None, "Sea"),
    (1, 51, None, None, None, None),
    (1, BIG_ID, None, 10, 2, "Sea"),
    (2, 60, None, 777, 1, None),
    (4, 61, None, None, 1, None),
    (2, 62, None, 11, -3, None),
]

# The next snapshot: two questions are deleted, one is reopened, one solved, and one retagged and answered.
_REVISED_POSTS = [
    *(post for post in _POSTS if post[1] not in (10, 30, 40, 50, 51)),
    (1, 40, None, None, None, "Sea"),
    (1, 50, 41, None, 1, "Sea"),
    (1, 51, None, None, 1, "Fox"),
    (2, 52, None, 51, 1, None),
]

_MALFORMED_POST_LINES = [
    *[
        "type,id,accepted,parent,score,tag",
        "",
        "1",
        "1,,,,3,Fox",
        "2,,,10,1,",
        "1,70",
        "1,71,x,,+1,Fox,extra",
    ],
    *['1,72,,,1,"a,b"', " 1,73,,,1,Fox", "1,74,,,1234567890,Fox", "01,-075,,,-0, "],
]


def _generate_visits(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    visits = [
        (*rng.choice(_VISITORS), *rng.choices(_TIMES, k=3), *rng.choice(_HOSTS))
        for _ in range(n)
    ]
    group_visits = [
        (f"GUEST{i}", "X", "", "", _TIMES[0], time, "DESK", "TOURS")
        for i in range(21)
        for time in _TIMES[4:6]
    ]
    return visits + group_visits + visits[:9]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every table, keyed by table name."""
    post_lines = [
        ",".join("" if value is None else str(value) for value in post)
        for post in _REVISED_POSTS
    ]
    visit_lines = [make_log_line(*visit) for visit in _generate_visits(150, seed=2)]
    return {
        "page_titles": _number_lines(_TITLES),
        "stop_words": [("the",), ("of",), ("a",), ("the",), ("Red",), ("sea ",), ("",)],
        "delimiter_lines": [("^_,()",), ("\\]-–",)],
        "documents": [
            (i, text, [None, "en", "de"][i % 3]) for i, text in _number_lines(_TITLES)
        ],
        "link_lines": _number_lines(_LINK_LINES),
        "league_lines": [
            (line,)
            for line in ["1", "2", "002", "3", "5", "6", "8", "404", " 9", "x", ""]
        ],
        "page_links": _PAGE_LINKS,
        "visit_lines": _number_lines(
            [*visit_lines, "", "", "DOE,JO", visit_lines[0].rstrip(","), "," * 19]
        ),
        "visitor_log": [
            (i, *visit, date(2023, 3 + i % 3, 5))
            for i, visit in enumerate(_generate_visits(150, seed=1))
        ],
        "post_lines": _number_lines(post_lines + _MALFORMED_POST_LINES),
        "qa_posts": _POSTS,
    }
