"""A small edge-case dataset with skewed keys, nulls, duplicates, boundary ids and malformed lines.

All names, titles and malformed text are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pagehop.sources.tables import SCHEMAS, table_path
from tests.graphs import make_path_links, make_cycle_links

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

IDS = [0, -7, 2**63 - 1, -(2**63) + 1, 2**40, *range(1, 56)]
WORDS = "Orvyth TANDRIK ysmira Quellorn brenvyk oxtavel saint q.v. qxvx thrymm Mozelka ÉLAN".split()
TITLES = [
    *["Orvyth Tandrik"] * 5,
    *[
        "Ysmira Quellorn",
        "the ysmira quellorn prize",
        "Brenvyk  Oxtavel",
        "orvyth orvyth",
    ],
    *[
        None,
        "",
        " ",
        "orvyth\xa0tandrik",
        "orvyth\ttandrik",
        '"Zelk" \\ 100% (a.b)',
        "塔 🌋 zelk",
    ],
    " ".join(WORDS * 3),
    " ".join(reversed(WORDS)),
]
TYPED_NAMES = [
    *["Orvyth Tandrik"] * 8,
    *[
        " ysmira \t QUELLORN ",
        "orvyth orvyth",
        "q.v. thrymm",
        "élan nobody",
        "no body",
        ".* .*",
    ],
    *[None, "", "orvyth", "one two three", "orvyth\xa0tandrik", "brenvyk oxtavel"],
]
TOPIC_QUERIES = [
    "ZELK",
    " zelk\t",
    "",
    None,
    "%",
    "(a.b)",
    "a",
    "🌋",
    "no such topic",
    "th ta",
]
EDGE_CASE_TITLE_LINES = [
    "",
    " \t ",
    "# note",
    "id\ttitle",
    "7",
    "8\t",
    "+9\tx\ty",
    '010\t"a\tb"',
    "١\tx",
]
EDGE_CASE_LINK_LINES = [
    "",
    " ",
    "# a b",
    " #x",
    " 1  2 x",
    "-7 +05",
    "00000000000000000000003\t4\t",
]
MALFORMED_LINK_LINES = [
    "1",
    "1,2",
    "x 2",
    "1 2.0",
    "1\xa02",
    "9223372036854775808 1",
    "1 ٢",
    "1",
    "+ 1",
]


def write(folder) -> None:
    """Write all input tables to ``folder``."""
    rng = random.Random(1)
    dumps = {
        name: (_titles(rng), _links(rng)) for name in ("2024-01", "2024-02", "a/b c%")
    }
    title_lines = [
        (name, line)
        for name, (titles, _) in dumps.items()
        for line in [*map(_format_title_line, titles), *EDGE_CASE_TITLE_LINES]
    ]
    link_lines = [
        (name, line)
        for name, (_, links) in dumps.items()
        for line in [*(f"{src}\t{dst}" for src, dst in links), *EDGE_CASE_LINK_LINES]
    ]
    title_lines += [("", "1\tno links")]
    link_lines += [("a/b c%", line) for line in MALFORMED_LINK_LINES] + [
        ("no titles", "1 2")
    ]
    links = _links(rng)
    name_queries = [
        *TYPED_NAMES,
        *(" ".join(rng.choices(WORDS, k=2)) for _ in range(40)),
    ]
    tables = {
        "page_titles": _titles(rng),
        "page_links": links,
        "title_lines": _add_row_numbers(title_lines),
        "link_lines": _add_row_numbers(link_lines),
        "explore_requests": _add_row_numbers(_generate_requests(rng)),
        "name_searches": _generate_events(rng, [(text,) for text in name_queries]),
        "link_changes": _generate_events(rng, _generate_link_edits(rng, links)),
        "title_changes": _generate_events(rng, _generate_title_edits(rng)),
        "name_words": [
            ("ann", "first"),
            ("ann", "first"),
            ("McLee", "last"),
            ("x", "FIRST"),
        ],
    }
    for table_name, rows in tables.items():
        write_table(table_path(str(folder), table_name), rows, SCHEMAS[table_name])


def write_table(path, rows, schema: str) -> None:
    """Write tuples to a single Parquet file."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def _titles(rng):
    texts = TITLES + [
        " ".join(rng.choices(WORDS, k=rng.randint(1, 4))) for _ in range(35)
    ]
    titles = list(zip(IDS, texts, strict=False))
    hot_key_titles = [
        (50, rng.choice([None, "zz", "ZZ", "zz ", "b"])) for _ in range(30)
    ]
    return [
        *titles,
        *titles[:3],
        *hot_key_titles,
        (None, "Orvyth Tandrik"),
        (900, "zelk"),
    ]


def _format_title_line(row):
    page_id, title = row
    return f"{page_id}\t{(title or '').replace(' ', '_')}"


def _links(rng):
    links = [(rng.choice(IDS), rng.choice(IDS)) for _ in range(50)]
    links += [(src, 0) for src in rng.choices(IDS, k=60)]
    links += [(0, dst) for dst in rng.choices(IDS, k=60)]
    links += [(1, 2)] * 20 + [(2, 1)] * 8 + [(3, 3)] * 2 + [(0, 11), (11, 0)] * 4
    links += (
        make_path_links([4, 100, 101, 102])
        + make_cycle_links([102, 103])
        + make_cycle_links([200, 201, 202])
    )
    # Link every source to a sink page so that ranking converges quickly even at tight tolerances.
    return links + [(src, 999) for src, _ in links] * 2


def _generate_requests(rng):
    return [
        *(("Rank", name, None, None) for name in TYPED_NAMES),
        *(("separation", name, rng.choice(TYPED_NAMES), None) for name in TYPED_NAMES),
        *(("related", topic, "unused", None) for topic in TOPIC_QUERIES),
        *(
            ("DEEP", topic, None, n)
            for topic in TOPIC_QUERIES
            for n in (None, 0, 2, 2**31 - 1)
        ),
        *((command, "zelk", None, 1) for command in (None, "", " rank", "other")),
    ]


def _generate_link_edits(rng, links):
    pairs = [
        *rng.sample(links, 25),
        *[(1, 2)] * 20,
        (None, 1),
        (1, None),
        (777, 778),
        (778, 777),
    ]
    pairs += [(dst, src) for src, dst in pairs]
    return [(*pair, rng.choice([0, 0, 1, 3, None, -1])) for pair in pairs]


def _generate_title_edits(rng):
    page_ids = [*rng.choices(IDS, k=25), *[0] * 15, None, 777, 778]
    return [(page_id, rng.choice(TITLES), rng.random() < 0.3) for page_id in page_ids]


def _add_row_numbers(rows):
    return [(row_number, *row) for row_number, row in enumerate(rows)]


def _generate_events(rng, rows):
    """Assign event ids and timestamps around midnight, with many ties and some duplicate events."""
    midnight = datetime(2024, 3, 1, tzinfo=UTC)
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(hours=13),
        timedelta(days=9),
    ]
    events = _add_row_numbers([(midnight + rng.choice(offsets), *row) for row in rows])
    events += rng.sample(events, 10)
    rng.shuffle(events)
    return events
