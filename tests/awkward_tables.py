"""A small edge-case dataset. All rows, including the corrupt ones, are synthetic test data."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siptally.sources.tables import SCHEMAS
from tests.helpers import MORNING, TERMS, make_log_line, make_post

DRINK_TERMS = [
    *TERMS,
    ("en", "coffee", "espresso"),
    ("en", "healthy drink", "milk"),
    ("en", "alcohol", "o'hara"),
    ("en", 'water, "still"', "h2o"),
    ("en", "Broth", "${stock}\\"),
    ("es", "coffee", "cafe"),
    ("es", "tea", "infusión"),
    ("ru", "tea", "чай"),
    ("ru", "soft drink", "квас’"),
    ("de", "alcohol", "weißbier"),
    ("nl", "tea", "thee"),
]

_WORDS = [
    *(term for _, _, term in DRINK_TERMS),
    *"COFFEE Tea tea! #tea CAFÉ cafe\u0301 infusion expresso espreso espressos coffe3 ЧАЙ".split(),
    *[
        "",
        "",
        "tea\ncola",
        "tea\u00a0tea",
        "milk\tbeer",
        "☕",
        "hot",
        "cup",
        "of",
        "ice",
        "ice",
    ],
]
_LANGUAGES = ["en", "en", "en", "en", "es", "it", "ru", "de", "ja", "EN", "", None]
_OFFSETS = [None, None, 0, 3600, -18000, -12600, 19800, 46800, -1, 200000]
_BAD_TIMES = [
    None,
    "",
    "Wed Oct 01",
    "Wed Oct 01 ",
    "Wed Oct 01 08",
    "2014-10-01T08:15:00Z",
    "Wed Oct 01 --:--:-- +0000 2014",
    "Wed Oct 01 24:00:00 +0000 2014",
    "Wed Oct 01 23:59:60 +0000 2014",
    "Wed Oct 01 -3:15:00 +0000 2014",
    "Wed Feb 30 08:15:00 +0000 2014",
    "Wed Okt 01 08:15:00 +0000 2014",
    "Wed Oct  1 08:15:00 +0000 2014",
    "wed oct 01 08:15:00 +0000 2014",
    "Wed Oct 01 08:15:00 +0100 2014",
    "Wed Oct 01 08:15:00 +0000 2014\n",
    "Oct 01 08:15:00 +0000 2014",
    "Wed Oct 01 2147483647:00",
    "Wed Oct 01 99999999999:00",
    'Wed Oct 01 a,"b\tc:00',
]
_BAD_LINES = [
    "",
    " \t",
    "connection reset",
    "null",
    "42",
    "{}",
    f"[{make_log_line('tea')}]",
    f"  {make_log_line('tea')} ",
    make_log_line("tea") + " trailing",
    make_log_line("tea") + make_log_line("tea"),
    make_log_line("tea") + "," + make_log_line("tea"),
    make_log_line("tea")[:-1],
    make_log_line("tea").replace('"', "'"),
    make_log_line(["a", " tea "]),
    make_log_line(7),
    make_log_line("tea", lang=7),
    make_log_line("tea", offset="3600"),
    make_log_line("tea", offset=1.5),
    make_log_line("tea", offset=2**31),
    make_log_line("tea", user="gone"),
    make_log_line("tea", user=[{"utc_offset": 0}]),
    make_log_line("tea", id="1"),
    make_log_line("tea", id=2**63),
    make_log_line("tea", delete=False, limit=[], Text="beer"),
    make_log_line('say "tea" \\ tea', note='a": 1'),
    make_log_line("", lang=""),
    '{"delete": {"status": {"id": 1}}}',
    '{"limit": {}}',
    '{"reposted_status": ' + make_log_line("tea") + "}",
]


def _generate_text(rng):
    return (
        " ".join(rng.choices(_WORDS, k=rng.randrange(7)))
        if rng.random() > 0.03
        else None
    )


def _generate_timestamp(rng):
    """Pick a timestamp around a midnight DST gap, from a small set so that ties are common."""
    day_offset = timedelta(days=rng.choice([-40, -29, -28, -3, -1, 0, 0, 0, 1, 44, 45]))
    return (
        datetime(2014, 10, 19)
        + day_offset
        + timedelta(seconds=rng.choice([0, 1800, 3601, 86399]))
    )


def _generate_posts(rng):
    posts = []
    for post_id in range(-5, 600):
        timestamp = _generate_timestamp(rng)
        row = make_post(
            post_id,
            _generate_text(rng),
            rng.choice(_LANGUAGES),
            timestamp,
            rng.choice(_OFFSETS),
        )
        row["user"]["followers_count"] = rng.choice([None, 0, 7, 2**31 - 1])
        row.update(
            user_id=rng.choice(
                [None, 1, 1, 1, rng.randrange(-3, 40), rng.randrange(40)]
            ),
            reply_to_id=rng.choice([None, None, post_id - 1, rng.randrange(700)]),
            repost_of_id=rng.choice([None, None, 3]),
            repost_of_user_id=rng.choice([None, None, None, rng.randrange(200)]),
            hashtags=rng.choice(
                [None, [], ["Tea", "tea", None], ["", "Ä"], list("abcdefg")]
            ),
            client=rng.choice([None, "", "web"]),
            country=rng.choice([None, "BR"]),
            received_at=timestamp
            + timedelta(seconds=rng.choice([-5, 0, 7200, 7200.000001, 4e6])),
        )
        if rng.random() < 0.15:
            row["created_at"] = rng.choice(_BAD_TIMES)
        if rng.random() < 0.05:
            row["user"] = None
        posts += [row] * rng.choice([1, 1, 1, 2, 3])
    posts += [
        make_post(1000, "tea", reply_to_id=1000),
        make_post(1001, "tea", reply_to_id=1002),
        make_post(1002, "tea", reply_to_id=1001),
        make_post(1003, "tea", reply_to_id=1002),
        make_post(
            2**63 - 1, "tea " * 300, user_id=2**63 - 1, repost_of_user_id=-(2**63)
        ),
        *(
            make_post(2000 + n, "tea cuppa" if n < 8 else "cuppa brew", user_id=n)
            for n in range(14)
        ),
    ]
    rng.shuffle(posts)
    return posts


def _generate_status_lines(rng):
    lines = _BAD_LINES * 3 + [
        make_log_line("tea", created_at=bad_time) for bad_time in [*_BAD_TIMES, 7] * 3
    ]
    for _ in range(200):
        lines.append(
            make_log_line(
                _generate_text(rng),
                rng.choice(_LANGUAGES),
                _generate_timestamp(rng),
                rng.choice(_OFFSETS),
            )
        )
    days = [
        "2014-06-30",
        "2014-07-01",
        "2014-10-01",
        "2014-10-19",
        "2014-10-31",
        "2014-12-31",
    ]
    file_names = [f"statuses.log.{day}.gz" for day in days]
    file_names += [
        "statuses.log.2014-10-02 (50%).gz",
        "statuses.log.2014-10-03.tmp",
        "_spare.gz",
    ]
    line_ids = rng.sample(range(10**6), len(lines))
    return [
        (line_id, rng.choice(file_names), line)
        for line_id, line in zip(line_ids, lines)
    ]


def _generate_monthly_counts(rng):
    rows = [
        (
            rng.randrange(2),
            rng.choice(["2014-07", "2014-08", "2014-11"]),
            rng.choice(
                ["coffee", "tea", "tea", "Tea", " tea", 'a,"b"\nc', "col", "", None]
            ),
            rng.choice(["en", "en", "es", "in", "id", "#x", " ", "null", "", None]),
            rng.choice(
                [
                    "0",
                    "-0",
                    "3600",
                    "-12600",
                    "+3600",
                    " 0",
                    "1.0",
                    "2147483648",
                    "",
                    None,
                ]
            ),
            rng.choice(
                ["00", "08", "8", "23", "24", "-1", "2147483647", "--", "08 ", "", None]
            ),
            rng.choice(
                [
                    "1",
                    "2",
                    "007",
                    "9999999999",
                    "10000000000",
                    "0",
                    "-1",
                    "1\n",
                    "",
                    None,
                ]
            ),
        )
        for _ in range(1500)
    ]
    return rows + [
        (0, "2014-07", "col", "lang", "utc_offset", "hour", "count"),
        (0, "2014-09", None, None, None, None, None),
        (0, "2014-07", None, "sv", "0", "05", "9"),
        (0, "2014-07", "tea", "pl", "0", "03", "4"),
        (0, "2014-08", None, "pl", "0", "03", "4"),
        (0, "2014-11", "coffee", "pl", "0", "12", "4"),
        (0, "2014-11", "mead", "is", None, None, "4"),
    ]


def build_tables():
    """Return the generated rows, keyed by table name."""
    rng = random.Random(5)
    posts = _generate_posts(rng)
    delete_delays = [-86401, -86400, 0, 60, 86400, 86400.000001]
    lexicon_entries = [
        *DRINK_TERMS[:6],
        ("en", "tea", "cup"),
        ("ja", "tea", "tea"),
        ("xx", "new", "hot"),
    ]
    phrases = [
        "hot cup",
        " Hot  CUP ",
        "cup of ice",
        "ice ice",
        "ice ice ice",
        "tea " * 299,
    ]
    return {
        "posts": posts,
        "status_lines": _generate_status_lines(rng),
        "monthly_counts": _generate_monthly_counts(rng),
        "delete_notices": [
            (
                row["post_id"],
                None,
                row["received_at"] + timedelta(seconds=rng.choice(delete_delays)),
            )
            for row in rng.choices(posts[:150], k=200)
        ]
        + [(9999, 1, MORNING)] * 2,
        "sense_labels": [
            (
                rng.randrange(650),
                rng.choice("ab"),
                rng.choice([True, True, False, None]),
            )
            for _ in range(900)
        ],
        "drink_terms": DRINK_TERMS,
        "term_changes": [
            (
                change_id,
                _generate_timestamp(rng),
                rng.choice(["add", "remove", "rename"]),
                *rng.choice(lexicon_entries),
            )
            for change_id in range(60)
        ],
        "custom_terms": [
            (
                rng.choice(["a", "b", ""]),
                rng.choice(_LANGUAGES),
                rng.choice(["x", "x, y", " ", "", None]),
                rng.choice([*_WORDS, *phrases, *phrases, " HOT ", " ", None]),
            )
            for _ in range(400)
        ],
        "language_names": [
            ("en", "English"),
            ("in", "Indonesian"),
            ("id", "Indonesian"),
        ],
        "documents": [
            (1, "The cat and THE dog, the\nend", "en"),
            (2, "The cat and THE dog, the\nend", "en"),
            (3, "la  la", "fr"),
            (4, "the", "EN"),
            (5, None, "de"),
            (6, "der", None),
        ],
    }


def write(output_dir, tables):
    """Write ``tables`` as Parquet, writing omitted tables empty, and return the directory path."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = tables.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
