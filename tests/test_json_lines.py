"""Compare the strict line parser with Python's ``json`` on randomly corrupted synthetic lines."""

import json
import random
from collections import Counter

from siptally.operators.archive_quality import profile_fields
from siptally.operators.posts import project_posts
from siptally.sources.archive import POST_SCHEMA, read_posts
from siptally.sources.json_lines import parse_lines
from siptally.sources.tables import SCHEMAS, create_local_table
from tests.helpers import assert_rows, make_log_line, collect_rows, write_log

_VALUES = [
    None,
    True,
    0,
    -7,
    2**31,
    1.5,
    "",
    "1",
    "null",
    'a "b" \\',
    "{é}",
    [],
    [1, "x"],
    {},
]
_JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
}


def generate_malformed_lines():
    rng = random.Random(3)
    for _ in range(6000):
        record = {
            name: rng.choice(_VALUES)
            for name in rng.sample(["text", "lang", "x", "y"], 3)
        }
        record["user"] = rng.choice(
            [rng.choice(_VALUES), {"utc_offset": rng.choice(_VALUES)}]
        )
        line = json.dumps(dict(rng.sample(list(record.items()), len(record))))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *'{}[]",: 0\\'])
                + line[pos + rng.randrange(2) :]
            )
        yield line
    yield from [
        make_log_line("tea") + " junk",
        f"[{make_log_line('tea')}, {make_log_line('tea')}]",
    ]
    yield make_log_line("tea", offset="3600")
    # Injection attempts that close the JSON wrapper the parser adds around each line.
    yield '{"text":"tea","lang":"en"},{"_end_of_line":""}]} junk'
    yield '{"a":1}],"pair":[{"text":"tea","lang":"en"}'


def as_object(line):
    try:
        record = json.loads(line)
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def make_lines_df(spark, lines):
    return create_local_table(
        spark, [(n, "f", x) for n, x in enumerate(lines)], SCHEMAS["status_lines"]
    )


def test_parse_lines_matches_python_json_on_malformed_lines(spark):
    def get_typed_field(record, name, expected_type):
        value = (record or {}).get(name)
        return (
            value
            if type(value) is expected_type
            and (expected_type is not int or abs(value) < 2**31)
            else None
        )

    expected = []
    for line in generate_malformed_lines():
        record = as_object(line)
        offset = get_typed_field(
            get_typed_field(record, "user", dict), "utc_offset", int
        )
        expected.append(
            (line, record is not None, get_typed_field(record, "text", str), offset)
        )

    parsed_df = parse_lines(
        make_lines_df(spark, generate_malformed_lines()), POST_SCHEMA
    )
    assert_rows(
        parsed_df.select("line", "is_object", "text", "user.utc_offset"), expected
    )


def test_inferred_and_declared_schemas_read_same_posts(spark, tmp_path):
    extra_fields = {
        "Text": 1,
        "line": None,
        "a.b": [{}],
        "user": {"utc_offset": 0, "name": "x"},
    }
    write_log(
        tmp_path,
        "2014-10-01",
        [*generate_malformed_lines(), make_log_line("further", **extra_fields)],
    )
    inferred_df = read_posts(spark, str(tmp_path), None)
    declared_df = read_posts(spark, str(tmp_path))
    assert_rows(project_posts(inferred_df), collect_rows(project_posts(declared_df)))
    assert {"x", "y", "line", "a.b"} < set(inferred_df.columns)
    assert collect_rows(
        inferred_df.filter("text = 'further'").select("id", "user.name")
    ) == [(1, "x")]


def test_profile_fields_matches_python_json_on_malformed_lines(spark):
    counts = Counter()
    for record in filter(None, map(as_object, generate_malformed_lines())):
        if isinstance(record.get("user"), dict):
            record |= {f"user.{name}": value for name, value in record["user"].items()}
        for path, value in record.items():
            counts[
                path,
                "null" if value is None else _JSON_TYPE_NAMES.get(type(value), "array"),
            ] += 1

    expected = [(*field, line_count, "f", "f") for field, line_count in counts.items()]
    assert_rows(
        profile_fields(make_lines_df(spark, generate_malformed_lines())), expected
    )


def test_profile_fields_uses_last_value_of_duplicate_keys(spark):
    line = '{"a": 1, "A": [], "a": "1", "user": {"b": 1}, "user": {"c": 1, "c": null}, "q\\"": 1}'
    expected = [
        ("a", "string", 1),
        ("A", "array", 1),
        ("user", "object", 1),
        ("user.c", "null", 1),
        ('q"', "number", 1),
    ]
    assert_rows(
        profile_fields(make_lines_df(spark, [line])).drop("first_file", "last_file"),
        expected,
    )


def test_parse_lines_type_checks_nested_strings(spark):
    lines_df = make_lines_df(
        spark, ['{"user": {"lang": "en"}}', '{"user": {"lang": 7}}', '{"user": 7}']
    )
    users_df = parse_lines(lines_df, "user struct<lang: string>").select("user")
    assert collect_rows(users_df) == [(("en",),), ((None,),), (None,)]
