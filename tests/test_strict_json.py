"""Tests for strict JSON parsing and typed accessors. The malformed inputs are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from runlens.functions import json_source
from runlens.functions import strict_json as J
from runlens.functions.times import (
    parse_iso,
    parse_log_time,
    parse_span_ms,
    utc_day,
    utc_hour,
)
from tests.helpers import at, make_df, records


def evaluate(spark, texts, expression) -> list:
    parsed_df = J.parse(
        make_df(spark, "place int, text string", enumerate(texts)), doc="text"
    )
    return [
        row["value"]
        for row in records(parsed_df.orderBy("place").select(expression.alias("value")))
    ]


def is_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_validation_matches_standard_library(spark):
    tokens = [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"a"',
        '"',
        "1",
        "-",
        "0",
        ".5",
        "e3",
        "null",
        "NaN",
        " ",
        "\n",
        "'",
        "\\",
    ]
    rng = random.Random(7)
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(5000)]
    texts += [
        '{"a":1} x',
        "1] x",
        "1,2",
        '{"a":1}{"a":2}',
        '{"a":1,"a":2}',
        '"\t"',
        "﻿1",
        "/**/1",
    ]
    texts += [
        '1,"a":2',
        '1],"b":[2',
        '1],"is_whole":true}',
        '{"\\x":1}',
        '{"\t":1}',
        '{"a"\f:1}',
        '["a":1]',
    ]
    assert evaluate(spark, texts, F.isnotnull("doc")) == [
        is_json(text) for text in texts
    ]
    assert evaluate(spark, [*texts, None], json_source.is_valid(F.col("text"))) == [
        *map(is_json, texts),
        False,
    ]


def test_validates_and_parses_json_beyond_jvm_parser_limits(spark):
    tokens = [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"a"',
        '"a":',
        "1",
        "-",
        "0",
        ".5",
        "null",
        " ",
        "\\",
    ]
    rng = random.Random(3)
    fragments = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(400)]
    texts = ['{"k":' * 1001 + fragment + "}" * 1001 for fragment in fragments]
    assert evaluate(spark, texts, F.isnotnull("doc")) == [
        is_json('{"k":' * 9 + fragment + "}" * 9) for fragment in fragments
    ]

    deeply_nested_json = f'{{"é": "a", "n": 7, "n": -8, "deep": {"[" * 5000}{"]" * 5000}, "😀": true, "z": [1.5, null]}}'
    fields = F.struct(
        J.string("doc", "$.é"),
        J.integer("doc", "$.n"),
        J.boolean("doc", "$.😀"),
        J.text("doc", "$.z"),
    )
    assert [
        list(row.values()) for row in evaluate(spark, [deeply_nested_json], fields)
    ] == [["a", -8, True, "[1.5,null]"]]


def test_splits_source_text_around_containers_at_given_depth(spark):
    text = r' {"a]": [ {"b": "}\"{"} ,7, [[ ]],{}], "c": {"d": [1]}} '
    expected_parts = [
        ' {"a]": [ ',
        r'{"b": "}\"{"}',
        " ,7, ",
        "[[ ]]",
        ",",
        "{}",
        '], "c": {"d": ',
        "[1]",
        "}} ",
    ]
    split_expr = json_source.split_at_depth(F.col("text"), 2)
    assert evaluate(spark, [text, "[[1]]", '"[[["', None], split_expr) == [
        expected_parts,
        ["[[1]]"],
        ['"[[["'],
        None,
    ]


def test_long_keys_are_parsed_as_regular_members(spark):
    ascii_key = "k" * 60_000
    emoji_key = "😀" * 25_001
    text = f'{{"{ascii_key}" : 1, "a": {{"{emoji_key}": [2]}}, "{emoji_key}": 3, {json.dumps(emoji_key)}: 4, "\\u006b{ascii_key[1:]}": 5}}'
    [actual] = evaluate(
        spark, [text], F.array(J.written("doc"), J.written(J.members("doc")))
    )
    assert [
        sorted(json.loads(serialized, object_pairs_hook=list)) for serialized in actual
    ] == 2 * [[("a", [(emoji_key, [2])]), (ascii_key, 5), (emoji_key, 4)]]


def test_value_beyond_parser_limits_does_not_affect_sibling_fields(spark):
    sibling_field = '"n": [1234567890123456.123, 9999999999999999999, 0.123456789012345678, -7, "\\ud83d\\ude00 +%"]'
    texts = [
        f'{{{sibling_field}, "x": {value}}}'
        for value in ("0", "[" * 1001 + "]" * 1001, "-0." + "1" * 1001 + "e-2")
    ]
    expected = (
        '[1234567890123456.123,9999999999999999999,0.123456789012345678,-7,"😀 +%"]'
    )
    assert evaluate(spark, texts, J.text("doc", "$.n")) == [expected] * 3


@pytest.mark.parametrize("depth", [127, 128, 997, 20_000])
def test_nested_json_round_trips_below_and_above_depth_limit(spark, depth):
    texts = ["[" * depth + "]" * depth, '{"k":' * depth + '"a b+%"' + "}" * depth]
    assert evaluate(spark, texts, J.written("doc") == F.col("text")) == [True, True]
    assert evaluate(spark, texts, J.type_of("doc")) == ["array", "object"]
    assert evaluate(spark, texts, J.string("doc", "$.k")) == [None, None]


def test_duplicate_keys_keep_last_value_at_every_depth(spark):
    rng = random.Random(11)

    def generate_json(depth: int) -> str:
        if depth == 0 or rng.random() < 0.3:
            return json.dumps(rng.choice([None, True, -7, 2.5, "", "é" * 70, [1, {}]]))
        keys = rng.choices(["a", "A", "", "😀", "\\u0061"], k=rng.randrange(7))
        return (
            "{" + ",".join(f'"{key}":{generate_json(depth - 1)}' for key in keys) + "}"
        )

    texts = [generate_json(3) for _ in range(300)]
    assert list(map(json.loads, evaluate(spark, texts, F.to_json("doc")))) == list(
        map(json.loads, texts)
    )


def test_accessors_do_not_coerce_types(spark):
    texts = [
        '"7"',
        "7",
        "7.0",
        "7e0",
        "9223372036854775808",
        "true",
        '"true"',
        "null",
        "[7]",
        "{}",
        None,
    ]
    assert evaluate(spark, texts, J.string("doc")) == [
        "7",
        *[None] * 5,
        "true",
        *[None] * 4,
    ]
    assert evaluate(spark, texts, J.integer("doc")) == [None, 7, *[None] * 9]
    assert evaluate(spark, texts, J.boolean("doc")) == [*[None] * 5, True, *[None] * 5]
    expected_types = [
        "string",
        *["number"] * 4,
        "boolean",
        "string",
        "null",
        "array",
        "object",
        None,
    ]
    assert evaluate(spark, texts, J.type_of("doc")) == expected_types


def test_only_missing_null_and_empty_string_are_blank(spark):
    texts = [
        "{}",
        '{"a":null}',
        '{"a":""}',
        '{"a":" "}',
        '{"a":0}',
        '{"a":false}',
        '{"a":[]}',
    ]
    assert (
        evaluate(spark, texts, J.is_blank(J.value("doc", "$.a")))
        == [True] * 3 + [False] * 4
    )


def test_repeated_field_access_scans_and_parses_once_in_jvm(spark, data_root):
    errors_df = spark.read.parquet(str(data_root / "sf0.001" / "call_errors.parquet"))
    fields_df = J.parse(errors_df, doc="payload").select(
        *(J.string("doc", f"$.{key}").alias(key) for key in "abc")
    )
    plan = (
        fields_df.filter("a = b AND c != ''")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert (
        sum("from_json" in line for line in plan.splitlines())
        == plan.count("Relation")
        == 1
    )
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2024-01-02T03:00:00Z", at(2, 3)),
        ("2024-01-02T03:00Z", at(2, 3)),
        ("2024-01-02T05:30:00.000+02:30", at(2, 3)),
        ("2024-01-01T22:00:00-0500", at(2, 3)),
        ("2024-01-02T03:00:00.0000009Z", at(2, 3)),
        ("2024-01-02T03:00:00", None),
        ("2024-01-02", None),
        ("2024-02-30T00:00:00Z", None),
        ("2024-01-02T03:00:00Z\n", None),
    ],
)
def test_iso_timestamps_require_utc_offset(spark, text, expected):
    assert evaluate(spark, [text], parse_iso(F.col("text"))) == [expected]


def test_log_timestamps_are_parsed_as_utc(spark):
    texts = ["2024-01-02 03:00:00", "2024-01-02 24:00:00", "2024-1-2 03:00:00"]
    assert evaluate(spark, texts, parse_log_time(F.col("text"))) == [
        at(2, 3),
        None,
        None,
    ]


def test_parses_time_spans_to_milliseconds(spark):
    texts = ["00:01:02", "2.00:00:00", "0:01:02", "12345.00:00:00", ""]
    assert evaluate(spark, texts, parse_span_ms(F.col("text"))) == [
        62_000,
        172_800_000,
        None,
        None,
        None,
    ]


def test_days_and_hours_round_down_before_1970(spark):
    timestamp = parse_iso(F.col("text"))
    assert (
        str(*evaluate(spark, ["1969-12-31T23:59:59.5Z"], utc_day(timestamp)))
        == "1969-12-31"
    )
    assert (
        str(*evaluate(spark, ["1969-12-31T23:59:59.5Z"], utc_hour(timestamp)))
        == "1969-12-31 23:00:00+00:00"
    )
