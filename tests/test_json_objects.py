"""Tests for strict JSON parsing. The malformed documents are synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.functions.json_objects import parse_object_as_map, parse_object
from skyledger.schemas import DOUBLE, INT, LONG, STRING, build_schema
from tests.support.compare import assert_rows_equal
from tests.support.rows import INF, NAN, frame

SCHEMA = build_schema(outer=build_schema(real=DOUBLE, whole=INT), long=LONG)
NON_OBJECT_RESULT = (False, False, None, None, None)


def assert_parses(spark, cases):
    """Assert that each JSON string in ``cases`` parses to its expected tuple.

    The tuple holds whether the document is an object, whether ``outer`` is an object, and the three leaf values.
    """
    input_df = frame(
        spark, build_schema(text=STRING), [{"text": text} for text in cases]
    )
    parsed = input_df.withColumn("d", parse_object("text", SCHEMA))
    result = parsed.selectExpr(
        "text", "d IS NOT NULL", "d.outer IS NOT NULL", "d.outer.*", "d.long"
    )
    assert_rows_equal(result, [(text, *expected) for text, expected in cases.items()])


def test_returns_null_unless_input_is_single_valid_object(spark):
    valid_json = '{"outer": {"real": 1}}'
    texts = [
        None,
        "",
        " ",
        "null",
        "7",
        "text",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "}",
        valid_json + " x",
        valid_json * 2,
    ]
    texts += [
        f"{valid_json},{valid_json}",
        f'{valid_json},"long":1',
        valid_json.replace('"', "'"),
        '{"outer": {"real": 1,}}',
    ]
    texts += [
        '{"long": 1, "outer": {"real": abc}}',
        '{"long": 1, "outer": {"whole": 01}}',
    ]
    assert_parses(spark, dict.fromkeys(texts, NON_OBJECT_RESULT))


def test_injected_json_cannot_escape_parser_wrapper(spark):
    suffixes = [
        '],"next":[1',
        '],"closed":true} junk',
        '],"items":[{"long": 2}',
        "]}",
        ",{}]}",
        ',"',
        ',{"a":',
        ",[",
    ]
    texts = [
        prefix + suffix
        for prefix in ('{"long": 1}', '{"long": "1"}', '{"long": NaN}')
        for suffix in suffixes
    ]
    assert_parses(spark, dict.fromkeys(texts, NON_OBJECT_RESULT))
    parsed_maps = frame(
        spark, build_schema(text=STRING), [{"text": text} for text in texts]
    ).select(parse_object_as_map("text"))
    assert_rows_equal(parsed_maps, [(None,)] * len(texts))


def test_string_field_is_unaffected_by_invalid_sibling_fields(spark):
    name_cases = {
        '["a"]': None,
        '{"en":"a"}': None,
        '"[a]"': "[a]",
        '"~a"': "~a",
        '"a\\":"': 'a":',
    }
    name_cases |= {"7": "7", "true": "true"}
    siblings = ["1", "1.5", "NaN", '1, "n": "1"']
    cases = {
        f'{{"name": {name}, "n": {sibling}}}': expected
        for name, expected in name_cases.items()
        for sibling in siblings
    }
    input_df = frame(
        spark, build_schema(text=STRING), [{"text": text} for text in cases]
    )
    assert_rows_equal(
        input_df.select(
            "text", parse_object("text", build_schema(name=STRING, n=INT))["name"]
        ),
        cases.items(),
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_ints = [
        "81.0",
        "1e2",
        '"81"',
        "3000000000",
        "true",
        "[1]",
        '{"whole": 1}',
        "NaN",
    ]
    invalid_doubles = ['"1.5"', '"NaN"', '"-Infinity"', '""', "false", "[1.5]"]
    cases = {
        f'{{"outer": {{"whole": {x}, "real": 2}}, "long": 3}}': (
            True,
            True,
            2.0,
            None,
            3,
        )
        for x in invalid_ints
    }
    cases |= {
        f'{{"outer": {{"real": {x}, "whole": 2}}, "long": 3}}': (True, True, None, 2, 3)
        for x in invalid_doubles
    }
    cases |= {
        f'{{"outer": {x}, "long": 3}}': (True, False, None, None, 3)
        for x in ("5", "[]", '"{}"', "null")
    }
    assert_parses(spark, cases)


def test_unquoted_non_finite_numbers_parse_as_doubles(spark):
    numbers = {
        "NaN": NAN,
        "Infinity": INF,
        "-Infinity": -INF,
        "1e999": INF,
        "1" + "0" * 40: 1e40,
    }
    cases = {
        f'{{"outer": {{"real": {text}}}}}': (True, True, x, None, None)
        for text, x in numbers.items()
    }
    assert_parses(spark, cases)


def test_duplicate_key_uses_last_value_even_on_type_mismatch(spark):
    cases = {
        '{"long": 1, "long": 2}': (True, False, None, None, 2),
        '{"long": "1", "long": 2}': (True, False, None, None, 2),
        '{"long": 1, "long": "2"}': (True, False, None, None, None),
        '{"outer": {"real": 1}, "outer": {"whole": 2}}': (True, True, None, 2, None),
        '{"long": 1, "long": [{"a": {"b": 1, "b": 2}}], "outer": {}}': (
            True,
            True,
            None,
            None,
            None,
        ),
        '{"outer": {"real": 1}, "outer": 5}': (True, False, None, None, None),
        '{"Long": 1, "l\\u006fng": 2, "fault": "x", "closed": false}': (
            True,
            False,
            None,
            None,
            2,
        ),
    }
    assert_parses(spark, cases)


def json_object_strategy(keys, values):
    members = st.lists(st.tuples(st.sampled_from(keys), values), max_size=4)
    return members.map(
        lambda pairs: "{" + ", ".join(f'"{key}": {value}' for key, value in pairs) + "}"
    )


SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text(max_size=5)
    | st.just([1])
).map(json.dumps)
DOCUMENTS = json_object_strategy(
    ["outer", "long", "other"],
    SCALARS | json_object_strategy(["real", "whole", "Real"], SCALARS),
)
CORRUPTED_DOCUMENTS = st.tuples(DOCUMENTS, st.integers(0, 60)).map(
    lambda pair: pair[0][: pair[1]] + pair[0][pair[1] + 1 :]
)
FRAGMENTS = (
    st.sampled_from(
        ["]", "}", "[", "{", ",", '"', '"items":', '"closed":', "true", "1", " "]
    )
    | DOCUMENTS
)
DOCUMENTS_WITH_TRAILING_TEXT = st.tuples(
    DOCUMENTS, st.lists(FRAGMENTS, max_size=6).map("".join)
).map("".join)


def parse_with_python(text):
    try:
        document = json.loads(text)
    except ValueError:
        return NON_OBJECT_RESULT
    if not isinstance(document, dict):
        return NON_OBJECT_RESULT

    def int_or_none(value, bits):
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    has_outer = isinstance(document.get("outer"), dict)
    outer = document["outer"] if has_outer else {}
    real = float(outer["real"]) if type(outer.get("real")) in (int, float) else None
    return (
        True,
        has_outer,
        real,
        int_or_none(outer.get("whole"), 31),
        int_or_none(document.get("long"), 63),
    )


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        DOCUMENTS | CORRUPTED_DOCUMENTS | DOCUMENTS_WITH_TRAILING_TEXT,
        min_size=80,
        max_size=80,
    )
)
def test_matches_python_json_parser(spark, texts):
    assert_parses(spark, {text: parse_with_python(text) for text in texts})
