from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from isotherm.operators.json_object import with_json_object
from isotherm.schemas import INT, DOUBLE, STRING, build_schema
from tests.support import get_executed_plan

SCHEMA = build_schema(name=STRING, size=DOUBLE, code=INT, steps=ArrayType(DOUBLE))
NULL_FIELDS = (None, None, None, None)


def parse_json_strings(spark, texts, **options):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return with_json_object(df, "fields", F.col("text"), SCHEMA, **options)


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        ' {"name": "\\u00e9", "size": 2, "code": 7, "steps": [1, 2.5]}\r': (
            "é",
            2,
            7,
            [1, 2.5],
        ),
        '{"name": 5, "size": "2", "code": 7.0, "more": {"name": "x"}}': (
            None,
            None,
            7,
            None,
        ),
        '{"name": "5", "size": true, "code": 7.5, "steps": 3}': ("5", None, None, None),
        '{"name": ["x"], "size": NaN, "code": 3000000000}': NULL_FIELDS,
        '{"size": 1e999, "steps": [null, "1", 2]}': (None, None, None, [None, None, 2]),
        "{}": NULL_FIELDS,
    }
    assert [row.fields for row in parse_json_strings(spark, cases).collect()] == list(
        cases.values()
    )


def test_returns_null_unless_input_is_single_valid_object(spark):
    # These inputs are intentionally malformed.
    texts = [
        None,
        "",
        "null",
        "7",
        '"x"',
        "[{}]",
        '{"name": "x"',
        "{}}",
        "{} {}",
        "{'name': 'x'}",
    ]
    texts += [
        '{"more": {"name": "x"}',
        '{"name": "x"}, {"name": "y"}',
        '{"name": "x"}, "size": 1',
    ]
    assert [row.fields for row in parse_json_strings(spark, texts).collect()] == [
        None
    ] * len(texts)


def test_arrays_can_be_reduced_to_first_element(spark):
    texts = [
        '{"steps": [1.5, 2]}',
        '{"steps": []}',
        '{"steps": [null, 2]}',
        '{"steps": 1.5}',
    ]
    rows = parse_json_strings(spark, texts, first_elements=True).collect()
    assert [row.fields.steps for row in rows] == [1.5, None, None, None]


def test_filters_do_not_reparse_json(spark):
    df = (
        parse_json_strings(spark, ["{}"])
        .filter("fields.size > 1 OR fields.name = 'x'")
        .select("fields.*")
    )
    assert get_executed_plan(df).count("from_json") == 1


def test_spoofed_end_marker_is_rejected_and_duplicate_nested_key_nulls_one_field(spark):
    # These inputs are intentionally malformed.
    texts = [
        '{"size": 1},{"_end_of_text":0}]} junk',
        '{"name": {"a": 1, "a": 2}, "size": 1}',
    ]
    assert [row.fields for row in parse_json_strings(spark, texts).collect()] == [
        None,
        (None, 1, None, None),
    ]
