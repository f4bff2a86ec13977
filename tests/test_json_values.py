"""Tests for extracting typed values from JSON strings. The invalid inputs are synthetic."""

from matchlake.functions.json_values import (
    json_length,
    json_string,
    json_typed,
    with_json_tree,
)
from matchlake.tasks.json_paths import paths_of


def evaluate(spark, expression, json_strings):
    df = spark.createDataFrame(list(enumerate(json_strings)), "number int, text string")
    results = (
        with_json_tree(df, "text").orderBy("number").selectExpr(expression).collect()
    )
    return [row[0] for row in results]


def wrap_in_json_objects(*json_values):
    return [f'{{"a": {value}}}' for value in json_values]


def test_is_object_requires_single_complete_json_object(spark):
    json_strings = [
        "{}",
        ' {"a": 1, "a": 2} ',
        "{} {}",
        "{}]",
        "[{}]",
        '"{}"',
        "",
        None,
    ]
    assert evaluate(spark, "is_object", json_strings) == [True, True] + [False] * 6


def test_int_cast_requires_integer_syntax(spark):
    json_strings = wrap_in_json_objects(
        "7", '"-7"', "7.0", "7e0", '" 7"', "true", "2147483648", "[7]", "null"
    )
    assert evaluate(spark, json_typed("a", "int"), json_strings) == [7, -7] + [None] * 7


def test_string_cast_accepts_any_scalar_but_json_string_requires_string(spark):
    json_strings = wrap_in_json_objects(
        '"x"', '"[1]"', "7", "7.0", "0.5", "false", "[1]", "{}", "null"
    )
    expected = ["x", "[1]", "7", "7.0", "0.5", "false", None, None, None]
    assert evaluate(spark, json_typed("a", "string"), json_strings) == expected
    assert evaluate(spark, json_string("a"), json_strings) == ["x", "[1]"] + [None] * 7


def test_json_length_is_null_for_non_arrays(spark):
    json_strings = wrap_in_json_objects(
        "[]", "[1, null, [2, 3], {}]", '"[1]"', "{}", "null"
    )
    assert evaluate(spark, json_length("a"), json_strings) == [0, 4, None, None, None]


def test_paths_are_counted_at_any_depth():
    assert paths_of(
        '{"a": 1, "a": [[true, "1"], {"": null}], "b.c": 1e3, "b": {"c": 2}}'
    ) == {
        ("a", "array"): 1,
        ("a[]", "array"): 1,
        ("a[]", "object"): 1,
        ("a[][]", "boolean"): 1,
        ("a[][]", "string"): 1,
        ("a[].", "null"): 1,
        ("b", "object"): 1,
        ("b.c", "number"): 2,
    }
    assert not any(map(paths_of, ["", "[{}]", '{"a": NaN}', '{"a": 1} x']))


def test_path_counting_handles_deeply_nested_json():
    assert len(paths_of('{"":' * 12_000 + "1" + "}" * 12_000)) == 12_000
    assert not paths_of('{"":' * 12_000)
