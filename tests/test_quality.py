from skyledger.config.rules import Rule
from skyledger.operators.quality import run_rules
from skyledger.runtime import create_local_df
from tests.support import values


def failing_rows(tables, *rules):
    numbered_rules = [
        Rule(-n, "t", *rule[:2], **rule[2]) for n, rule in enumerate(rules)
    ]
    return [
        count
        for _, count in reversed(
            values(run_rules(tables, numbered_rules), "rule_id", "failing_rows")
        )
    ]


def test_accepted_values_and_column_names_allow_special_characters(spark):
    special_values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "100%",
        "line\nbreak",
        "') OR true --",
        "\\u0041",
    ]
    df = create_local_df(
        spark, [(text,) for text in [*special_values, "other"]], "`odd.``name` string"
    )
    assert failing_rows(
        {"t": df}, ("odd.`name", "accepted_values", {"accepted": special_values})
    ) == [1]


def test_between_bounds_are_inclusive_and_optional(spark):
    df = create_local_df(
        spark,
        [(0.1, "0.1"), (0.3, "0.3"), (-5.0, "-5"), (None, "word")],
        "x double, text string",
    )
    bounds = [
        {"min_value": 0.1, "max_value": 0.3},
        {"max_value": 0.1},
        {"min_value": float("-inf")},
        {},
    ]
    for column in df.columns:
        assert failing_rows(
            {"t": df}, *((column, "between", bound) for bound in bounds)
        ) == [1, 1, 0, 0]


def test_relationship_check_supports_join_keys_of_different_types(spark):
    tables = {
        "t": create_local_df(spark, [(1,), (2,), (2,), (None,)], "code int"),
        "parent": create_local_df(
            spark, [("1", 2.0), ("x", None)], "text string, number double"
        ),
    }
    rules = (
        ("code", "relationships", {"parent_table": "parent", "parent_column": c})
        for c in ("text", "number")
    )
    assert failing_rows(tables, *rules) == [2, 1]
