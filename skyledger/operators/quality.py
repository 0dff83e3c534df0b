"""Declarative data quality tests on tables. Null fails ``not_null`` and passes every other test."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FractionalType, NumericType

from skyledger.config.rules import Rule
from skyledger.functions.sql_text import identifier, string_literal
from skyledger.operators.joins import join_lookup, union_by_name
from skyledger.runtime import create_local_df, materialize

Tables = Mapping[str, DataFrame]

# Row-level tests evaluate each row independently; table-level tests depend on other rows.
ROW_TESTS = ("not_null", "between", "accepted_values")
TABLE_TESTS = ("unique", "relationships")


@dataclass(frozen=True)
class QualityStats:
    """Precomputed test statistics: row-level ``failures``, and value counts by table and column in ``values``."""

    failures: Sequence[DataFrame] = ()
    values: Mapping[tuple[str, str], DataFrame] = field(default_factory=dict)


EMPTY_STATS = QualityStats()


def compute_quality_stats(tables: Tables, rules: Sequence[Rule]) -> QualityStats:
    """Materialize the statistics ``rules`` need, so that later tests can cover these rows without rescanning them."""
    if failures := _row_failures_by_table(tables, rules):
        failures = [
            materialize(
                union_by_name(failures)
                .groupBy("rule_id", "_value")
                .agg(F.sum("_rows").alias("_rows"))
            )
        ]
    required = {
        (rule.table_name, rule.column_name)
        for rule in rules
        if rule.test_name in TABLE_TESTS
    }
    required |= {
        (rule.parent_table, rule.parent_column)
        for rule in rules
        if rule.test_name == "relationships"
    }
    available = {
        (table_name, column)
        for table_name, df in tables.items()
        for column in df.columns
    }
    return QualityStats(
        failures,
        {
            key: materialize(_value_counts(tables, *key, EMPTY_STATS))
            for key in required & available
        },
    )


def run_rules(
    tables: Tables, rules: Sequence[Rule], stats: QualityStats = EMPTY_STATS
) -> DataFrame:
    """Return one result per rule, with counts of failing rows and distinct failing values, and a status.

    The status is ``pass``, ``fail``, or ``error`` if the rule can't be run; errors don't block other rules.
    Rows summarized in ``stats``, which must come from the same rules, count as additional rows of ``tables``.
    """
    spark = next(iter(tables.values())).sparkSession
    runnable_rules = [rule for rule in rules if is_runnable(rule, tables)]

    zero_counts = [(rule.rule_id, None, 0) for rule in runnable_rules]
    failures = [
        create_local_df(spark, zero_counts, "rule_id long, _value string, _rows long")
    ]
    failures += [*_row_failures_by_table(tables, rules), *stats.failures]
    failures += [
        _table_failures(tables, rule, stats)
        for rule in runnable_rules
        if rule.test_name in TABLE_TESTS
    ]
    failure_counts = (
        union_by_name(failures)
        .groupBy("rule_id")
        .agg(
            F.sum("_rows").alias("failing_rows"),
            F.count_distinct("_value").alias("failing_values"),
        )
    )

    rules_df = create_local_df(
        spark,
        [
            (rule.rule_id, rule.table_name, rule.column_name, rule.test_name)
            for rule in rules
        ],
        "rule_id long, table_name string, column_name string, test_name string",
    )
    failing_rows = F.col("failing_rows")
    status = (
        F.when(failing_rows == 0, "pass")
        .when(failing_rows > 0, "fail")
        .otherwise("error")
    )
    return rules_df.join(failure_counts, "rule_id", "left").withColumn("status", status)


def with_failed_rules(
    tables: Tables, table_name: str, rules: Sequence[Rule]
) -> DataFrame:
    """Add ``rule_ids`` to the named table: the ids of the runnable rules each row fails, in ascending order."""
    df = flagged_df = tables[table_name]
    applicable_rules = [
        rule
        for rule in rules
        if rule.table_name == table_name and is_runnable(rule, tables)
    ]
    rule_id_exprs = []
    for i, rule in enumerate(sorted(applicable_rules, key=lambda rule: rule.rule_id)):
        if rule.test_name in ROW_TESTS:
            failure_expr = _row_failure_sql(df, rule)
        else:
            # Violations are usually few. Materializing them gives Spark their size, so it can broadcast them.
            failure_expr = f"_fails_{i}"
            violations = materialize(
                _offending_values(tables, rule).selectExpr(
                    "_value", f"true AS {failure_expr}"
                )
            )
            flagged_df = flagged_df.withColumn(
                "_value", F.col(identifier(rule.column_name))
            )
            flagged_df = join_lookup(flagged_df, violations, ["_value"], "left")
        rule_id_exprs.append(f"IF({failure_expr}, {rule.rule_id}L, NULL)")
    rule_ids = f"array_compact(CAST(array({', '.join(rule_id_exprs)}) AS ARRAY<LONG>)) AS rule_ids"
    return flagged_df.selectExpr(*map(identifier, df.columns), rule_ids)


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass all applicable row-level ``rules``, regardless of which table the rules name."""
    applicable_rules = [
        rule
        for rule in rules
        if rule.test_name in ROW_TESTS and rule.column_name in df.columns
    ]
    return df.filter(f"({_any_failure_sql(df, applicable_rules)}) IS NOT TRUE")


def is_runnable(rule: Rule, tables: Tables) -> bool:
    """Return whether the rule's test, table and column exist, including the parent column of a relationship."""

    def has_column(table_name: str | None, column: str | None) -> bool:
        return table_name in tables and column in tables[table_name].columns

    if rule.test_name == "relationships" and not has_column(
        rule.parent_table, rule.parent_column
    ):
        return False
    return rule.test_name in ROW_TESTS + TABLE_TESTS and has_column(
        rule.table_name, rule.column_name
    )


def _as_text(df: DataFrame, column: str) -> str:
    """Build SQL that formats a column like accepted-value lists: booleans as 1 and 0, negative zero as zero."""
    value = identifier(column)
    data_type = df.schema[column].dataType
    if isinstance(data_type, BooleanType):
        value = f"CAST({value} AS INT)"
    elif isinstance(data_type, FractionalType):
        value = f"{value} + 0"
    return f"CAST({value} AS STRING)"


def _row_failure_sql(df: DataFrame, rule: Rule) -> str:
    """Build a SQL predicate that matches rows failing a row-level test."""
    value = identifier(rule.column_name)
    text = _as_text(df, rule.column_name)
    if rule.test_name == "not_null":
        return f"{value} IS NULL"
    if rule.test_name == "accepted_values":
        accepted = ", ".join(
            string_literal(entry) for entry in rule.accepted or () if entry is not None
        )
        return f"{text} NOT IN ({accepted})" if accepted else f"{value} IS NOT NULL"
    if not isinstance(df.schema[rule.column_name].dataType, NumericType):
        value = f"try_cast({text} AS DOUBLE)"
    low, high = (
        f"CAST({string_literal(bound)} AS DOUBLE)"
        for bound in (rule.min_value, rule.max_value)
    )
    return f"{value} < {low} OR {value} > {high}"


def _any_failure_sql(df: DataFrame, rules: Sequence[Rule]) -> str:
    return " OR ".join(_row_failure_sql(df, rule) for rule in rules) or "false"


def _row_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per row-level test failure, using a single scan that filters out passing rows first."""
    failures_sql = ", ".join(
        f"IF({_row_failure_sql(df, rule)}, ({rule.rule_id}L, {_as_text(df, rule.column_name)}), NULL)"
        for rule in rules
    )
    failing_df = df.filter(_any_failure_sql(df, rules))
    return failing_df.selectExpr(
        f"inline(array_compact(array({failures_sql}))) AS (rule_id, _value)",
        "1L AS _rows",
    )


def _row_failures_by_table(tables: Tables, rules: Sequence[Rule]) -> list[DataFrame]:
    row_rules = [
        rule
        for rule in rules
        if rule.test_name in ROW_TESTS and is_runnable(rule, tables)
    ]
    rules_by_table = {
        name: [rule for rule in row_rules if rule.table_name == name] for name in tables
    }
    return [
        _row_failures(tables[name], table_rules)
        for name, table_rules in rules_by_table.items()
        if table_rules
    ]


def _table_failures(tables: Tables, rule: Rule, stats: QualityStats) -> DataFrame:
    violations = _offending_values(tables, rule, stats)
    return violations.selectExpr(
        f"{rule.rule_id}L AS rule_id",
        f"{_as_text(violations, '_value')} AS _value",
        "_rows",
    )


def _value_counts(
    tables: Tables, table_name: str, column: str, stats: QualityStats
) -> DataFrame:
    """Return each distinct non-null ``_value`` of a column with its row count, ``_rows``."""
    values = (
        tables[table_name]
        .selectExpr(f"{identifier(column)} AS _value", "1L AS _rows")
        .filter("_value IS NOT NULL")
    )
    if (table_name, column) in stats.values:
        values = values.union(stats.values[table_name, column])
    return values.groupBy("_value").agg(F.sum("_rows").alias("_rows"))


def _offending_values(
    tables: Tables, rule: Rule, stats: QualityStats = EMPTY_STATS
) -> DataFrame:
    """Return each ``_value`` that fails a table-level test with its ``_rows`` count, aggregated before any join."""
    counts_df = _value_counts(tables, rule.table_name, rule.column_name, stats)
    if rule.test_name == "unique":
        return counts_df.filter("_rows > 1")
    parent_df = _value_counts(
        tables, rule.parent_table, rule.parent_column, stats
    ).selectExpr("_value AS _parent")
    types = (counts_df.schema["_value"].dataType, parent_df.schema["_parent"].dataType)
    comparable = types[0] == types[1] or all(
        isinstance(data_type, NumericType) for data_type in types
    )
    condition = (
        "_value = _parent"
        if comparable
        else f"{_as_text(counts_df, '_value')} = {_as_text(parent_df, '_parent')}"
    )
    # Both sides grow with the tables and were just shuffled by value, so a broadcast would save nothing.
    # Use a left join and filter: Spark would push an anti join below the aggregation and shuffle every row.
    joined_df = counts_df.join(parent_df.hint("merge"), F.expr(condition), "left")
    return joined_df.filter("_parent IS NULL").drop("_parent")
