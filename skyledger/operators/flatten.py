"""Flatten JSON documents into typed rows according to a column configuration.

A document maps city ids to *entries*. A table has one *record* per entry, or one per object in an array
inside the entry. Flattening uses only projections and ``explode``, so it needs no shuffle.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.config.layouts import ColumnSpec, JsonPath, TableLayout
from skyledger.functions.convert import CONVERSIONS, TRANSFORMATIONS
from skyledger.functions.json_values import (
    JsonValue,
    Leaf,
    parse_with_end_marker,
    unwrap_parsed_value,
)
from skyledger.functions.validate import VALIDATORS

ENTRY = JsonValue("entry")
_ELEMENT = JsonValue("element")

NULL_REASONS = ("missing", "unconvertible", "invalid")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``members`` map, setting ``document_fault`` for documents with no members.

    The raw text is retained only for invalid documents, as ``faulty_body``.
    """
    content = unwrap_parsed_value(F.col("_parsed"))
    error_reason = (
        F.when(F.size("members") > 0, None)
        .when(F.isnotnull("members"), "empty")
        .when(content.is_present(), "not_object")
        .otherwise("malformed")
    )
    return (
        documents.withColumn("_parsed", parse_with_end_marker(F.col("body")))
        .withColumn("members", content.members())
        .withColumn("document_fault", error_reason)
        .withColumn("faulty_body", F.when(F.isnotnull("document_fault"), F.col("body")))
        .drop("body", "_parsed")
    )


def _explode_members(parsed_df: DataFrame, key_column: str) -> DataFrame:
    # With a plain explode, Spark would infer a filter on the map and re-parse each document to evaluate it.
    return parsed_df.select(
        "*", F.explode_outer("members").alias(key_column, "entry")
    ).drop("members")


def _is_entry(key: Column, value: JsonValue) -> Column:
    return (key != "") & value.is_object()


def has_entries() -> Column:
    """Return whether a parsed document contains at least one city entry."""
    has_entry = F.exists(
        F.map_entries("members"),
        lambda member: _is_entry(member["key"], JsonValue(member["value"])),
    )
    return F.coalesce(has_entry, F.lit(False))


def explode_city_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per member that has a non-empty key (``location_id``) and an object value (``entry``)."""
    members = _explode_members(parsed_df, "location_id").drop(
        "document_fault", "faulty_body"
    )
    return members.filter(_is_entry(F.col("location_id"), ENTRY))


def _parent_sections(entry: JsonValue, paths: Iterable[JsonPath]) -> list[JsonValue]:
    """Return the JSON values at the distinct ancestors of ``paths``, excluding the entry itself."""
    return [
        entry.at(prefix)
        for prefix in sorted(
            {path[:depth] for path in paths for depth in range(1, len(path))}
        )
    ]


def is_malformed(entry: JsonValue, layout: TableLayout) -> Column:
    """Return whether any section of the entry that the table reads has the wrong JSON type.

    A section of scalar values may be absent or null. An array and its ancestors may be absent but not null,
    and the array must contain only objects. Invalid scalar values do not make the entry malformed.
    """
    scalar_paths = [
        spec.value_path for spec in layout.columns if spec.array_path is None
    ]
    violations = [
        ~section.is_object() & ~section.is_missing()
        for section in _parent_sections(entry, scalar_paths)
    ]
    if (path := layout.array_path) is not None:
        violations += [
            ~section.is_object() & section.is_present()
            for section in _parent_sections(entry, [path])
        ]
        violations.append(
            F.isnull(entry.at(path).object_count()) & entry.at(path).is_present()
        )
    return reduce(operator.or_, violations, F.lit(False))


def strict_row_count(layout: TableLayout) -> Column:
    """Count the records a parsed document yields in strict (all-or-nothing) mode, or 0 if it is rejected."""

    def count_records(key: Column, value: Column) -> Column:
        entry = JsonValue(value)
        count = (
            F.lit(1)
            if layout.array_path is None
            else entry.at(layout.array_path).object_count()
        )
        return F.when(
            _is_entry(key, entry) & ~is_malformed(entry, layout),
            F.coalesce(count, F.lit(0)),
        )

    # An invalid member has a null count, which propagates through the sum.
    counts = F.map_values(F.transform_values("members", count_records))
    return F.coalesce(
        F.aggregate(counts, F.lit(0).cast("long"), lambda total, count: total + count),
        F.lit(0),
    )


def find_rejects(parsed_df: DataFrame, layouts: Iterable[TableLayout]) -> DataFrame:
    """Return rejected documents and members, each with its text and the first matching ``reason``."""
    entry_error = F.when(F.col("entry_key") == "", "empty_key").when(
        ~ENTRY.is_object(), "entry_not_object"
    )
    for layout in layouts:
        entry_error = entry_error.when(
            is_malformed(ENTRY, layout), f"bad_{layout.name}"
        )
    return (
        _explode_members(parsed_df, "entry_key")
        .withColumn("reason", F.coalesce("document_fault", entry_error))
        .filter(F.isnotnull("reason"))
        .withColumn("rejected_text", F.coalesce("faulty_body", F.to_json("entry")))
        .select(
            "doc_id",
            "feed_id",
            "exec_date",
            "object_name",
            "entry_key",
            "reason",
            "rejected_text",
        )
    )


def extract_typed_records(
    entries: DataFrame,
    layout: TableLayout,
    passthrough: Sequence[str],
    explain: bool = False,
) -> DataFrame:
    """Extract the layout's typed columns, along with ``passthrough`` columns and ``day_index`` for array records.

    Missing, unconvertible and invalid values become null. With ``explain``, the ``why_null`` struct gives one of
    ``NULL_REASONS`` for each. Lookup, conversion and validation are separate projections, so each is evaluated
    once regardless of how often the next step references it.
    """
    records = entries
    if layout.array_path is not None:
        exploded = F.posexplode(ENTRY.at(layout.array_path).elements()).alias(
            "day_index", "element"
        )
        records = entries.select("*", exploded).filter(_ELEMENT.is_object())
        passthrough = [*passthrough, "day_index"]

    lookups = {}
    conversions = {}
    output_columns = []
    reasons = []
    for i, spec in enumerate(layout.columns):
        raw, typed = f"_raw_{i}", f"_typed_{i}"
        leaf = (
            (ENTRY if spec.array_path is None else _ELEMENT).at(spec.value_path).leaf()
        )
        lookups[raw] = leaf.text
        conversions[typed] = _convert_value(leaf._replace(text=F.col(raw)), spec)
        validated = (
            VALIDATORS[spec.validation](F.col(typed))
            if spec.validation in VALIDATORS
            else F.col(typed)
        )
        output_columns.append(validated.alias(spec.column_name))
        if explain:
            steps = zip((raw, typed, validated), NULL_REASONS, strict=True)
            reasons.append(
                F.coalesce(
                    *(F.when(F.isnull(step), reason) for step, reason in steps)
                ).alias(spec.column_name)
            )
    if explain:
        output_columns.append(F.struct(*reasons).alias("why_null"))
    return (
        records.withColumns(lookups)
        .withColumns(conversions)
        .select(*passthrough, *output_columns)
    )


def _convert_value(value: Leaf, spec: ColumnSpec) -> Column:
    """Transform and cast a value. Unknown transformations are ignored, and unknown data types yield null."""
    if spec.data_type not in CONVERSIONS:
        return F.lit(None).cast(spec.spark_type)
    if spec.transformation in TRANSFORMATIONS:
        value = TRANSFORMATIONS[spec.transformation](value)
    return CONVERSIONS[spec.data_type].apply(value)


def extract_valid_records(
    parsed_df: DataFrame, layout: TableLayout, passthrough: Sequence[str]
) -> DataFrame:
    """Extract the records to stage, skipping malformed entries but keeping the objects of a partly invalid array."""
    entries = explode_city_entries(parsed_df)
    if layout.array_path is None:
        entries = entries.filter(~is_malformed(ENTRY, layout))
    return extract_typed_records(entries, layout, [*passthrough, "location_id"])


def count_outcomes(records: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Count non-null values and nulls by reason for each spec, using the ``why_null`` column of ``records``."""

    def build_counts(spec: ColumnSpec) -> Column:
        null_reason = F.col("why_null")[spec.column_name]
        return F.struct(
            F.lit(spec.spec_id).cast("long").alias("spec_id"),
            F.lit(spec.table_name).alias("table_name"),
            F.lit(spec.column_name).alias("column_name"),
            F.count("*").alias("records"),
            *(
                F.count_if(null_reason == reason).alias(reason)
                for reason in NULL_REASONS
            ),
            F.count_if(F.isnull(null_reason)).alias("kept"),
        )

    return records.agg(F.array(*map(build_counts, specs)).alias("specs")).select(
        F.inline("specs")
    )
