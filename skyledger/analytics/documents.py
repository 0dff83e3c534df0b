"""Audits of the raw delivered documents, before extraction."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import format_partition_label, date_literal
from skyledger.functions.convert import parse_date_any_format, to_minute
from skyledger.functions.json_values import JsonValue
from skyledger.functions.validate import clock_gap_minutes, is_clock_consistent
from skyledger.operators.flatten import (
    ENTRY,
    explode_city_entries,
    has_entries,
    parse_documents,
)
from skyledger.operators.joins import union_by_name
from skyledger.runtime import materialize, repartition_if_small
from skyledger.schemas import DELIVERY_ORDER

LOCAL_TIME = ENTRY.at(["location", "localtime"])
OBSERVATION_TIME = ENTRY.at(["current", "last_updated"])

CONTAINER_KINDS = ("object", "array")


def _parse_city_entries(documents: DataFrame) -> DataFrame:
    return explode_city_entries(
        parse_documents(repartition_if_small(documents, "doc_id"))
    )


def build_feed_report(documents: DataFrame, start: date, end: date) -> DataFrame:
    """Report delivery reliability from ``start`` through ``end`` for every feed in ``documents``.

    A day is late if its first delivery arrived on a later day, and unusable if its last delivery has no city entries
    (e.g. an error response). A feed with no deliveries in the range has all days missing and a null longest delay.
    """
    in_range = documents.filter(
        F.col("exec_date").between(date_literal(start), date_literal(end))
    )
    daily_stats = (
        parse_documents(repartition_if_small(in_range, "doc_id"))
        .groupBy("feed_id", "exec_date")
        .agg(
            F.count("*").alias("deliveries"),
            F.datediff(F.min("received_at").cast("date"), "exec_date").alias("delay"),
            F.max_by(~has_entries(), F.struct(*DELIVERY_ORDER)).alias("unusable"),
        )
    )
    by_feed = union_by_name([daily_stats, documents.select("feed_id")]).groupBy(
        "feed_id"
    )
    return by_feed.agg(
        ((end - start).days + 1 - F.count("deliveries")).alias("missing_days"),
        F.count_if(F.col("delay") > 0).alias("late_days"),
        F.count_if("unusable").alias("unusable_days"),
        F.coalesce(F.sum(F.col("deliveries") - 1), F.lit(0)).alias("redeliveries"),
        F.max("delay").alias("longest_delay_days"),
    )


def diff_redeliveries(documents: DataFrame) -> DataFrame:
    """Return the cities ``added``, ``dropped`` or ``changed`` between each file's last two usable deliveries.

    A delivery is usable if it contains a city. If the latest redelivery does not, it yields one ``unusable`` row with
    a null city. Loading a redelivery never deletes a city, so dropped cities remain in the base tables.
    Whitespace and JSON key order are ignored. Only redelivered files are parsed.
    """
    redelivered = documents.groupBy("object_name").count().filter("count > 1")
    parsed = parse_documents(
        repartition_if_small(
            documents.join(redelivered, "object_name", "left_semi"), "doc_id"
        )
    )
    deliveries = materialize(
        parsed.select("object_name", *DELIVERY_ORDER, has_entries().alias("usable"))
    )
    last_is_usable = F.max_by("usable", F.struct(*DELIVERY_ORDER))
    unusable_files = deliveries.groupBy("object_name").agg(
        F.when(~last_is_usable, "unusable").alias("change")
    )

    recency_window = Window.partitionBy("object_name").orderBy(
        *map(F.desc, DELIVERY_ORDER)
    )
    ranked = deliveries.filter("usable").withColumn(
        "age", F.row_number().over(recency_window)
    )
    last_two = ranked.filter("age <= 2").withColumn(
        "deliveries", F.max("age").over(Window.partitionBy("object_name"))
    )
    docs_to_diff = documents.join(
        last_two.filter("deliveries = 2").select("doc_id", "age"), "doc_id"
    )

    content_hash = F.sha2(F.to_json("entry"), 256)
    new, old = (F.max(F.when(F.col("age") == rank, content_hash)) for rank in (1, 2))
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(new != old, "changed")
    )
    city_changes = (
        _parse_city_entries(docs_to_diff)
        .groupBy("object_name", "location_id")
        .agg(change.alias("change"))
    )
    return union_by_name([city_changes, unusable_files]).filter(F.isnotnull("change"))


def check_clock_consistency(documents: DataFrame) -> DataFrame:
    """Return the gap between local time and observation time per city entry, and whether it is within tolerance."""
    gap = clock_gap_minutes(
        to_minute(LOCAL_TIME.leaf()), to_minute(OBSERVATION_TIME.leaf())
    )
    gaps = _parse_city_entries(documents).select(
        "doc_id", "location_id", gap.alias("gap_minutes")
    )
    return gaps.withColumn("consistent", is_clock_consistent(F.col("gap_minutes")))


def count_entries_by_observation_day(documents: DataFrame) -> DataFrame:
    """Count entries by execution date, observation date and observation timestamp format."""
    parsed = _parse_city_entries(documents).select(
        "exec_date", parse_date_any_format(OBSERVATION_TIME.leaf()).alias("time")
    )
    entry_counts = parsed.groupBy(
        "exec_date",
        F.coalesce("time.time_format", F.lit("unknown")).alias("time_format"),
        F.col("time.day").alias("content_day"),
    ).count()
    return entry_counts.select(
        "exec_date",
        "time_format",
        "content_day",
        format_partition_label(F.lit("current"), F.col("content_day")).alias("folder"),
        (F.col("content_day") != F.col("exec_date")).alias("misfiled"),
        F.col("count").alias("entries"),
    )


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last seen dates for every JSON path and value type in the entries.

    Spark has no expression for traversing to arbitrary depth, so objects and arrays are exploded level by level
    until none remain.
    """
    root_cols = F.lit(None).cast("string").alias("path"), F.col("entry").alias(
        "container"
    )
    containers = _parse_city_entries(documents).select(
        "doc_id", "exec_date", *root_cols
    )
    levels = []
    while not levels or not containers.isEmpty():
        levels.append(materialize(_explode_containers(containers)))
        containers = levels[-1].filter(F.col("json_kind").isin(*CONTAINER_KINDS))

    counts_per_doc = (
        union_by_name(levels)
        .groupBy("path", "json_kind", "doc_id", "exec_date")
        .count()
    )
    return counts_per_doc.groupBy("path", "json_kind").agg(
        F.sum("count").alias("occurrences"),
        F.count("*").alias("doc_count"),
        F.min("exec_date").alias("first_day"),
        F.max("exec_date").alias("last_day"),
    )


def _explode_containers(containers: DataFrame) -> DataFrame:
    """Return one row per child with its ``path``, ``json_kind`` and, if nested, its value as ``container``."""
    parent, key = JsonValue("container"), F.col("key")
    elements = F.transform(
        parent.elements(),
        lambda value: F.struct(F.lit(None).alias("key"), value.alias("value")),
    )
    children = containers.select(
        "*", F.inline(F.coalesce(F.map_entries(parent.members()), elements))
    )
    path = F.when(key.isNull(), F.concat("path", F.lit("[]"))).otherwise(
        F.concat_ws(".", "path", key)
    )
    children = children.withColumns(
        {"path": path, "json_kind": _json_kind(JsonValue("value"))}
    )
    container = F.when(F.col("json_kind").isin(*CONTAINER_KINDS), F.col("value")).alias(
        "container"
    )
    return children.select("doc_id", "exec_date", "path", "json_kind", container)


def _json_kind(value: JsonValue) -> Column:
    kind_map = F.create_map(
        *map(F.lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
    )
    scalar_kind = F.coalesce(
        kind_map[F.coalesce(value.leaf().kind, F.lit("VOID"))], F.lit("number")
    )
    return (
        F.when(value.is_object(), "object")
        .when(F.isnotnull(value.elements()), "array")
        .otherwise(scalar_kind)
    )
