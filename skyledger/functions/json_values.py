"""Accessors for JSON stored as ``VARIANT``, which distinguishes numbers from numeric strings and null from absent.

Extracting a nested value as another ``VARIANT`` copies its entire subtree, so values are inspected with casts
that copy as little as possible.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_MARKER = "end of the delivered text"


class Leaf(NamedTuple):
    """A JSON value's string form (``text``, null if missing) and Spark type name (``kind``, e.g. ``STRING``)."""

    text: Column
    kind: Column


class JsonValue(NamedTuple):
    """The value at ``path`` in a ``VARIANT`` column. It is absent if the path looks up a field on a non-object."""

    root: Column | str
    path: str = "$"

    def at(self, keys: Sequence[str]) -> "JsonValue":
        segments = (f"['{key}']" if '"' in key else f'["{key}"]' for key in keys)
        return JsonValue(self.root, self.path + "".join(segments))

    def as_type(self, data_type: str) -> Column:
        return F.try_variant_get(self.root, self.path, data_type)

    def is_present(self) -> Column:
        """Check whether the value exists, even if it is JSON null."""
        return F.isnotnull(self.as_type("variant"))

    def is_missing(self) -> Column:
        """Check whether the value is absent or JSON null."""
        return F.isnull(self.as_type("string"))

    def is_object(self) -> Column:
        return F.isnotnull(self.as_type("struct<>"))

    def members(self) -> Column:
        """Return the object as a map, or null if the value is not an object."""
        return self.as_type("map<string,variant>")

    def elements(self) -> Column:
        """Return the array's elements, or null if the value is not an array."""
        return self.as_type("array<variant>")

    def object_count(self) -> Column:
        """Return the array's length, or null unless the value is an array containing only objects."""
        objects = self.as_type("array<struct<>>")
        return F.when(F.forall(objects, F.isnotnull), F.array_size(objects))

    def leaf(self) -> Leaf:
        return Leaf(
            self.as_type("string"), F.schema_of_variant(self.as_type("variant"))
        )


def parse_with_end_marker(text: Column) -> Column:
    """Wrap ``text`` in a JSON array with a trailing end marker and parse it; see ``unwrap_parsed_value``.

    Spark's parser stops after the first value and would otherwise accept two concatenated files.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))


def unwrap_parsed_value(parsed: Column) -> JsonValue:
    """Return the value parsed by ``parse_with_end_marker``; absent unless the text was exactly one JSON value."""
    return JsonValue(
        F.when(F.try_variant_get(parsed, "$[1]", "string") == _END_MARKER, parsed),
        "$[0]",
    )
