"""Strict parsing and field access for external JSON payloads."""

import math
from collections.abc import Mapping
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    lit,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)

from barograph.functions.numbers import nan_to_null, parse_number

_STRICT_JSON_OPTIONS: Mapping[str, str] = {"allowSingleQuotes": "false"}

# Matches a number, boolean, array or object that the parser may have coerced to a string.
_MAYBE_NON_STRING_PATTERN = r'^(?:[\[{"]|(?:true|false|-?\d[\d.E+-]*)\z)'


def parse_object(payload: Column, fields_ddl: str) -> Column:
    """Parse the payload fields declared in ``fields_ddl``, for use with :class:`JsonObject`.

    ``from_json`` alone ignores trailing content and returns the same all-null struct for
    malformed JSON as for ``{}``. Parsing the payload as the first of two array elements detects
    both cases. The second element is a sentinel containing the payload's hash, so a payload
    cannot pass validation by closing the array itself.
    """
    text = payload.cast("string")
    checksum = xxhash64(payload)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), checksum.cast("string"), lit("}]")
    )
    schema = f"array<struct<{fields_ddl}, _seal bigint>>"
    items = from_json(when(is_valid_utf8(text), wrapped), schema, _STRICT_JSON_OPTIONS)
    return struct(items.alias("items"), checksum.alias("seal"))


class JsonObject:
    """Field accessors for ``payload``, where ``parsed`` is the result of :func:`parse_object`.

    The typed parse resolves most fields, but cannot distinguish a missing key from a null, or
    ``"5"`` from ``5``. Only ambiguous rows are reparsed, and only for the affected field.
    Paths use dot notation, e.g. ``current.condition.text``.
    """

    def __init__(self, payload: Column, parsed: Column) -> None:
        self._text = payload.cast("string")
        items = parsed["items"]
        self._fields = when(get(items, 1)["_seal"] == parsed["seal"], items[0])

    def is_object(self) -> Column:
        """Check whether the payload is exactly one complete UTF-8 JSON object."""
        return isnotnull(self._fields)

    def has(self, path: str) -> Column:
        """Check whether the key exists, even if its value is null."""
        return self.is_object() & (
            isnotnull(self.printed(path)) | isnotnull(self._raw(path))
        )

    def printed(self, path: str) -> Column:
        """Return the field as parsed. String fields coerce any JSON value to text."""
        return reduce(getitem, path.split("."), self._fields)

    def text(self, path: str) -> Column:
        """Return a JSON string, or null for any other type."""
        field = self.printed(path)
        is_unambiguous = ~field.rlike(_MAYBE_NON_STRING_PATTERN)
        return when(isnotnull(field) & (is_unambiguous | self._is_quoted(path)), field)

    def number(self, path: str) -> Column:
        """Return an unquoted JSON number, or null for NaN and any other type."""
        field = self.printed(path)
        magnitude = F.abs(field)
        is_unquoted_infinity = magnitude.eqNullSafe(math.inf) & ~self._is_quoted(path)
        return when((magnitude < math.inf) | is_unquoted_infinity, field)

    def lenient_number(self, path: str) -> Column:
        """Return a quoted or unquoted number, or null if the field is not numeric."""
        quoted_number = parse_number(self._raw(path).try_cast("string"))
        return coalesce(nan_to_null(self.printed(path)), quoted_number)

    def _is_quoted(self, path: str) -> Column:
        return schema_of_variant(self._raw(path)) == "STRING"

    def _raw(self, path: str) -> Column:
        keys = path.split(".")
        schema = "variant"
        for key in reversed(keys):
            schema = f"struct<`{key}`: {schema}>"
        return reduce(getitem, keys, from_json(self._text, schema))
