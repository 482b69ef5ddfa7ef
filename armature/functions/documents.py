"""Typed access to fields of semi-structured (VARIANT) feedback documents.

Feedback is exported by hand from a document store, so fields arrive with
drifting types: ratings as numbers, numeric strings or fractions, tags as
arrays, strings or nothing. These expressions type each field the same way
wherever a document is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
_JSON_NUMBER = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"


def parse_wrapped(line: Column) -> Column:
    """The line and a closing mark, parsed as a VARIANT array (NULL when invalid).

    ``try_parse_json`` stops after the first value and ignores what follows. Only a
    line that is one value leaves the mark as the second and last element. The mark is
    the line's own hash, which a line cannot be written to hold.
    """
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line), F.lit("]")))


def single_object(line: Column, wrapped: Column) -> Column:
    """The document when the line is exactly one JSON object, else NULL."""
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    mark = F.try_variant_get(wrapped, "$[1]", "long")
    third = F.try_variant_get(wrapped, "$[2]", "variant")
    is_object = line.rlike(r"^[ \t\r\n]*\{")
    return F.when(is_object & first.isNotNull() & (mark == F.xxhash64(line)) & third.isNull(), first)


def parse_document(line: Column) -> Column:
    """The line as a VARIANT when it is exactly one JSON object, else NULL."""
    return single_object(line, parse_wrapped(line))


def field(data: Column, name: str) -> Column:
    """A top-level field as a VARIANT (SQL NULL when absent, variant null when JSON null)."""
    return F.try_variant_get(data, f"$['{name}']", "variant")


def json_type(value: Column) -> Column:
    """Type name of a VARIANT value: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``VOID``, ..."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    return json_type(value).rlike(_NUMERIC)


def as_text(data: Column, name: str) -> Column:
    """A string field as is; another scalar as its JSON text; NULL when absent or null.

    A document keeps a number's value and not its spelling, so the text of a number is
    that of its value: 12.50 gives 12.5 and 1e3 gives 1000.0.
    """
    return F.try_variant_get(data, f"$['{name}']", "string")


def as_number(data: Column, name: str) -> Column:
    """A number, or a string holding a number, as a double; anything else NULL."""
    v = field(data, name)
    from_number = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    from_text = F.when(text.rlike(_JSON_NUMBER), text.try_cast("double"))
    t = json_type(v)
    x = F.when(is_number(v), from_number).when(t == "STRING", from_text)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def as_rounded_int(data: Column, name: str) -> Column:
    """:func:`as_number` rounded to an integer, halves away from zero."""
    return F.round(as_number(data, name), 0).try_cast("int")


def as_string_array(data: Column, name: str) -> Column:
    """A JSON array as its elements in order: strings as is, other values as JSON
    text, JSON nulls kept as NULL; a non-array gives NULL."""
    return F.try_variant_get(data, f"$['{name}']", "array<string>")


def element_types(data: Column, name: str) -> Column:
    """Type names of the elements of an array field (NULL when not an array)."""
    arr = F.try_variant_get(data, f"$['{name}']", "array<variant>")
    return F.transform(arr, lambda e: json_type(e))
