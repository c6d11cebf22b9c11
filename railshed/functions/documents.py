"""Column expressions for parsing JSON and text documents stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType

from railshed.functions.columns import ColumnOrName, as_column, bind_once
from railshed.schemas import TEXT, build_schema

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}

# Prefix that identifies a quoted JSON number. Uses two Unicode noncharacters, which are reserved for internal use.
NUMBER_MARKER = "\ufdd0\ufdd1"


def quote_json_numbers(body: ColumnOrName, marker: str = "") -> Column:
    """Convert each number in a JSON document to a quoted string prefixed with ``marker``.

    ``from_json`` reformats numbers that it reads as strings (``1e2`` becomes ``100.0``); quoting
    them first preserves the original literal.
    """
    return F.regexp_replace(
        body, rf'\G((?:{JSON_STRING}|[^"\d-]++)*+)({_JSON_NUMBER})', f'$1"{marker}$2"'
    )


def parse_marked_number(value: Column) -> Column:
    """Cast a value prefixed with ``NUMBER_MARKER`` to double; return null for unmarked values."""
    return F.when(
        value.startswith(NUMBER_MARKER),
        F.replace(value, F.lit(NUMBER_MARKER)).cast("double"),
    )


def unmarked(value: Column) -> Column:
    """Strip ``NUMBER_MARKER`` from a parsed value, restoring the original number literals, including nested ones."""
    return F.regexp_replace(
        value, rf'\A{NUMBER_MARKER}|"{NUMBER_MARKER}([^"]*+)"', "$1"
    )


def sorted_entries(map_col: Column) -> Column:
    """Return a map's ``key``/``value`` entries in code point order, keeping the last value for duplicate keys."""
    indexed_entries = F.transform(
        F.map_entries(map_col),
        lambda entry, index: F.struct(
            entry["key"].alias("key"),
            index.alias("place"),
            entry["value"].alias("value"),
        ),
    )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                F.get(entries, index + 1)["key"]
            ),
        )

    return bind_once(F.sort_array(indexed_entries), keep_last_per_key)


def _is_valid_json(body: Column) -> Column:
    """Check JSON syntax, to distinguish a type mismatch from malformed input.

    Unlike ``try_parse_json``, this allows duplicate keys.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return is_single_value & ~F.regexp_replace(body, JSON_STRING, "").contains("'")


def parse_json_strict(body: ColumnOrName, schema: DataType) -> Column:
    """Parse exactly one JSON value; return null if it is truncated, malformed or has trailing content.

    Plain ``from_json`` would return a partial result instead. A field with a type mismatch becomes
    null without affecting the rest of the document.
    """
    body = as_column(body)
    envelope = F.concat(F.lit('{"values":['), body, F.lit('],"complete":true}'))
    envelope_schema = build_schema(
        values=ArrayType(schema), complete=BooleanType(), mismatch=TEXT
    )

    def extract_single_value(parsed: Column) -> Column:
        is_well_formed = parsed["mismatch"].isNull() | _is_valid_json(body)
        is_valid = parsed["complete"] & (F.size(parsed["values"]) == 1) & is_well_formed
        return F.when(is_valid, parsed["values"][0])

    return bind_once(
        F.from_json(envelope, envelope_schema, _STRICT_JSON), extract_single_value
    )


def null_if_any_null(items: Column) -> Column:
    """Return null if the array contains a null element, otherwise the array itself."""
    return bind_once(
        items,
        lambda array: F.when(F.forall(array, lambda item: item.isNotNull()), array),
    )


def split_lines(body: ColumnOrName) -> Column:
    """Split text on LF, CRLF or CR. Blank lines are preserved; a trailing newline adds no extra line."""
    return F.regexp_extract_all(body, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"))
