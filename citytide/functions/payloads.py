"""Parsing and serialisation of the JSON envelopes that wrap feed records."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from citytide.functions.text import ColumnOrName, column
from citytide.schemas import TEXT, to_struct_type

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Marks the end of the wrapper document. It is random so that a body cannot forge it and close the wrapper early.
_END_SENTINEL = uuid.uuid4().hex

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_FLOAT_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,}])"
)
_NEXT_FLOAT_PATTERN = rf'\G((?:{_JSON_STRING_PATTERN}|[^":]++|:(?!\s*{_JSON_FLOAT_PATTERN}))*+:\s*)({_JSON_FLOAT_PATTERN})'


def build_nested_schema(path: Sequence[str], data_type: DataType) -> StructType:
    """Build a struct schema that nests ``data_type`` under the keys of ``path``."""
    for key in reversed(path):
        data_type = to_struct_type({key: data_type})
    return data_type


def keep_number_spelling(body: ColumnOrName) -> Column:
    """Quote floating-point JSON numbers, which Spark would otherwise reformat (0.0005 as ``5.0E-4``)."""
    # Running the regex over a whole body costs more than parsing it, so first check only the text after each colon.
    has_float = F.exists(
        F.split(body, ":"),
        lambda segment: ~segment.startswith('"')
        & segment.rlike(rf"\A\s*{_JSON_FLOAT_PATTERN}"),
    )
    return F.when(
        has_float, F.regexp_replace(body, _NEXT_FLOAT_PATTERN, '$1"$2"')
    ).otherwise(column(body))


def parse_json_object(body: ColumnOrName, schema: StructType) -> Column:
    """Parse a JSON object. Inspect the result with :func:`is_valid_parse` and :func:`get_nested_field`.

    ``from_json`` stops after the first value and ignores trailing content. Embedding the body in
    a wrapper document forces the parser to consume all of it.
    """
    wrapped_json = F.concat(
        F.lit('{"values":['), body, F.lit(f'],"ended":"{_END_SENTINEL}"}}')
    )
    return F.from_json(
        wrapped_json,
        to_struct_type({"values": ArrayType(schema), "ended": TEXT, "misfit": TEXT}),
        _STRICT_JSON_OPTIONS,
    )


def is_valid_parse(parsed: Column) -> Column:
    """Check whether the body parsed as exactly one JSON object with no schema mismatch."""
    values = parsed["values"]
    is_single_object = (F.array_size(values) == 1) & F.get(values, 0).isNotNull()
    return F.coalesce(
        parsed["misfit"].isNull()
        & (parsed["ended"] == _END_SENTINEL)
        & is_single_object,
        F.lit(False),
    )


def is_json_object(body: ColumnOrName) -> Column:
    """Check whether the body is exactly one JSON object, regardless of its fields."""
    return is_valid_parse(parse_json_object(body, to_struct_type({"anything": TEXT})))


def get_nested_field(parsed: Column, path: Sequence[str]) -> Column:
    """Return the field at ``path`` in a parsed object, or null if a level is missing. Keys may contain dots."""
    value = F.get(parsed["values"], 0)
    for key in path:
        value = value.getField(key)
    return value


def json_payload(records: Column, path: Sequence[str]) -> Column:
    """Serialise ``records`` to a JSON envelope, nested under the keys of ``path``."""
    for key in reversed(path):
        records = F.struct(records.alias(key))
    return F.to_json(records)


def extract_array_json(body: ColumnOrName, path: Sequence[str]) -> Column:
    """Extract the array at ``path`` as a JSON string. The body must contain an array at that path."""
    return F.get_json_object(
        keep_number_spelling(body), "$" + "".join(f"['{key}']" for key in path)
    )


def build_merged_payload(json_arrays: Column, path: Sequence[str]) -> Column:
    """Concatenate non-empty JSON array strings into one array, nested under ``path`` in a JSON envelope."""
    elements = F.array_join(
        F.transform(
            json_arrays, lambda text: F.substr(text, F.lit(2), F.length(text) - 2)
        ),
        ",",
    )
    prefix = "".join(f"{{{json.dumps(key)}:" for key in path)
    return F.concat(F.lit(f"{prefix}["), elements, F.lit("]" + "}" * len(path)))
