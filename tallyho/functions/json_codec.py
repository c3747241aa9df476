"""Encoding and decoding of topic message payloads.

A message value is UTF-8 JSON meant as ``{"customer": STRING, "quantity": INT}``.
Decoding never rejects a message: one message always yields one row.

Parsing rules (Spark's ``from_json`` in permissive mode against the fixed
event schema): member names match exactly; other members are ignored; an
absent or null member is NULL; ``customer`` takes any JSON value as its text;
``quantity`` is NULL unless a JSON integer within 32 bits, and a bad field
nulls only itself; NULL, empty, malformed or non-object payloads give an
all-NULL row, and so does text after the object's closing brace, such as a
second object (the JSON parser alone would ignore it). The JSON is parsed
once for its fields, after a structural check that the text is one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.schemas import EVENT_SCHEMA


# Single-quoted text and NaN are not JSON, although Spark reads them by default.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A flat object: one pair of braces and nothing but JSON blanks around it.
FLAT_OBJECT = r"^[ \t\r\n]*\{[^{}]*\}[ \t\r\n]*\z"


def single_json_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value and nothing after it.

    Spark's JSON functions stop after the first value, so trailing text is
    found by wrapping: ``[text]`` must be an array of one element and
    ``[text,0]`` one of two. Text after the value has to start with ``,`` or
    ``]`` to keep either array well formed; a comma lengthens the first array
    and a bracket closes the second early, so only blanks pass both. A flat
    object (one pair of braces) passes on a linear pattern match alone; the
    wrapped parses only run when that match fails.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return text.rlike(FLAT_OBJECT) | (one & two)


def parse_json(column: str | Column, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """Parse JSON text against ``schema`` without rejecting any row; text that is not strict JSON gives NULLs."""
    col = F.col(column) if isinstance(column, str) else column
    return F.from_json(col, schema, STRICT_JSON)


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Promote the fields of struct ``column`` to top-level columns (one level)."""
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*others, F.col(f"`{column}`.*"))


def parse_sales(df: DataFrame, value: str = "value", keep_payload: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode and parse message values into typed ``customer`` and ``quantity``.

    ``keep`` names envelope columns to carry along (for example ``partition``);
    ``keep_payload`` also keeps the decoded text as ``payload``.
    """
    payload = F.col(value).cast("string")
    cols = [F.col(c) for c in keep]
    if keep_payload:
        cols.append(payload.alias("payload"))
    event = F.when(single_json_value(payload), parse_json(payload))
    parsed = df.select(*cols, event.alias("_event"))
    return flatten_struct(parsed, "_event")


def encode_json(df: DataFrame, columns: list[str] | None = None, alias: str = "value") -> DataFrame:
    """Add ``alias``: each row's ``columns`` as UTF-8 JSON bytes that keep NULL members."""
    names = columns or list(df.columns)
    body = F.to_json(F.struct(*[F.col(f"`{c}`") for c in names]), {"ignoreNullFields": "false"})
    return df.withColumn(alias, body.cast("binary"))
