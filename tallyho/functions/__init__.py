"""Column-level functions: lenient casts, JSON codec, naming, derived rows."""

from tallyho.functions.casting import lenient_cast, lenient_double
from tallyho.functions.json_codec import (
    encode_json,
    flatten_struct,
    parse_json,
    parse_sales,
    single_json_value,
)
from tallyho.functions.naming import ColumnNameCollision, column_renames, normalize_columns, normalized_name
from tallyho.functions.sales import derive_sales

__all__ = [
    "ColumnNameCollision",
    "column_renames",
    "derive_sales",
    "encode_json",
    "flatten_struct",
    "lenient_cast",
    "lenient_double",
    "normalize_columns",
    "normalized_name",
    "parse_json",
    "parse_sales",
    "single_json_value",
]
