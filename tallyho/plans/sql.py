"""SQL fragments shared by the statements of what the queries return (DuckDB dialect)."""

# Text with the characters Java's String.trim removes (code points 0 to 32)
# stripped from both ends, as the lenient cast does before parsing.
TRIMMED_TEXT_SQL = "regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

# The lenient cast of text {col} to DOUBLE: a decimal number with optional
# sign, fraction, exponent and trailing d/D/f/F; NaN; Infinity; else NULL.
LENIENT_DOUBLE_SQL = (
    "(CASE"
    " WHEN regexp_full_match(" + TRIMMED_TEXT_SQL + ", '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')"
    " THEN TRY_CAST(regexp_replace(" + TRIMMED_TEXT_SQL + ", '[fFdD]$', '') AS DOUBLE)"
    " WHEN " + TRIMMED_TEXT_SQL + " IN ('NaN', 'Infinity') THEN CAST(" + TRIMMED_TEXT_SQL + " AS DOUBLE)"
    " END)"
)


def lenient_double_sql(col: str) -> str:
    """The lenient cast of column ``col`` as a DuckDB expression."""
    return LENIENT_DOUBLE_SQL.replace("{col}", col)
