"""Column-name normalisation for CSV exports.

A name is lower-cased and every space character becomes one underscore.
Nothing else changes: no trimming, other punctuation stays, repeated spaces
give repeated underscores. Two columns that normalise to the same name are an
error rather than a silently ambiguous table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class ColumnNameCollision(ValueError):
    """Two columns normalise to the same name."""


def normalized_name(name: str) -> str:
    """``name`` lower-cased with each space turned into an underscore."""
    return name.lower().replace(" ", "_")


def column_renames(columns: list[str]) -> list[tuple[int, str, str]]:
    """(1-based position, original, normalized) per column; raises on collisions."""
    seen: dict[str, str] = {}
    out = []
    for position, original in enumerate(columns, start=1):
        normalized = normalized_name(original)
        if normalized in seen:
            raise ColumnNameCollision(
                f"columns {seen[normalized]!r} and {original!r} both normalise to {normalized!r}"
            )
        seen[normalized] = original
        out.append((position, original, normalized))
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its normalised name; values are untouched."""
    return df.toDF(*[normalized for _, _, normalized in column_renames(df.columns)])
