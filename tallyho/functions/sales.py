"""Sales events derived from an id column.

The demo producer publishes, for each id ``i``, customer ``Customer_<i mod 3>``
with quantity ``10 * i``. Expressed as a projection it runs over any id table
in parallel instead of a send loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def derive_sales(ids: DataFrame, customers: int = 3, step: int = 10, id_column: str = "id") -> DataFrame:
    """``customer`` and ``quantity`` per id, in the event schema's types."""
    i = F.col(id_column)
    return ids.select(
        F.concat(F.lit("Customer_"), (i % customers).cast("string")).alias("customer"),
        (i * step).cast("int").alias("quantity"),
    )
