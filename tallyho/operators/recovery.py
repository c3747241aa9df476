"""Sales that faulty messages still state legibly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.json_codec import STRICT_JSON, single_json_value

_LARGEST = 2**31 - 1
#: A JSON number.
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _members(payload: Column) -> Column:
    """The top-level members (``key``, typed ``value``, ``text``) of an object, or of the only object of an array."""
    object_of = lambda kind: F.coalesce(
        F.from_json(payload, f"map<string,{kind}>", STRICT_JSON),
        F.when(F.json_array_length(payload) == 1, F.get(F.from_json(payload, f"array<map<string,{kind}>>", STRICT_JSON), F.lit(0))),
    )
    # An object that repeats a name inside a member has no typed form; its text then tells what a member is.
    values, texts = F.map_values(object_of("variant")), F.map_entries(object_of("string"))
    guessed = lambda text: F.when(text.isNull(), "VOID").when(text.rlike(r"^[\[{]"), "OBJECT").otherwise("STRING")
    kinds = F.coalesce(F.transform(values, F.schema_of_variant), F.array().cast("array<string>"))
    member = lambda kind, entry: F.struct(
        F.lower(entry["key"]).alias("key"),
        F.coalesce(kind, guessed(entry["value"])).alias("kind"),
        entry["value"].alias("text"),
    )
    return F.when(single_json_value(payload), F.zip_with(kinds, texts, member))


def legible_sales(messages: DataFrame) -> DataFrame:
    """``messages`` with ``legible_customer`` and ``legible_quantity``, read leniently from ``value``; both NULL if in doubt.

    Member names may be in any case, the object may stand alone in an array, and a quantity may be
    text or written with a fraction or exponent (``"5"``, ``5.0``, ``1e2``), as long as it is whole and
    from 1 to 2147483647. Exactly one member must name the customer, and one the quantity.
    """
    named = lambda name: F.filter("_members", lambda m: m["key"] == name)
    customer, quantity = F.get(named("customer"), F.lit(0)), F.get(named("quantity"), F.lit(0))
    scalar = ~customer["kind"].rlike("^(VOID|OBJECT|ARRAY)")
    number = F.when(quantity["kind"] == "STRING", F.trim(quantity["text"], F.lit(" \t\r\n"))).otherwise(quantity["text"])
    amount = F.when(number.rlike(_NUMBER), number.try_cast("decimal(38,18)"))
    whole = (amount == F.floor(amount)) & amount.between(1, _LARGEST)
    legible = (F.size(named("customer")) == 1) & (F.size(named("quantity")) == 1) & scalar & whole
    found = messages.withColumn("_members", _members(F.col("value").cast("string")))
    read = found.withColumns(
        {"legible_customer": F.when(legible, customer["text"]), "legible_quantity": F.when(legible, amount.cast("int"))}
    )
    return read.drop("_members")
