"""Large CSV files with line breaks inside quoted fields, read by many tasks.

A task that starts in the middle of a file cannot tell whether it is inside a quoted field. The
number of quotes before it can: if it is odd, a field is open. So the file is read three times. The
first pass counts the quotes of each byte range; running sums over the ranges of a file say which of
them start or end inside a field. The second pass keeps the incomplete records at the ends of those,
which are joined where they cross from one range to the next. The third puts the lines of each range
together to records, which Spark parses as CSV text. Inferring types takes one more.

This needs files as spreadsheets and databases write them (RFC 4180): a field that holds a quote,
a comma or a line break is quoted, and quotes inside it are doubled. A record that breaks
these rules fails the read instead of shifting everything after it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.session import file_ranges, scratch_root

#: A record by the rules above; line breaks may stand in quoted fields only.
WELL_FORMED = r'^(?:"(?:[^"]|"")*"|[^"\n,]*)(?:,(?:"(?:[^"]|"")*"|[^"\n,]*))*\r?$'

#: How a record is parsed.
PARSING = {"escape": '"', "multiLine": "true"}

#: The first line of a record that ends inside a quoted field.
OPENED = r'^(?:(?:"(?:[^"]|"")*"|[^"\n,]*),)*"(?:[^"]|"")*$'

_ENDS = "file long, start long, head string, tail string, header boolean"


class MalformedCsv(ValueError):
    """A record with quotes that do not enclose a whole field."""


class RecordJoiner:
    """Joins the lines of one byte range to records.

    ``head`` is what belongs to a record of an earlier range, ``tail`` the record that is still open
    at the end. Either is None if there is none. ``header`` says that the open record is the first of
    its file. Empty lines between records are no records.
    """

    def __init__(self, inside: bool, first: bool, join: bool = True):
        self.head: str | None = None
        self._inside, self._join = inside, join
        self._open: list[pa.Array] = []
        self._started = not inside
        self._header = first

    def add(self, lines: pa.Array, quotes: np.ndarray) -> pa.Array:
        """The records that end in ``lines``, without the file's header; none unless joining was asked for."""
        before = (np.cumsum(quotes) - quotes + self._inside) % 2
        starts = np.flatnonzero(before == 0)
        self._inside = bool((quotes.sum() + self._inside) % 2)
        if not starts.size:
            self._open.append(lines)
            return pa.array([], pa.string())
        # What was open ends before the first start.
        ended = [*self._open, lines[: starts[0]]]
        carried = _text(ended) if self._started else None
        if not self._started:
            self.head, self._started = _text(ended), True
        last = starts[-1] if self._inside else len(lines)
        self._open = [lines[last:]] if self._inside else []
        found = [carried] if carried else []
        if not self._join:
            self._header = self._header and not found and not pc.any(pc.not_equal(lines[starts[0] : last], "")).as_py()
            return pa.array([], pa.string())
        edges = np.append(starts[starts < last], last) - starts[0]
        body = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), lines[starts[0] : last])
        records = pa.concat_arrays([pa.array(found, pa.string()), pc.binary_join(body, "\n")])
        records = records.filter(pc.not_equal(records, ""))
        if self._header and len(records):
            records, self._header = records[1:], False
        return records

    def ends(self) -> tuple[str | None, str | None, bool]:
        """``head``, ``tail`` and ``header``; without a start of a record here, all lines are the head."""
        if self._started and self._open:
            _require(self._open[0][:1], OPENED)
        text = _text(self._open) if self._open else None
        return (self.head, text, self._header) if self._started else (text, None, False)


def _text(lines: list[pa.Array]) -> str:
    return "\n".join(line for part in lines for line in part.to_pylist())


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.Array, np.ndarray, bool]]:
    """``(range, lines, quotes, does a new range start)`` for runs of lines ``(value, file, start)``."""
    last = None
    for batch in batches:
        files, starts = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        edges = [0, *(np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1).tolist(), len(batch)]
        quotes = pc.count_substring(batch.column(0), '"').to_numpy().astype(np.int64)
        for at, stop in zip(edges, edges[1:]):
            if at < stop:
                key = int(files[at]), int(starts[at])
                yield key, batch.column(0)[at:stop], quotes[at:stop], key != last
                last = key


def _range_ends(batches: Iterator[pa.RecordBatch], opened: frozenset[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """One row for each byte range: the ends of its records. Ranges in ``opened`` start inside a field."""
    key, joiner = None, None

    def row() -> pa.RecordBatch:
        kinds = {"file": pa.int64(), "start": pa.int64(), "head": pa.string(), "tail": pa.string(), "header": pa.bool_()}
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip([*key, *joiner.ends()], kinds.values())], list(kinds))

    for place, lines, quotes, new in _ranges(batches):
        if new:
            if key:
                yield row()
            key, joiner = place, RecordJoiner(place in opened, place[1] == 0, join=False)
        joiner.add(lines, quotes)
    if key:
        yield row()


def _require(texts: pa.Array, pattern: str) -> None:
    good = pc.match_substring_regex(texts, pattern)
    if len(texts) and not pc.all(good).as_py():
        bad = texts.filter(pc.invert(good))[0].as_py()
        raise MalformedCsv(
            f"quotes do not enclose a whole field, so records cannot be told apart: {bad[:200]!r}; "
            "read such files whole, with range_bytes=None"
        )


def _checked(records: pa.Array) -> pa.Array:
    """``records`` without the carriage return that ends a line, if their quotes are as they should be."""
    _require(records.filter(pc.match_substring(records, '"')), WELL_FORMED)
    returned = pc.ends_with(records, "\r")
    return pc.if_else(returned, pc.utf8_slice_codeunits(records, 0, -1), records) if pc.any(returned).as_py() else records


def _inferred(records: DataFrame, header: T.StructType) -> T.StructType:
    """``header`` with the types that Spark infers from all ``records``, which stay spread over their tasks."""
    # The first record says how many columns there are. An empty field in front keeps records of one blank field.
    first = records.sparkSession.range(1, numPartitions=1).select(F.lit("," * len(header)).alias("record"))
    texts = first.union(records.select(F.concat(F.lit(","), "record")))
    # The reader takes a Dataset of strings in Scala and Java only; an RDD from Python would copy each record twice.
    encoder = records.sparkSession._jvm.org.apache.spark.sql.Encoders.STRING()
    reader = records.sparkSession._jsparkSession.read().options(PARSING | {"inferSchema": "true"})
    found = T.StructType.fromJson(json.loads(reader.csv(getattr(texts._jdf, "as")(encoder)).schema().json())).fields[1:]
    return T.StructType([T.StructField(name, kind.dataType) for name, kind in zip(header.names, found)])


def read_csv_ranges(
    spark: SparkSession, path: str, range_bytes: int, schema: T.StructType | str | None = None, infer: bool = False
) -> DataFrame:
    """Read CSV files with a header row in ranges of about ``range_bytes``.

    Without ``schema``, every column is text, or has the type inferred from all rows if ``infer`` is on.
    Rows are those that a reader of whole files gives: fields keep blanks and line breaks, and empty
    fields are NULL. All passes but the last run at once. Lines must end in ``\\n`` or ``\\r\\n``.
    """
    infer = infer and schema is None
    if schema is None:
        header = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        schema = header.option("inferSchema", False).csv(path).schema
    # A session of its own, with the caller's settings, fixes the ranges for all passes.
    text = file_ranges(spark, range_bytes).read.option("lineSep", "\n").text(path)
    lines = text.select("value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))

    before = Window.partitionBy("file").orderBy("start")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    counts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    inside = F.coalesce(F.sum("quotes").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 1
    states = counts.select("file", "start", inside.alias("inside"), (F.sum("quotes").over(before) % 2 == 1).alias("open"))
    crossed = states.where("inside OR open").collect()
    opened = frozenset((row.file, row.start) for row in crossed if row.inside)

    # One row per range from here on: what crosses its ends, never its records. Most ranges end between two records.
    scratch_root(spark)
    cut = lines.where(F.col("start").isin(sorted({row.start for row in crossed})))
    ends = cut.mapInArrow(lambda batches: _range_ends(batches, opened), _ENDS).checkpoint()
    numbered = ends.withColumn("record", F.sum(F.col("tail").isNotNull().cast("int")).over(before))
    ended = F.col("record") - F.col("tail").isNotNull().cast("int")
    piece = lambda record, order, text, header: F.struct(record.alias("record"), F.lit(order).alias("order"), text.alias("text"), header.alias("header"))
    pieces = F.array(piece(ended, 0, F.col("head"), F.lit(False)), piece(F.col("record"), 1, F.col("tail"), F.col("header")))
    crossing = (
        numbered.select("file", "start", F.inline(pieces))
        .where("text IS NOT NULL")
        .groupBy("file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("start", "order", "text"))).alias("parts"), F.max("header").alias("header"))
        .where("NOT header")
        .select(F.array_join("parts.text", "\n").alias("record"))
    )

    def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joiner = None
        for place, found, quotes, new in _ranges(batches):
            if new:
                joiner = RecordJoiner(place in opened, place[1] == 0)
            yield pa.RecordBatch.from_arrays([_checked(joiner.add(found, quotes))], ["record"])

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_checked(batch.column(0))], ["record"])

    records = lines.mapInArrow(inner, "record string").union(crossing.mapInArrow(checked, "record string"))
    if infer:
        schema = _inferred(records, schema)
    parsed = records.select(F.from_csv("record", _ddl(schema), PARSING).alias("row")).select("row.*")
    # An empty table of the caller's session in front makes the result one of that session too.
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in parsed.schema)).union(parsed)


def _ddl(schema: T.StructType | str) -> str:
    return schema if isinstance(schema, str) else ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
