"""Column expressions over arrays and spans. All of them run in the JVM."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"], F.lit(""))


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of ``text``, for use as a join key."""
    return F.unhex(F.sha2(text, 256))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    selected = (name for name in df.columns if name.lower() not in excluded)
    return [df["`" + name.replace("`", "``") + "`"] for name in selected]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any with the same name.

    A generator expression ensures the struct is evaluated once per row. A plain projection
    would be inlined into every downstream filter that references one of its fields.
    """
    fields = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_lit(values: Sequence[int]) -> Column:
    """Build a large array literal, sent as a single JSON string that the optimizer parses once."""
    return F.from_json(
        F.lit(json.dumps(list(values), separators=(",", ":"))), "array<long>"
    )


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Return the integer sum of ``func`` applied to each array element."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + func(x))


def prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of an integer array in O(log n) passes."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans.

    Starts and ends are sorted independently. A merged span ends wherever the next start is
    greater than the current end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        run_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        run_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(run_starts, run_ends, span)

    return let(
        F.sort_array(spans["start"]),
        lambda starts: let(
            F.sort_array(spans["end"]), lambda ends: merge(starts, ends)
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return total(spans, lambda s: s["end"] - s["start"])


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each of the sorted, disjoint UTF-8 byte spans in ``text`` with ``replacement``."""

    def splice(data: Column, ranges: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), ranges["end"])
        ends = F.concat(ranges["start"], F.array(F.length(data)))
        segments = F.zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return F.array_join(segments, replacement)

    return let(
        text.cast("binary"),
        lambda data: let(spans, lambda ranges: splice(data, ranges)),
    )
