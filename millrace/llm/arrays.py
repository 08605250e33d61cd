"""Column expressions over arrays held in a row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def running_ends(lengths: Column) -> Column:
    """Running totals of an array of lengths, in blocks so that long arrays stay cheap."""
    def totals(values: Column) -> Column:
        zero = F.array(F.lit(0).cast("bigint"))
        return F.slice(F.aggregate(values, zero, lambda done, x: F.concat(
            done, F.array(F.element_at(done, -1) + x))), F.lit(2), F.greatest(F.size(values), F.lit(1)))
    block = 256
    starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(block))
    blocks = F.transform(starts, lambda at: F.named_struct(
        F.lit("ends"), totals(F.slice(lengths, at, F.lit(block))),
        F.lit("before"), F.aggregate(F.slice(lengths, F.lit(1), at - 1), F.lit(0).cast("bigint"), lambda a, x: a + x)))
    return F.flatten(F.transform(blocks, lambda b: F.transform(b["ends"], lambda end: end + b["before"])))
