"""Prefix scans over rows ordered inside a group (for example, lines of a file).

A window partitioned by the whole group would sort an entire file in one task.
Here each group is cut into chunks of bounded size: the scan runs inside each
chunk, a small per-chunk summary is scanned across chunks, and the two are
joined back.  The big data is shuffled once by (group, chunk); the summary has
one row per chunk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SEQ = "__scan_seq"


def _names(cols: Sequence[str]) -> list[str]:
    return list(cols)


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    chunk: str,
    order: Sequence[str],
    values: Mapping[str, Column],
    inclusive: bool = False,
) -> DataFrame:
    """Add, for each ``name: value``, the sum of ``value`` over earlier rows of the group.

    ``inclusive`` also counts the current row.  Rows are ordered by ``order``
    within ``group``; ``chunk`` must not decrease along that order.
    """
    group = _names(group)
    keys = group + [chunk]
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)
    local_w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*frame)
    tmp = {n: f"__v_{n}" for n in values}
    out = df.select("*", *[v.alias(tmp[n]) for n, v in values.items()])
    out = out.select(
        "*", *[F.coalesce(F.sum(tmp[n]).over(local_w), F.lit(0)).alias(f"__l_{n}") for n in values]
    )
    totals = out.groupBy(*keys).agg(*[F.sum(tmp[n]).alias(f"__t_{n}") for n in values])
    across = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, *[F.coalesce(F.sum(f"__t_{n}").over(across), F.lit(0)).alias(f"__o_{n}") for n in values]
    )
    out = out.join(offsets, keys, "inner")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"__l_{n}") + F.col(f"__o_{n}")).alias(n) for n in values],
    )


def carry_forward(
    df: DataFrame,
    group: Sequence[str],
    chunk: str,
    order: Sequence[str],
    values: Mapping[str, Column],
    inclusive: bool = False,
) -> DataFrame:
    """Add, for each ``name: value``, the last non-null ``value`` of earlier rows.

    ``inclusive`` lets the current row's own value count.  NULL when no earlier
    row of the group has a value.
    """
    group = _names(group)
    keys = group + [chunk]
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)
    local_w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*frame)
    tmp = {n: f"__v_{n}" for n in values}
    order_struct = F.struct(*[F.col(c) for c in order])
    out = df.select("*", *[v.alias(tmp[n]) for n, v in values.items()])
    out = out.select(
        "*", *[F.last(tmp[n], ignorenulls=True).over(local_w).alias(f"__l_{n}") for n in values]
    )
    tails = out.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col(tmp[n]).isNotNull(), F.struct(order_struct.alias("o"), F.col(tmp[n]).alias("v"))))
            .getField("v")
            .alias(f"__t_{n}")
            for n in values
        ]
    )
    across = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carries = tails.select(
        *keys, *[F.last(f"__t_{n}", ignorenulls=True).over(across).alias(f"__c_{n}") for n in values]
    )
    out = out.join(carries, keys, "inner")
    return out.select(
        *[c for c in df.columns],
        *[F.coalesce(F.col(f"__l_{n}"), F.col(f"__c_{n}")).alias(n) for n in values],
    )
