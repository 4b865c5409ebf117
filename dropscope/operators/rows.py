"""Row-selection building blocks: de-duplication and latest-row picks.

Both are grouped aggregations with map-side partial aggregation, so a key or
a group of copies that holds a large share of the rows is combined before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A source row is named by its file and line; rows equal in these columns are
# re-deliveries of the same record.
SOURCE_ROW = ("src_file", "src_line")


def distinct_source_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of each source row, projected to ``columns``.

    Copies of a source row are identical in every column, so a plain
    ``distinct`` over the projected columns (which must include the source
    file and line) keeps exactly one row per source row. Unlike a
    de-duplication on a key subset it needs no ``first()`` of the other
    columns, so it plans as a hash aggregate with map-side combining.
    """
    cols = list(columns) if columns is not None else df.columns
    missing = [c for c in SOURCE_ROW if c not in cols]
    if missing:
        raise ValueError(f"source-row columns missing from projection: {missing}")
    return df.select(*cols).distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   payload: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the payload of the row with the largest ``order``.

    ``order`` is compared lexicographically (later entries break ties). The
    pick is a ``max`` over a struct, an aggregate that combines partially on
    the map side.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(order_cols))]
    best = F.max(F.struct(*[c.alias(n) for c, n in zip(order_cols, names)],
                          *[F.col(p) for p in payload])).alias("_best")
    out = df.groupBy(*keys).agg(best, *extra_aggs)
    return out.select(*keys, *[F.col("_best." + p).alias(p) for p in payload],
                      *[a for a in out.columns if a not in (*keys, "_best")])
