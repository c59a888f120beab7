"""Builders of plain-SQL text (DuckDB dialect) shared by the jobs' reference statements."""

from __future__ import annotations

from collections.abc import Sequence


def long_clean(cols: Sequence[str], source: str = "clean") -> str:
    """``(col, x, parcelid)`` rows, one per column and row of ``source``."""
    return " UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS x, parcelid FROM {source}" for c in cols)


def histogram_sql(source: str, cols, bins: int, with_column: bool = True) -> str:
    """Equal-width bins over each column's range, every bin listed, over the rows of ``source``."""
    colsel = 'col AS "column", ' if with_column else ""
    return (
        f"long AS ({long_clean(cols, source)}), "
        "r0 AS (SELECT col, min(x) AS lo0, max(x) AS hi0 FROM long WHERE x IS NOT NULL GROUP BY col), "
        "r AS (SELECT col, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS a, "
        "CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS b FROM r0), "
        f"binned AS (SELECT col, CAST(least({bins}, floor({bins} * (x - a) / (b - a)) + 1) AS INT) AS bin "
        "FROM long JOIN r USING (col) WHERE x IS NOT NULL), "
        "c AS (SELECT col, bin, count(*) AS n FROM binned GROUP BY col, bin), "
        f"grid AS (SELECT col, a, b, CAST(unnest(range(1, {bins + 1})) AS INT) AS bin FROM r) "
        f"SELECT {colsel}grid.bin AS bin, a + (grid.bin - 1) * (b - a) / {bins} AS lo, a + grid.bin * (b - a) / {bins} AS hi, "
        "coalesce(c.n, 0) AS count FROM grid LEFT JOIN c USING (col, bin)"
    )
