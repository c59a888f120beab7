"""The duplicate-parcel report against a pandas brute force on the odd tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

from parcelkit.plans import reports
from parcelkit.sources.tables import table_path


def test_duplicate_parcel_report(spark, odd_dir):
    got = reports.duplicate_parcel_report_job(spark, odd_dir).toPandas().set_index("parcelid")
    raw = pd.read_parquet(table_path(odd_dir, "properties_2017"))
    cols = [c for c in raw.columns if c not in ("id", "parcelid")]
    want = {}
    for pid, rows in raw.groupby("parcelid"):
        if len(rows) < 2:
            continue
        differing = []
        for c in cols:
            v = rows[c]
            missing = v.isna()
            if missing.any() and not missing.all():
                differing.append(c)
            elif not missing.any() and v.nunique() > 1:
                differing.append(c)
        want[pid] = (len(rows), rows.id.min(), rows.id.max(), differing)
    assert set(got.index) == set(want)
    for pid, (n, lo, hi, diff) in want.items():
        row = got.loc[pid]
        assert (row.n_rows, row.first_id, row.last_id) == (n, lo, hi)
        assert list(row.differing_columns) == diff, pid
    assert np.all(got.n_rows >= 2)
