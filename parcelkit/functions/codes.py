"""Code-to-label mapping as a native expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_codes(code: Column, labels: Mapping[object, str]) -> Column:
    """The label of each code; codes without a label, and null, give null.

    The mapping becomes a literal map looked up with ``try_element_at``, so
    it stays inside generated code and needs no join.
    """
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)
