"""Row and cell predicates for data-quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = "Unknown"
CURRENCY_PREFIX = "$"


def is_dirty_cell(c: Column) -> Column:
    """A cell is dirty when it equals 'Unknown', equals '' or starts with '$'.
    Case-sensitive, no trimming; NULL is not dirty (the result is false)."""
    return F.coalesce((c == PLACEHOLDER) | (c == "") | c.startswith(CURRENCY_PREFIX), F.lit(False))


def any_dirty(columns: Sequence[str]) -> Column:
    """True if any of ``columns`` holds a dirty cell."""
    flags = [is_dirty_cell(F.col(c)) for c in columns]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out
