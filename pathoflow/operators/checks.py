"""Join-cardinality and input checks that stop a job before it writes.

Checks aggregate by key first (map-side partial counts), so a hot key costs
one row per task.  An error names all offending keys: up to ``NAMED_KEYS`` in
its message, more in a table whose path and row count it gives.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathoflow.session import checkpoint_root

NAMED_KEYS = 20


class RepeatedKeyError(ValueError):
    """A key that must be unique occurs on more than one row."""

    def __init__(self, what: str, keys: list, count: int, path: str | None):
        self.keys, self.count, self.path = keys, count, path
        where = f", all listed in {path}; the first are" if path else ":"
        super().__init__(f"{what}: {count} repeated key(s){where} {keys}")


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring on two or more rows, with their row counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise ``RepeatedKeyError`` if any key repeats."""
    assert_none(repeated_keys(df, keys).select(*keys), what)


def assert_none(bad: DataFrame, what: str) -> None:
    """Raise ``RepeatedKeyError`` for the keys in ``bad``, if there are any."""
    first = [tuple(r) if len(r) > 1 else r[0] for r in bad.orderBy(*bad.columns).limit(NAMED_KEYS + 1).collect()]
    if len(first) <= NAMED_KEYS:
        if first:
            raise RepeatedKeyError(what, first, len(first), None)
        return
    path = f"{checkpoint_root(bad.sparkSession)}/repeated-keys-{uuid4()}"
    bad.write.parquet(path)
    raise RepeatedKeyError(what, first[:NAMED_KEYS], bad.sparkSession.read.parquet(path).count(), path)
