"""Intermediate tables of corpus jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from attritionlab.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Later steps read the stored rows: a lost executor costs the tasks it was running, not the
    whole lineage, and nothing is computed twice.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
