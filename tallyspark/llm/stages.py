"""Cutting the lineage of a job between its stages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import checkpoint_root


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and written to the shared checkpoint folder.

    Later stages read those files, so a lost executor never forces earlier
    stages to run again, and a frame that is used twice is computed once.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()
