"""Running band histogram over clicks arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.operators.clicks import count_by_band


def running_band_counts(clicks: DataFrame, time_col: str = "time_text") -> DataFrame:
    """Streaming aggregate: clicks per band so far, to be emitted in complete mode.

    The state holds at most four rows (one per band), whatever the volume.
    """
    return count_by_band(clicks, time_col=time_col, sort=False)
