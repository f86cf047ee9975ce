"""User code over whole event-time windows.

``process_windows`` assigns every row to its tumbling window, then hands each (key, window) group
to a user function together with the window bounds, as a window process function does.  A group
is bounded by the window length, so no key's whole history is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def process_windows(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size: str,
    fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame],
    output_ddl: str,
) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` for every key and tumbling window."""
    keys = list(keys)
    staged = df.withColumn("window_start", F.window(ts, size).start).withColumn("window_end", F.window(ts, size).end)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = tuple(pdf[k].iloc[0] for k in keys)
        return fn(key, pdf["window_start"].iloc[0], pdf["window_end"].iloc[0], pdf)

    return staged.groupBy(*keys, "window_start", "window_end").applyInPandas(run, output_ddl)
