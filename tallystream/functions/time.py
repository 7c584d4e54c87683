"""Time helpers in epoch milliseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated to whole milliseconds."""
    return F.unix_millis(ts)


def arrival_batch_ms(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` holding ``ts``, in epoch ms from 1970-01-01 UTC."""
    if seconds <= 0:
        raise ValueError("window length must be positive")
    ms = epoch_ms(ts)
    return ms - F.pmod(ms, F.lit(seconds * 1000))
