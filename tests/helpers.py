from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def rows(df: DataFrame, columns: list[str] | None = None) -> Counter:
    """Multiset of a DataFrame's rows, timestamps as epoch microseconds."""
    if columns:
        df = df.select(*columns)
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return Counter(tuple(r) for r in df.select(*cols).collect())
