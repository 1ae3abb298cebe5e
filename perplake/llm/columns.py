"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, xxhash64

from perplake.functions.columns import ColumnOrName


def fingerprint(value: ColumnOrName) -> Column:
    """Return a 128-bit hash of a value. A 64-bit hash is likely to collide at a few billion values."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
