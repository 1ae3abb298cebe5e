"""Bitmap encoding of time buckets, for queries that only check which buckets are present.

Grouping by ``bitmap_word_start`` and aggregating ``bit_or(bitmap_bit_mask)`` packs 64 consecutive
buckets into one bigint on the map side, reducing shuffled rows by a factor of up to 64.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bitwise_not,
    call_function,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
)

from perplake.functions.columns import ColumnOrName, as_column

_WORD_BITS = 64


def bitmap_word_start(bucket: Column) -> Column:
    """Return the first bucket index of the 64-bit word that contains ``bucket``."""
    return bucket - pmod(bucket, lit(_WORD_BITS))


def bitmap_bit_mask(bucket: Column) -> Column:
    """Return a mask with only this bucket's bit set."""
    offset = pmod(bucket, lit(_WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), offset)


def bitmap_to_buckets(word_start: ColumnOrName, mask: ColumnOrName) -> Column:
    """Decode a word's mask into an ascending array of bucket indices."""
    offsets = sequence(lit(0), lit(_WORD_BITS - 1))
    set_bit_offsets = F.filter(offsets, lambda offset: bit_get(mask, offset) == 1)
    return transform(set_bit_offsets, lambda offset: as_column(word_start) + offset)


def bitmap_to_runs(word_start: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return runs of consecutive set bits as an array of ``first`` and ``last`` bucket indices."""
    mask = as_column(mask)
    run_starts = mask.bitwiseAND(bitwise_not(shiftleft(mask, 1)))
    run_ends = mask.bitwiseAND(bitwise_not(shiftrightunsigned(mask, 1)))
    runs = arrays_zip(
        bitmap_to_buckets(word_start, run_starts),
        bitmap_to_buckets(word_start, run_ends),
    )
    return runs.cast("array<struct<first: bigint, last: bigint>>")
