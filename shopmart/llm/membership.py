"""Finding the rows that a join can match before it moves them, for rows with long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Places in the bitmap for every key.
PLACES = 8


def possible_matches(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """All rows whose column ``name`` stands in ``keys``, and about one in ``PLACES`` of the others.

    Rows stay where they are: every task gets a bitmap of the keys' hashes, a byte or two
    per key. ``keys`` has the column ``name``, too, without repeats, and is read twice.
    """
    places = PLACES * max(keys.count(), 4096)
    place = F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(places)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = keys.where(F.col(name).isNotNull()).groupBy(part.alias("_part")).agg(
        F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.where(F.col(name).isNotNull()).withColumn("_part", part).join(F.broadcast(maps), "_part")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))
