"""Finding rows by their keys without a shuffle of the large side."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def likely(rows: DataFrame, keys: DataFrame, key: str, slots: int = 1 << 24) -> DataFrame:
    """`rows` with ``_likely``: false for those whose `key` certainly isn't in `keys`.

    A bitmap of the hashed keys goes to every task, so no row is shuffled.  It has
    `slots` / 64 rows at most, whatever the input, and can be broadcast safely."""
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    word, bit = "shiftright(_slot, 6)", "cast(_slot & 63 as int)"
    bits = (keys.select(slot.alias("_slot")).groupBy(F.expr(word).alias("_word"))
            .agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits")))
    return (rows.withColumn("_slot", slot).withColumn("_word", F.expr(word))
            .join(F.broadcast(bits), "_word", "left")
            .select(*rows.columns, F.expr(f"coalesce(shiftrightunsigned(_bits, {bit}) & 1 = 1, false)").alias("_likely")))
