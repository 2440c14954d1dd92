"""Seeded train / validation / test assignment with exact sizes.

``randomSplit`` gives inexact sizes that depend on partitioning.  Here the
samples are ordered by a hash of the seed and their key, and the places where
the order is cut decide the split.  The samples themselves never move: the keys
are counted by ranges of the hash until the range that holds a cut is small,
the sample at the cut is looked up there, and a comparison with it labels every
row.  The result depends only on the seed and the keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the hash that each count of ranges looks at.
RANGE_BITS = 10
#: Keys in one range that are sorted to find the one at a cut.
SORTED_KEYS = 10_000


def _order(keys: list[str], seed: int, salt: str) -> Column:
    return F.struct(F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(k) for k in keys]).alias("hash"), *keys)


def before_place(df: DataFrame, keys: list[str], place: int, seed: int, salt: str = "") -> Column:
    """Whether a row comes before the 0-based ``place`` in the order of ``xxhash64(seed, salt, keys)``, then the keys."""
    order = _order(keys, seed, salt)
    rest = df.select(order.alias("o")).select("o.*")
    for shift in range(64 - RANGE_BITS, -RANGE_BITS, -RANGE_BITS):
        part = F.shiftright("hash", max(shift, 0))
        for value, n in sorted(tuple(r) for r in rest.groupBy(part.alias("part")).count().collect()):
            if place < n:
                break
            place -= n
        else:
            return F.lit(True)
        rest = rest.filter(part == value)
        if n <= SORTED_KEYS:
            break
    cut = rest.orderBy("hash", *keys).offset(place).first()
    return order < F.struct(*[F.lit(cut[f.name]).cast(f.dataType).alias(f.name) for f in rest.schema])


def split_sizes(n: int, holdout: float = 0.3) -> tuple[int, int, int]:
    """(train, validation, test): holdout is ``ceil(holdout * n)``, validation half of it rounded down."""
    hold = math.ceil(round(holdout * n, 9))
    val = hold // 2
    return n - hold, val, hold - val


def split_samples(df: DataFrame, keys: list[str], seed: int = 42, holdout: float = 0.3, second: str = "shuffle") -> DataFrame:
    """Adds ``split`` in {train, validation, test} with exactly the seeded 70/15/15 sizes.

    The holdout is the last ``ceil(holdout * n)`` samples in hash order.
    ``second='shuffle'`` orders the holdout by a second hash before cutting it
    in half; ``second='position'`` cuts it in hash order.
    """
    train, val, _test = split_sizes(df.count(), holdout)
    in_train = before_place(df, keys, train, seed)
    if second == "shuffle":
        in_validation = before_place(df.filter(~in_train), keys, val, seed, salt="holdout")
    else:
        in_validation = before_place(df, keys, train + val, seed)
    return df.withColumn("split", F.when(in_train, "train").when(in_validation, "validation").otherwise("test"))
