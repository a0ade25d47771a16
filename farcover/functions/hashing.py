"""The seeded point hash that decides shards and the order within them.

h(id) is the first 15 hexadecimal digits of md5('<seed>:<id>'), read as a
non-negative bigint (60 bits, so it never overflows).  It depends only on the
id and the seed, never on input order or partitioning, which makes shard
assignment and every "earliest" tie-break repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def point_hash(id_col: Column, seed: int | Column = DEFAULT_SEED) -> Column:
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(int(seed)))
    digest = F.md5(F.concat(seed_text, F.lit(":"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def shard_of(h: Column, num_shards: int | Column) -> Column:
    n = num_shards if isinstance(num_shards, Column) else F.lit(int(num_shards))
    return F.pmod(h, n.cast("bigint")).cast("int")
