"""Hash digests for comparing sets without collecting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_digest(element: Column | str) -> Column:
    """Aggregate a group's elements into an order-independent 128-bit digest string.

    Partial aggregation runs before the shuffle, so sets can be any size. Elements must be unique within a group.
    """
    return F.concat_ws(
        " ", *(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), element))) for seed in range(2))
    )
