"""The visitor hash of the hourly visitor bitmap.

``h`` starts at 0 and for each character ``c`` of the decimal user id becomes
``(5 * h + code point of c) mod 2^29``.  Taking the modulus at every step equals the
bit mask over 32-bit overflow, and never overflows a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_BITS = 29
BITMAP_SIZE = 1 << BITMAP_BITS  # 2^29 positions, 64 MiB as a bit set


def visitor_hash(user_id: Column | str, multiplier: int = 5,
                 modulus: int = BITMAP_SIZE) -> Column:
    text = (F.col(user_id) if isinstance(user_id, str) else user_id).cast("string")
    return F.aggregate(
        F.split(text, ""), F.lit(0).cast("long"),
        lambda h, ch: F.pmod(h * F.lit(multiplier) + F.ascii(ch), F.lit(modulus)))
