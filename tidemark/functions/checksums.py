"""Order-independent checksums computed as the XOR of 256-bit digests.

Each digest is split into four 64-bit columns so Spark's built-in ``bit_xor`` can partially
aggregate before the shuffle. XOR is its own inverse, so a digest included twice cancels out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import ColumnOrName

CHECKSUM_COLUMNS = ("lane_0", "lane_1", "lane_2", "lane_3")


def split_digest(digest: ColumnOrName) -> list[Column]:
    """Split a 32-byte digest into `CHECKSUM_COLUMNS`, most significant first."""
    return [
        F.conv(F.hex(F.substring(digest, 8 * index + 1, 8)), 16, -10)
        .cast("long")
        .alias(name)
        for index, name in enumerate(CHECKSUM_COLUMNS)
    ]


def xor_checksum_columns() -> list[Column]:
    """Return an XOR aggregate expression for each of the `CHECKSUM_COLUMNS`."""
    return [F.bit_xor(name).alias(name) for name in CHECKSUM_COLUMNS]


def checksum_to_hex() -> Column:
    """Combine `CHECKSUM_COLUMNS` into one hex string in the same format as `digest_to_hex`."""
    return _trimmed_hex(
        F.concat(*[F.lpad(F.hex(name), 16, "0") for name in CHECKSUM_COLUMNS])
    )


def digest_to_hex(digest: ColumnOrName) -> Column:
    """Format a digest as lowercase hex without leading zeros, or ``0`` if it is all zeros."""
    return _trimmed_hex(F.hex(digest))


def _trimmed_hex(digits: Column) -> Column:
    return F.regexp_replace(F.lower(digits), "^0+(?=.)", "")
