"""Stable identifiers.

A re-run must produce the same ids, so ids are digests of stable inputs rather
than random GUIDs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guid_from(namespace: str, *parts) -> Column:
    """A GUID-form text (8-4-4-4-12 hex digits) from the MD5 of the parts."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.md5(F.concat_ws("\u001f", F.lit(namespace), *[c.cast("string") for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def md5_partition(key, n: int) -> Column:
    """Partition of a key: first 8 hex digits of MD5(key), unsigned, modulo ``n``."""
    k = F.col(key) if isinstance(key, str) else key
    head = F.conv(F.substring(F.md5(k), 1, 8), 16, 10).cast("long")
    return F.when(k.isNotNull(), F.pmod(head, F.lit(int(n))).cast("int"))
