"""Surrogate keys.

``hash_key`` gives a repeatable id from several columns: the lower-case hex
SHA-256 of the UTF-8 text that joins the non-null parts with ``,``. Numbers
are written as Spark casts them to text (shortest round-trip digits for
ordinary magnitudes, ``NaN`` for NaN). Null parts are skipped, so the id is
never null and rows whose parts are all null share the hash of ``''``.

Skipping nulls and joining with a separator that may occur in the parts
means different rows can share an id: ``('a', NULL, '1')`` and
``('a', '1', NULL)``, or ``('a,b', 'c')`` and ``('a', 'b,c')``. Pass
``strict=True`` to encode each part as ``<length>:<text>`` (``-`` for null),
which keeps such rows apart at the cost of ids that differ from the plain
form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def hash_key(*parts: Column | str, strict: bool = False) -> Column:
    """SHA-256 hex id over ``parts`` (see the module notes on collisions)."""
    if not parts:
        raise ValueError("hash_key needs at least one column")
    if strict:
        enc = [
            F.when(_text(p).isNull(), F.lit("-")).otherwise(
                F.concat(F.length(_text(p)).cast("string"), F.lit(":"), _text(p))
            )
            for p in parts
        ]
        return F.sha2(F.concat_ws(",", *enc), 256)
    return F.sha2(F.concat_ws(",", *[_text(p) for p in parts]), 256)
