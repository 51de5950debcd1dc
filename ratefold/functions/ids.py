"""Identifier normalisation shared by both tracks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A group id written as digits, a point and digits, e.g. 121.10.
DECIMAL_LIKE_ID = r"^[0-9]+[.][0-9]+$"


def canonical_id(text: Column) -> Column:
    """Canonical provider group id.

    Group ids look like decimals and are written with or without trailing
    zeros ('121.10' and '121.1' are the same group, '12.000' is '12').  Ids
    that are digits, a point and digits lose trailing zeros, then the point
    if nothing follows it; any other text is kept as it is.  The value never
    goes through a floating type, so long ids keep every digit.
    """
    stripped = F.regexp_replace(F.regexp_replace(text, "0+$", ""), "[.]$", "")
    return F.when(text.rlike(DECIMAL_LIKE_ID), stripped).otherwise(text)
