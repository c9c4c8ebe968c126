"""String normalization, matching, concatenation and masking."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "***"

# Defined as SQL so views can reuse it. Null names become empty strings; the space is always kept.
FULL_NAME = "coalesce(first_name, '') || ' ' || coalesce(last_name, '')"


def folded(text: Column | str) -> Column:
    """Normalize text for matching by trimming spaces and lowercasing."""
    return F.lower(F.trim(text))


def is_one_of(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether the trimmed text is in ``values``, ignoring case. Null returns false."""
    return F.coalesce(
        folded(text).isin([value.lower() for value in values]), F.lit(False)
    )


def masked_email(email: Column | str) -> Column:
    """Mask an email's local part, or the whole value if it is malformed. Nulls are preserved."""
    normalized = folded(email)
    masked = F.concat(F.lit(f"{MASK}@"), F.substring_index(normalized, "@", -1))
    return F.when(normalized.rlike(r"^[^@]+@[^@]+\z"), masked).when(
        normalized.isNotNull(), MASK
    )
