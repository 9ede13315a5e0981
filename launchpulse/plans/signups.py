"""Contact list from the signup log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Trims Unicode white space at both ends.
_TRIM_RE = r"(?U)^\s+|\s+$"
# Exactly one '@', something before it; after it a dotted part without white
# space that neither starts nor ends with a dot.
_VALID_RE = r"(?U)^[^@]+@(?!\.)[^@\s]*\.[^@\s]*(?<!\.)$"


def clean_contacts(entries: DataFrame) -> DataFrame:
    """Trimmed, lower-cased, valid addresses with how many entries clean to each."""
    cleaned = entries.select(F.lower(F.regexp_replace("email", _TRIM_RE, "")).alias("email"))
    return (cleaned.where(F.col("email").rlike(_VALID_RE))
            .groupBy("email").agg(F.count(F.lit(1)).alias("occurrences")))
