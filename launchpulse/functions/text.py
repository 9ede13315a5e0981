"""String helpers that replace only the first match, as a single-replacement
string API does. Spark's ``replace`` and ``regexp_replace`` replace every match,
so the pattern is anchored at the start with a lazy prefix: it can match once.
Each helper references its input once, so chained calls stay small
expressions inside whole-stage codegen."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote(literal: str) -> str:
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def replace_first(col: Column, literal: str) -> Column:
    """Remove the first occurrence of ``literal`` in ``col`` (NULL stays NULL)."""
    return F.regexp_replace(col, "(?s)^(.*?)" + _quote(literal), "$1")


def replace_first_run(col: Column, chars: str) -> Column:
    """Remove the first run of any of ``chars`` (a maximal sequence of them)."""
    cls = "".join("\\" + c for c in chars)
    return F.regexp_replace(col, f"^([^{cls}]*)[{cls}]+", "$1")
