"""Social handle cleanup as the stakeholder job applies it.

The cleanup is deliberately partial and is kept as the alerting rules define
it: it removes the first ``https://``, the first ``http://``, the first
``www.<host>/``, the first ``<host>/`` and then the first run of ``?``, ``!``,
``/`` and ``#`` characters. ``.../#!/ann/`` gives ``ann/``, ``.../ann?lang=en``
gives ``annlang=en`` and ``@ann`` stays. An empty result is NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchpulse.functions.text import replace_first, replace_first_run


def normalize_handle(url: Column, host: str = "twitter.example") -> Column:
    h = replace_first(url, "https://")
    h = replace_first(h, "http://")
    h = replace_first(h, f"www.{host}/")
    h = replace_first(h, f"{host}/")
    h = replace_first_run(h, "?!/#")
    return F.nullif(h, F.lit(""))


def is_plain_handle(handle: Column) -> Column:
    """True when the handle is only ASCII letters, digits and ``_``; NULL for NULL."""
    return F.when(handle.isNotNull(), handle.rlike(r"^[A-Za-z0-9_]+$"))
