"""URL columns: site origin, host, product and company domains, profile slugs.

A URL has a scheme when it starts with a letter followed by letters, digits,
``+``, ``.`` or ``-`` and then ``://``. The host is what follows, up to the
first ``/``, ``?`` or ``#``, without credentials, which end at its last ``@``, and without a
``:port``. Origins and hosts are lower-cased. A URL without a scheme or host
gives NULL. This is a column expression, so it runs inside whole-stage codegen
and needs no per-row library.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchpulse.functions.text import replace_first

SCHEME_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
_ORIGIN_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#]*@)?([^/?#:@]+)"


def has_scheme(url: Column) -> Column:
    return F.coalesce(url.rlike(SCHEME_RE), F.lit(False))


def _group(url: Column, idx: int) -> Column:
    return F.nullif(F.regexp_extract(url, _ORIGIN_RE, idx), F.lit(""))


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL, NULL when there is none."""
    return F.lower(_group(url, 2))


def url_origin(url: Column) -> Column:
    """``scheme://host`` lower-cased, without credentials, port, path, query or fragment."""
    scheme, host = _group(url, 1), _group(url, 2)
    return F.when(scheme.isNotNull() & host.isNotNull(),
                  F.lower(F.concat(scheme, F.lit("://"), host)))


def site_host(url: Column) -> Column:
    """Lower-cased host of a URL whose scheme may be missing, without one leading ``www.``; NULL without a dot."""
    trimmed = F.regexp_replace(url, r"^\s+|\s+$", "")
    host = F.regexp_extract(trimmed, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?(?:[^/?#]*@)?([^/?#:@]+)", 1)
    host = F.regexp_replace(F.lower(host), r"^www\.", "")
    return F.when(F.contains(host, F.lit(".")), host)


def product_domain(product_url: Column) -> Column:
    """A product origin without a leading ``http://``/``https://`` and one leading ``www.``."""
    return F.regexp_replace(product_url, r"^(https?://)?(www\.)?", "")


def company_domain(company_url: Column) -> Column:
    """Lower-cased host of a company URL without one leading ``www.``; NULL without a scheme."""
    return F.regexp_replace(url_host(company_url), r"^www\.", "")


def profile_slug(link: Column, prefix: str) -> Column:
    """The link with the first occurrence of the profile prefix removed."""
    return replace_first(link, prefix)


def is_valid_slug(slug: Column) -> Column:
    """A slug names a profile page when it holds no ``/`` and no ``?``."""
    return slug.isNotNull() & ~slug.rlike(r"[/?]")
