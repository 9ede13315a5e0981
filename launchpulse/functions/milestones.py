"""Milestone tier, template choice and message rendering as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def milestone_tier(votes: Column, thresholds) -> Column:
    """Largest threshold strictly below ``votes``; NULL when none is (or votes is NULL)."""
    expr = None
    for t in sorted(thresholds, reverse=True):
        expr = (F.when(votes > F.lit(t), F.lit(t).cast("bigint")) if expr is None
                else expr.when(votes > F.lit(t), F.lit(t).cast("bigint")))
    return expr


def template_index(product_id: Column, tier: Column, handle: Column, n: Column | int) -> Column:
    """Deterministic choice among ``n`` templates from (product, tier, handle).

    The first 8 hex digits of an MD5 of ``product_id:tier:handle`` modulo ``n``:
    stable on retries and repartitioning, and reproducible in SQL engines.
    """
    digest = F.md5(F.concat_ws(":", product_id.cast("string"), tier.cast("string"), handle))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), n if isinstance(n, Column) else F.lit(n))


def _render(template: str, values: dict) -> Column:
    parts = []
    for literal, field, _spec, _conv in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is not None:
            parts.append(values[field])
    return F.concat(*parts)


def render_message(templates: dict, tier: Column, idx: Column, handle: Column,
                   name: Column, url: Column) -> Column:
    """Fill the chosen template of the tier.

    Values are concatenated, not substituted, so text inside a product name
    (``$$``, placeholders) is emitted as given. A NULL name renders as empty text.
    """
    values = {"handle": handle, "name": F.coalesce(name, F.lit("")), "url": url}
    expr = None
    for t, choices in templates.items():
        for i, tpl in enumerate(choices):
            cond = (tier == F.lit(t)) & (idx == F.lit(i))
            out = _render(tpl, values)
            expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return expr
