"""Column functions: native Spark expressions applied to whole tables."""

from launchpulse.functions.handles import normalize_handle
from launchpulse.functions.milestones import milestone_tier, render_message, template_index
from launchpulse.functions.text import replace_first, replace_first_run
from launchpulse.functions.timecols import (
    local_date,
    local_day_start,
    local_hour,
    parse_instant,
)
from launchpulse.functions.urls import (
    company_domain,
    has_scheme,
    product_domain,
    profile_slug,
    url_host,
    url_origin,
)

__all__ = [
    "company_domain", "has_scheme", "local_date", "local_day_start", "local_hour",
    "milestone_tier", "normalize_handle", "parse_instant", "product_domain",
    "profile_slug", "render_message", "replace_first", "replace_first_run",
    "template_index", "url_host", "url_origin",
]
