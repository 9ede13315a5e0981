"""Parameters a user of the alerting jobs may want to change.

Everything that used to be a hard-coded constant of the alerting rules lives
here as a keyword of :class:`AlertRules` so that jobs, reports and tests share
one definition.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Vote milestones; a launch is "past" a milestone when its votes are strictly above it.
DEFAULT_THRESHOLDS = (50, 100, 200)

# Roles whose holders are told about a milestone; compared exactly (case and spaces matter).
DEFAULT_KEPT_ROLES = ("founder", "advisor", "board_member", "past_investor")

# Message templates per milestone. Placeholders: {handle}, {name}, {url}.
# Every template starts with the recipient's handle so the message addresses them.
DEFAULT_TEMPLATES = {
    50: (
        "@{handle} {name} is picking up {url}",
        "@{handle} Good start for {name} {url}",
        "@{handle} {name} passed 50 votes {url}",
        "@{handle} See {url} about {name}",
    ),
    100: (
        "@{handle} {name} is climbing {url}",
        "@{handle} Well done {name} {url}",
        "@{handle} {name} passed 100 votes {url}",
        "@{handle} {url} shows {name} rising",
    ),
    200: (
        "@{handle} {name} is soaring {url}",
        "@{handle} Great day for {name} {url}",
        "@{handle} {name} passed 200 votes {url}",
        "@{handle} {url} puts {name} ahead",
    ),
}

# The instant the example reports and jobs are evaluated at.
DEFAULT_AS_OF = datetime(2024, 11, 5, 20, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class AlertRules:
    """Rules shared by the ingest, matching, stakeholder and notify jobs."""

    thresholds: tuple = DEFAULT_THRESHOLDS
    local_tz: str = "America/Los_Angeles"
    profile_prefix: str = "https://angel.example/"
    social_host: str = "twitter.example"
    kept_roles: tuple = DEFAULT_KEPT_ROLES
    send_interval_s: int = 10
    templates: dict = field(default_factory=lambda: dict(DEFAULT_TEMPLATES))


DEFAULT_RULES = AlertRules()
