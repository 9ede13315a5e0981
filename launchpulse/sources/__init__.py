"""Sources and sinks: landed tables, parsed feeds, the outbox and the signup log."""

from launchpulse.sources.landed import (
    LandedTables,
    poll_posts,
    read_landed,
    redirect_locations,
)

__all__ = ["LandedTables", "poll_posts", "read_landed", "redirect_locations"]
