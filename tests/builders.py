"""Small landed tables built by the tests. All names, hosts and handles are made up."""

import json
from datetime import datetime, timedelta, timezone

from launchpulse import schemas as S

T0 = datetime(2024, 11, 5, 17, 0, tzinfo=timezone.utc)


def post(pid, votes, name="App", created=T0, redirect=None, comments=0, user_id=1, maker=True):
    return {"id": pid, "name": name, "tagline": "t", "created_at": created.isoformat().replace("+00:00", "Z"),
            "day": str(created.date()), "discussion_url": f"https://launches.example/p/{pid}",
            "redirect_url": redirect or f"https://launches.example/r/{pid}",
            "screenshot_url": {"300px": "x"}, "current_user": {}, "maker_inside": maker,
            "user": {"id": user_id, "name": f"hunter {user_id}"}, "votes_count": votes,
            "comments_count": comments}


def polls_df(spark, polls):
    """``polls``: list of (poll_seq, [posts] or raw body text)."""
    rows = []
    for seq, posts in polls:
        body = posts if isinstance(posts, str) or posts is None else json.dumps({"posts": posts})
        rows.append((seq, T0.date(), T0 + timedelta(minutes=seq), body))
    return spark.createDataFrame(rows, S.POST_POLLS)


def table(spark, name, rows):
    return spark.createDataFrame(rows, S.LANDED[name])
