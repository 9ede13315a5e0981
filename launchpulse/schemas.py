"""Schemas of the landed tables, of the JSON bodies they hold, and of job state.

Landed tables keep each response body as JSON text; only the fields a job
reads are declared in the body schemas and parsed with ``from_json``. A nested
object declared as ``string`` comes back as its JSON text, which is how the
product table keeps the hunter, screenshot and viewer documents.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# ---- landed tables -------------------------------------------------------
POST_POLLS = _struct(
    ("poll_seq", LongType()), ("day", DateType()),
    ("polled_at", TimestampType()), ("body", StringType()),
)
REDIRECTS = _struct(
    ("redirect_url", StringType()), ("location", StringType()),
    ("fetched_at", TimestampType()),
)
SEARCH_RESULTS = _struct(
    ("query", StringType()), ("searched_at", TimestampType()), ("body", StringType()),
)
SLUG_LOOKUPS = _struct(("slug", StringType()), ("body", StringType()))
STARTUPS = _struct(("startup_id", LongType()), ("body", StringType()))
STARTUP_ROLES = _struct(("startup_id", LongType()), ("body", StringType()))
PROFILES = _struct(("user_id", LongType()), ("body", StringType()))
SHORT_LINKS = _struct(("redirect_url", StringType()), ("short_url", StringType()))
SIGNUPS = _struct(("email", StringType()))
NOTIFICATIONS = _struct(("product_id", LongType()), ("num_votes", LongType()))

LANDED = {
    "post_polls": POST_POLLS,
    "redirects": REDIRECTS,
    "search_results": SEARCH_RESULTS,
    "slug_lookups": SLUG_LOOKUPS,
    "startups": STARTUPS,
    "startup_roles": STARTUP_ROLES,
    "profiles": PROFILES,
    "short_links": SHORT_LINKS,
    "signups": SIGNUPS,
    "notifications": NOTIFICATIONS,
}

# ---- JSON bodies -----------------------------------------------------------
POST = _struct(
    ("id", LongType()), ("name", StringType()), ("tagline", StringType()),
    ("created_at", StringType()), ("day", StringType()),
    ("discussion_url", StringType()), ("redirect_url", StringType()),
    ("screenshot_url", StringType()), ("current_user", StringType()),
    ("maker_inside", BooleanType()), ("user", StringType()),
    ("votes_count", LongType()), ("comments_count", LongType()),
)
POLL_BODY = _struct(("posts", ArrayType(POST)))
POST_IDS = _struct(("posts", ArrayType(_struct(("id", LongType())))))
HUNTER = _struct(("id", LongType()), ("name", StringType()))

SEARCH_BODY = _struct(("items", ArrayType(_struct(("link", StringType())))))
ENTITY_REF = _struct(("id", LongType()))
COMPANY_DOC = _struct(("id", LongType()), ("company_url", StringType()))
COMPANY_NAME = _struct(("id", LongType()), ("name", StringType()))
ROLE = _struct(
    ("id", LongType()), ("role", StringType()), ("user", _struct(("id", LongType()))),
)
ROLES_BODY = _struct(("startup_roles", ArrayType(ROLE)))
PROFILE_DOC = _struct(("id", LongType()), ("twitter_url", StringType()))

# ---- job state -------------------------------------------------------------
PRODUCTS = _struct(
    ("id", LongType()), ("name", StringType()), ("tagline", StringType()),
    ("created_at", TimestampType()), ("day", DateType()),
    ("discussion_url", StringType()), ("redirect_url", StringType()),
    ("product_url", StringType()), ("screenshot_url_json", StringType()),
    ("current_user_json", StringType()), ("maker_inside", BooleanType()),
    ("user_json", StringType()), ("first_seq", LongType()), ("first_pos", LongType()),
)
PRODUCT_COUNTS = _struct(
    ("id", LongType()), ("votes_count", LongType()), ("comments_count", LongType()),
    ("last_seq", LongType()), ("last_pos", LongType()),
)
ID_LEDGER = _struct(("id", LongType()))
COMPANIES = _struct(("id", LongType()), ("data", StringType()))
LINKS = _struct(("product_id", LongType()), ("al_company_id", LongType()))
STAKEHOLDERS = _struct(
    ("al_company_id", LongType()), ("user_id", LongType()),
    ("data", StringType()), ("twitter_handle", StringType()),
)
OUTBOX = _struct(
    ("product_id", LongType()), ("user_id", LongType()), ("tier", LongType()),
    ("votes_count", LongType()), ("handle", StringType()), ("message", StringType()),
    ("send_offset_s", LongType()),
)
ALERTS = _struct(
    ("product_id", LongType()), ("poll_seq", LongType()),
    ("tier", LongType()), ("votes_count", LongType()),
)

STATE = {
    "products": PRODUCTS,
    "product_counts": PRODUCT_COUNTS,
    "product_url_fetch_attempted": ID_LEDGER,
    "al_companies": COMPANIES,
    "product_al_company": LINKS,
    "al_company_stakeholders": STAKEHOLDERS,
    "al_company_stakeholders_fetch_attempted": ID_LEDGER,
    "notifications": NOTIFICATIONS,
}
