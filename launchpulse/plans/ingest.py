"""Ingest: landed polls into the product, vote-count and URL-ledger tables.

For every post id the product row takes the fields of its first listing
(smallest ``poll_seq``; later renames are ignored, as an insert-if-absent
does), and the counts row takes the votes and comments of its latest listing
(largest ``poll_seq``, even when lower or NULL). Each product's redirect is
then resolved once against the landed redirect responses: the earliest
response's ``Location`` gives the product's site origin, and the product
enters the URL ledger so that a rerun skips it. A product whose redirect has
not landed stays pending and is retried by the next run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse import schemas as S
from launchpulse.functions.urls import url_origin
from launchpulse.operators.keyed import insert_if_absent, keep_latest, pending, update_from
from launchpulse.plans.observations import product_facts
from launchpulse.plans.state import StateDir
from launchpulse.sources.landed import redirect_locations

PRODUCT_COLUMNS = ["id", "name", "tagline", "created_at", "day", "discussion_url",
                   "redirect_url", "product_url", "votes_count", "comments_count",
                   "url_attempted"]


@dataclass
class IngestState:
    products: DataFrame
    counts: DataFrame
    url_ledger: DataFrame

    @classmethod
    def read(cls, state: StateDir) -> "IngestState":
        return cls(state.read("products"), state.read("product_counts"),
                   state.read("product_url_fetch_attempted"))

    def write(self, state: StateDir) -> "IngestState":
        return IngestState(state.write("products", self.products),
                           state.write("product_counts", self.counts),
                           state.write("product_url_fetch_attempted", self.url_ledger))


def resolve_urls(products: DataFrame, url_ledger: DataFrame, redirects: DataFrame):
    """Resolve the redirects of products not in the URL ledger.

    Returns ``(resolved, new_ids)``: the ``(id, product_url)`` updates and the
    ids to add to the ledger. A resolved product whose location has no scheme
    gets a NULL ``product_url`` and is still recorded as attempted.
    """
    todo = pending(products.select("id", "redirect_url"), url_ledger, "id")
    located = todo.join(redirect_locations(redirects), "redirect_url")
    resolved = located.select("id", url_origin(F.col("location")).alias("product_url"))
    return resolved, resolved.select("id")


def ingest(state: IngestState, polls: DataFrame, redirects: DataFrame,
           materialize=None) -> IngestState:
    """Apply one batch of landed polls (and the landed redirects) to the state.

    ``materialize`` (for example ``DataFrame.checkpoint``) is applied to the
    per-product summary of the batch, so the poll bodies are parsed once even
    though three tables are written from it.
    """
    facts = product_facts(polls)
    return ingest_facts(state, facts if materialize is None else materialize(facts), redirects)


def ingest_facts(state: IngestState, facts: DataFrame, redirects: DataFrame) -> IngestState:
    """Apply per-product summaries, as :func:`product_facts` gives them, to the state."""
    batch_products = facts.withColumn("product_url", F.lit(None).cast("string"))
    products = insert_if_absent(state.products, batch_products.select(*S.PRODUCTS.fieldNames()), "id")
    counts = keep_latest(state.counts, facts.select(*S.PRODUCT_COUNTS.fieldNames()), "id",
                         ["last_seq", F.lit(0) - F.col("last_pos")])
    resolved, new_ids = resolve_urls(products, state.url_ledger, redirects)
    products = update_from(products, resolved, "id", ["product_url"])
    ledger = state.url_ledger.unionByName(new_ids)
    return IngestState(products, counts, ledger)


def product_report(state: IngestState) -> DataFrame:
    """Products with their latest counts and whether their redirect was resolved."""
    attempted = state.url_ledger.select("id", F.lit(True).alias("_attempted"))
    return (state.products.join(state.counts.select("id", "votes_count", "comments_count"), "id", "left")
            .join(attempted, "id", "left")
            .withColumn("url_attempted", F.coalesce(F.col("_attempted"), F.lit(False)))
            .select(*PRODUCT_COLUMNS))


def ingest_changes(before: IngestState, after: IngestState) -> DataFrame:
    """Products that ``after`` adds to ``before`` (``is_new``) or whose counts, origin or URL attempt differ."""
    values = ["votes_count", "comments_count", "product_url", "url_attempted"]
    old = product_report(before).select("id", F.struct(*values).alias("_old"))
    now = product_report(after).select("id", *values).join(old, "id", "left")
    return (now.where(F.col("_old").isNull() | ~F.struct(*values).eqNullSafe(F.col("_old")))
            .select("id", F.col("_old").isNull().alias("is_new"), *values))


def empty_state(spark: SparkSession) -> IngestState:
    return IngestState(spark.createDataFrame([], S.PRODUCTS),
                       spark.createDataFrame([], S.PRODUCT_COUNTS),
                       spark.createDataFrame([], S.ID_LEDGER))


def ingest_all(spark: SparkSession, polls: DataFrame, redirects: DataFrame) -> IngestState:
    """Ingest every landed poll into empty state, without writing anything."""
    return ingest(empty_state(spark), polls, redirects)
