"""Company matching: link each product to the company behind its site.

For a product's site origin the landed search response lists result links,
best first. The first link that is a profile page (the link minus the
profile prefix holds no ``/`` and no ``?``) names a slug; the slug lookup
gives an entity id, and the company document of that id is accepted only
when its web domain equals the product's domain. Only the first profile
link is tried. A product gets a link row once a decision is possible: the
company id on a match, NULL on a miss. While a response it depends on has not
landed, the product stays pending and is retried by the next run.

Every decision depends only on the product's origin, so it is made once per
distinct origin and joined back to the products. Many products share an
origin (marketplaces), so that join salts hot origins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse import schemas as S
from launchpulse.config import DEFAULT_RULES, AlertRules
from launchpulse.functions.urls import company_domain, has_scheme, is_valid_slug, product_domain, profile_slug, site_host
from launchpulse.operators.keyed import pending, upsert
from launchpulse.operators.similarity import similar_texts
from launchpulse.operators.skew import split_join
from launchpulse.plans.state import StateDir
from launchpulse.sources.landed import company_docs, entity_refs, search_items

PENDING_STAGES = ("url_pending", "search_pending", "slug_pending", "company_pending")
MISS_STAGES = ("no_url", "no_results", "no_profile_link", "slug_not_found",
               "bad_company", "domain_mismatch")
FIRST_LINK_MISSES = ("slug_not_found", "bad_company", "domain_mismatch")


def profile_links(search_results: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Every valid profile link of every search response: ``(query, rank, slug)``."""
    items = search_items(search_results)
    links = items.select("query", F.posexplode_outer("items").alias("rank", "item"))
    slug = profile_slug(F.col("item.link"), rules.profile_prefix)
    return (links.select("query", F.col("rank").cast("int").alias("rank"), slug.alias("slug"))
            .where(is_valid_slug(F.col("slug"))))


def resolve_slugs(links: DataFrame, slug_lookups: DataFrame, startups: DataFrame) -> DataFrame:
    """Follow each link's slug to its company document, keeping what is missing.

    Adds ``slug_landed``, ``entity_id``, ``company_landed``, ``doc_id``,
    ``company_url`` and ``data`` (the document).
    """
    refs = entity_refs(slug_lookups).withColumn("slug_landed", F.lit(True))
    docs = company_docs(startups).withColumn("company_landed", F.lit(True))
    return (links.join(refs, "slug", "left")
            .join(docs, F.col("entity_id") == F.col("startup_id"), "left")
            .drop("startup_id"))


def _company_stage(product_url: F.Column) -> F.Column:
    """Stage reached once a first valid link is known (columns of :func:`resolve_slugs`)."""
    good_doc = (F.col("doc_id").isNotNull() & (F.col("doc_id") != 0)
                & has_scheme(F.col("company_url")))
    return (F.when(F.col("slug_landed").isNull(), "slug_pending")
            .when(F.col("entity_id").isNull() | (F.col("entity_id") == 0), "slug_not_found")
            .when(F.col("company_landed").isNull(), "company_pending")
            .when(~good_doc, "bad_company")
            .when(F.coalesce(product_domain(product_url) == company_domain(F.col("company_url")),
                             F.lit(False)), "matched")
            .otherwise("domain_mismatch"))


def origin_decisions(origins: DataFrame, search_results: DataFrame, slug_lookups: DataFrame,
                     startups: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Matching decision per distinct origin.

    ``origins`` has a ``product_url`` column with distinct, non-NULL values.
    Returns ``(product_url, stage, al_company_id, data, waits_for)``; the last is the
    key of the lookup that a pending decision waits for.
    """
    searched = search_items(search_results).select(
        F.col("query").alias("product_url"), "items", F.lit(True).alias("searched"))
    first = (profile_links(search_results, rules).groupBy("query")
             .agg(F.min_by("slug", "rank").alias("slug"))
             .withColumnRenamed("query", "product_url"))
    base = origins.join(searched, "product_url", "left").join(first, "product_url", "left")
    resolved = resolve_slugs(base, slug_lookups, startups)
    stage = (F.when(F.col("searched").isNull(), "search_pending")
             .when(F.col("items").isNull() | (F.size("items") == 0), "no_results")
             .when(F.col("slug").isNull(), "no_profile_link")
             .otherwise(_company_stage(F.col("product_url"))))
    return resolved.select(
        "product_url", stage.alias("stage"),
        F.when(stage == "matched", F.col("entity_id")).alias("al_company_id"),
        F.when(stage == "matched", F.col("data")).alias("data"),
        F.when(stage == "search_pending", F.col("product_url")).when(stage == "slug_pending", F.col("slug"))
        .when(stage == "company_pending", F.col("entity_id").cast("string")).alias("waits_for"),
    )


def product_stages(products: DataFrame, search_results: DataFrame, slug_lookups: DataFrame,
                   startups: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Where matching stands for each product: ``(product_id, product_url, stage, al_company_id, data)``.

    ``products`` needs ``id``, ``product_url`` and ``url_attempted``.
    """
    origins = products.where(F.col("product_url").isNotNull()).select("product_url").distinct()
    decisions = origin_decisions(origins, search_results, slug_lookups, startups, rules)
    joined = split_join(products.select("id", "product_url", "url_attempted"), decisions,
                          "product_url", "left")
    stage = (F.when(~F.col("url_attempted"), "url_pending")
             .when(F.col("product_url").isNull(), "no_url")
             .otherwise(F.col("stage")))
    return joined.select(
        F.col("id").alias("product_id"), "product_url", stage.alias("stage"),
        "al_company_id", "data",
    )


@dataclass
class MatchState:
    links: DataFrame
    companies: DataFrame

    @classmethod
    def read(cls, state: StateDir) -> "MatchState":
        return cls(state.read("product_al_company"), state.read("al_companies"))

    def write(self, state: StateDir) -> "MatchState":
        return MatchState(state.write("product_al_company", self.links),
                          state.write("al_companies", self.companies))


def match(state: MatchState, products: DataFrame, search_results: DataFrame,
          slug_lookups: DataFrame, startups: DataFrame,
          rules: AlertRules = DEFAULT_RULES, materialize=None) -> MatchState:
    """Link every product that has no link row yet and whose decision is possible.

    ``materialize`` is applied to the decided products, from which both the
    link and the company tables are written.
    """
    queue = pending(products, state.links, "id", "product_id")
    decided = (product_stages(queue, search_results, slug_lookups, startups, rules)
               .where(~F.col("stage").isin(*PENDING_STAGES)))
    if materialize is not None:
        decided = materialize(decided)
    new_links = decided.select("product_id", "al_company_id")
    matched_docs = (decided.where(F.col("stage") == "matched")
                    .groupBy(F.col("al_company_id").alias("id"))
                    .agg(F.max("data").alias("data")))
    return MatchState(state.links.unionByName(new_links),
                      upsert(state.companies, matched_docs, "id"))


def first_link_misses_recoverable(stages: DataFrame, search_results: DataFrame,
                                  slug_lookups: DataFrame, startups: DataFrame,
                                  rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Products missed at their first profile link that a later valid link would match.

    Returns ``(product_id, rank, al_company_id)`` with the 0-based rank of the
    first later link that resolves to a company with the product's domain.
    """
    missed = stages.where(F.col("stage").isin(*FIRST_LINK_MISSES))
    origins = missed.select("product_url").distinct()
    links = profile_links(search_results, rules).join(
        origins, F.col("query") == F.col("product_url"), "left_semi")
    first_rank = links.groupBy("query").agg(F.min("rank").alias("first_rank"))
    later = links.join(first_rank, "query").where(F.col("rank") > F.col("first_rank"))
    resolved = resolve_slugs(later, slug_lookups, startups)
    good = resolved.where(_company_stage(F.col("query")) == "matched")
    best = (good.groupBy("query")
            .agg(F.min_by(F.struct("rank", "entity_id"), "rank").alias("b"))
            .select(F.col("query").alias("product_url"), F.col("b.rank").alias("rank"),
                    F.col("b.entity_id").alias("al_company_id")))
    return split_join(missed.select("product_id", "product_url"), best, "product_url",
                        "inner").select("product_id", "rank", "al_company_id")


def site_match_suggestions(products: DataFrame, links: DataFrame, startups: DataFrame) -> DataFrame:
    """Landed companies on the site of a launch without a company, or on a site above or below it.

    ``relation`` is ``same``, ``launch_below`` (the launch's host is a sub-domain of the
    company's) or ``company_below``. Each distinct host is looked up once, under
    its own name and those of the sites above it.
    """
    matched = links.where(F.col("al_company_id").isNotNull())
    launches = (pending(products, matched, "id", "product_id")
                .select(F.col("id").alias("product_id"), site_host(F.col("product_url")).alias("host")))
    companies = (company_docs(startups).where(F.col("doc_id") != 0)
                 .select("startup_id", site_host(F.col("company_url")).alias("site")))
    labels = lambda host: F.split(host, r"\.")
    above = lambda host: F.posexplode(F.transform(labels(host), lambda _, i: F.array_join(
        F.slice(labels(host), i + 1, F.size(labels(host))), ".")))
    hosts = launches.where(F.col("host").isNotNull()).select("host").distinct()
    up = (hosts.select("host", above("host").alias("level", "site")).join(companies, "site")
          .select("host", "startup_id", F.when(F.col("level") == 0, "same").otherwise("launch_below").alias("relation")))
    down = (companies.where(F.col("site").isNotNull()).select("startup_id", above("site").alias("level", "host"))
            .where(F.col("level") > 0).join(hosts, "host")
            .select("host", "startup_id", F.lit("company_below").alias("relation")))
    return launches.join(up.unionByName(down), "host").select("product_id", "startup_id", "relation")


def plain_name(name: F.Column) -> F.Column:
    """A name in lower case with one space for each run of white space and at either end; NULL if blank."""
    words = F.regexp_replace(F.lower(name), r"[ \t\n\r]+", " ")
    return F.when(words.isin("", " "), None).otherwise(F.concat(F.lit(" "), F.trim(words), F.lit(" ")))


def company_name_matches(products: DataFrame, links: DataFrame, startups: DataFrame, limit: float = 0.5) -> DataFrame:
    """Landed companies with a name like that of a launch without a company.

    ``similarity`` counts the distinct runs of three characters that both names
    have, of all that either has. Names are compared once, however many launches
    and companies share them.
    """
    matched = links.where(F.col("al_company_id").isNotNull())
    launches = pending(products, matched, "id", "product_id").select(F.col("id").alias("product_id"), plain_name(F.col("name")).alias("left"))
    doc = F.from_json("body", S.COMPANY_NAME)
    companies = startups.where(doc["id"] != 0).select("startup_id", plain_name(doc["name"]).alias("right"))
    pairs = similar_texts(launches.select(F.col("left").alias("text")), companies.select(F.col("right").alias("text")), limit)
    return launches.join(pairs, "left").join(companies, "right").select("product_id", "startup_id", "similarity")
