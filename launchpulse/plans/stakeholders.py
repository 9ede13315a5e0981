"""Stakeholders: the people of each linked company who are told about milestones.

For every company with a link, the landed roles response lists its people.
Roles named exactly founder, advisor, board_member or past_investor (the
configured list) with a role id and a user id are kept; each kept person's
profile gives their social handle. The result has one row per (company,
person) with the profile document. Companies whose roles response has landed
enter the stakeholder ledger, so a rerun skips them.

People sit in many companies and one marketplace company lists far more
people than the others, so the profile join salts hot people and the per-company
reports aggregate before they join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.config import DEFAULT_RULES, AlertRules
from launchpulse.functions.handles import normalize_handle
from launchpulse.operators.keyed import pending, upsert
from launchpulse.operators.skew import split_join
from launchpulse.plans.state import StateDir
from launchpulse.sources.landed import company_roles, profile_docs


def is_kept_role(rules: AlertRules = DEFAULT_RULES) -> F.Column:
    """A role the alerts go to: exact role name, non-zero role id and user id."""
    return (F.coalesce(F.col("role").isin(*rules.kept_roles), F.lit(False))
            & F.col("role_id").isNotNull() & (F.col("role_id") != 0)
            & F.col("user_id").isNotNull() & (F.col("user_id") != 0))


def kept_roles(startup_roles: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """``(startup_id, role_pos, role_id, role, user_id)`` of kept roles; each response once."""
    return company_roles(startup_roles).where(is_kept_role(rules))


def usable_profiles(profiles: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Profiles whose document has a non-zero id, with the cleaned handle."""
    return (profile_docs(profiles)
            .where(F.col("doc_id").isNotNull() & (F.col("doc_id") != 0))
            .select("user_id", "data", "twitter_url",
                    normalize_handle(F.col("twitter_url"), rules.social_host).alias("twitter_handle")))


def stakeholder_rows(companies: DataFrame, startup_roles: DataFrame, profiles: DataFrame,
                     rules: AlertRules = DEFAULT_RULES, key: str = "person") -> DataFrame:
    """Stakeholder rows for ``companies`` (column ``al_company_id``).

    ``key='person'`` gives one row per (company, person). ``key='company'``
    keeps one row per company, the last kept role in list order, as an upsert
    keyed on the company alone would leave behind.
    """
    roles = kept_roles(startup_roles, rules).join(
        companies, F.col("startup_id") == F.col("al_company_id"), "left_semi")
    with_profile = split_join(roles, usable_profiles(profiles, rules), "user_id", "inner")
    row = F.struct("user_id", "data", "twitter_handle")
    if key == "person":
        grouped = with_profile.groupBy("startup_id", "user_id").agg(
            F.min_by(F.struct("data", "twitter_handle"), "role_pos").alias("r"))
        return grouped.select(F.col("startup_id").alias("al_company_id"), "user_id",
                              "r.data", "r.twitter_handle")
    if key == "company":
        grouped = with_profile.groupBy("startup_id").agg(F.max_by(row, "role_pos").alias("r"))
        return grouped.select(F.col("startup_id").alias("al_company_id"), "r.user_id",
                              "r.data", "r.twitter_handle")
    raise ValueError("key must be 'person' or 'company'")


@dataclass
class StakeholderState:
    stakeholders: DataFrame
    ledger: DataFrame

    @classmethod
    def read(cls, state: StateDir) -> "StakeholderState":
        return cls(state.read("al_company_stakeholders"),
                   state.read("al_company_stakeholders_fetch_attempted"))

    def write(self, state: StateDir) -> "StakeholderState":
        return StakeholderState(
            state.write("al_company_stakeholders", self.stakeholders),
            state.write("al_company_stakeholders_fetch_attempted", self.ledger))


def fetch_stakeholders(state: StakeholderState, links: DataFrame, startup_roles: DataFrame,
                       profiles: DataFrame, rules: AlertRules = DEFAULT_RULES,
                       key: str = "person", mark_attempted: bool = True) -> StakeholderState:
    """Fetch the stakeholders of every linked company not yet in the ledger.

    A company enters the ledger once its roles and the profiles of all kept people
    have landed, so people whose profile comes late are picked up by a later run.
    With ``mark_attempted=False`` the ledger is neither read nor written, so
    every company is fetched on every run.
    """
    companies = (links.where(F.col("al_company_id").isNotNull())
                 .select("al_company_id").distinct())
    queue = pending(companies, state.ledger, "al_company_id", "id") if mark_attempted else companies
    batch = stakeholder_rows(queue, startup_roles, profiles, rules, key)
    keys = ["al_company_id", "user_id"] if key == "person" else ["al_company_id"]
    stakeholders = upsert(state.stakeholders, batch, keys)
    if not mark_attempted:
        return StakeholderState(stakeholders, state.ledger)
    waiting = kept_roles(startup_roles, rules).join(profiles.select("user_id"), "user_id", "left_anti")
    tried = (queue.join(startup_roles.select("startup_id"),
                        F.col("al_company_id") == F.col("startup_id"), "left_semi")
             .join(waiting, F.col("al_company_id") == F.col("startup_id"), "left_anti")
             .select(F.col("al_company_id").alias("id")))
    return StakeholderState(stakeholders, state.ledger.unionByName(tried))
