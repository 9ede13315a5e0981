"""launchpulse: launch-milestone alerting on Spark.

The library turns landed launch-feed polls and lookup responses into keyed
product, company and stakeholder tables, detects launches that passed a vote
milestone they were not yet alerted for, and renders one outbox message per
stakeholder. Every step is a DataFrame transformation; the jobs run as batch
runs or under Structured Streaming.
"""

__version__ = "0.1.0"
