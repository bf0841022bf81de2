"""Filter lists for web captures, as they stood when each page was fetched.

A list is a log of dated additions and removals of domains and paths.  Each
addition becomes the interval until the next entry for the same rule, and an
as-of join finds the rules that covered a capture at its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm.storage import set_aside

ADDRESS = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?(/[^?#]*)?"


def rule_intervals(entries: DataFrame) -> DataFrame:
    """``list, rule, since, until`` from ``list, rule, action, dated``.

    ``add`` opens an interval and ``remove`` closes it; any other action changes
    nothing.  Of entries with one date, a removal counts last.  ``until`` is
    exclusive, and null while the rule is in force.  Entries that lack a field
    are ignored.  One rule's log is ordered in one task.
    """
    log = Window.partitionBy("list", "rule").orderBy("dated", "removed")
    valid = entries.where("list IS NOT NULL AND rule IS NOT NULL AND dated IS NOT NULL AND action IN ('add', 'remove')")
    changes = valid.select("list", F.lower(F.trim("rule")).alias("rule"), "dated", (F.col("action") == "remove").alias("removed")) \
        .distinct().withColumn("before", F.lag("removed").over(log)).where("removed != coalesce(before, true)")
    return changes.withColumn("until", F.lead("dated").over(log)).where("NOT removed AND (until IS NULL OR until > dated)") \
        .select("list", "rule", F.col("dated").alias("since"), "until")


def _covering_rules(url: Column) -> Column:
    """The rules that cover an address: its host, the domains above it, and the
    host with each leading part of the path."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, ADDRESS, 1)), r"\.+$", "")
    labels = F.split(host, r"\.")
    folders = F.filter(F.split(F.lower(F.regexp_extract(url, ADDRESS, 2)), "/"), lambda part: part != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.slice(F.sequence(F.lit(0), F.size(folders)), 2, F.size(folders)),
                        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (``page_id``, ``url``, ``fetched_at``) with ``lists``, the names of
    the lists that covered the address at that time, sorted, and ``blocked``.

    A rule is a domain, which covers the domains below it, or a domain with the
    start of a path.  Case, port, query and fragment do not count.  Captures
    without a readable address or time are on no list.  Repeated rows are kept.
    Columns ``lists`` and ``blocked`` of ``captures`` are replaced.
    """
    captures, restored = set_aside(captures.drop("lists", "blocked"), "url", "fetched_at")
    asked = captures.select(F.col("url").alias("address"), F.col("fetched_at").alias("at")).distinct()
    rules = rule_intervals(entries)
    active = asked.withColumn("covering", F.explode(_covering_rules(F.col("address")))).join(
        rules, (F.col("covering") == F.col("rule")) & (F.col("at") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
    found = active.groupBy("address", "at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return restored(captures.join(found, (F.col("url") == F.col("address")) & (F.col("fetched_at") == F.col("at")), "left") \
        .withColumn("lists", F.coalesce("lists", F.expr("CAST(array() AS array<string>)"))) \
        .withColumn("blocked", F.size("lists") > 0), "lists", "blocked")
