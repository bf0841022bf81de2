"""As-of lookup in a table whose rows replace each other over time.

Each row of such a table is in force from its own instant until the next one of
its key, so the row that was current at an event is found by an equi-join on
the key with a range condition.  A key has few versions and may have any number
of events: the planner broadcasts the versions while their measured size allows,
and splits the events of busy keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY, _FROM, _TO = "_ff_key", "_ff_from", "_ff_to"


def versions(table: DataFrame, key: Column, since: str, tie: str, carry: dict[str, Column]) -> DataFrame:
    """The ``carry`` columns of each row of ``table`` with the interval in which it is in force.

    Of the rows of a key with equal ``since``, the one with the largest ``tie`` counts.
    """
    following = Window.partitionBy(_KEY).orderBy(since, tie)
    return table.where(key.isNotNull()).withColumn(_KEY, key).withColumn(_TO, F.lead(since).over(following)) \
        .where(F.col(_TO).isNull() | (F.col(_TO) > F.col(since))) \
        .select(_KEY, F.col(since).alias(_FROM), _TO, *[c.alias(name) for name, c in carry.items()])


def current_at(events: DataFrame, found: DataFrame, key: Column, at: Column, how: str = "left") -> DataFrame:
    """``events`` with the columns of the version (from :func:`versions`) of ``key``
    in force at ``at``: nulls where there is none, or no row with ``how="inner"``."""
    in_force = (key == F.col(_KEY)) & (F.col(_FROM) <= at) & (F.col(_TO).isNull() | (at < F.col(_TO)))
    return events.join(found, in_force, how).drop(_KEY, _FROM, _TO)
