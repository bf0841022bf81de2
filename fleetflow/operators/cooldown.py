"""Alarms with a silence after each: one alarm, and then none until a fixed time has passed.

Which record raises the next alarm depends on the alarm before, back to the
first record of the key.  To keep a busy key out of a single task, its records are cut
into stretches of a few silences each:

1. for every instant at which a silence may still end inside a stretch, the last alarm
   that the stretch would then raise is worked out, for all stretches at once;
2. one pass over these short tables, in order, gives the last alarm before each stretch;
3. with it, every stretch finds the alarm of each of its records by itself.

No row holds more than one stretch of one key, about twelve times the records of a full alarm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SILENCES_IN_STRETCH = 12
NEVER = -(1 << 62)  # the last alarm before a key's first record

_STRETCH, _ITEMS, _BEFORE, _RAISED, _ITEM = "_ff_stretch", "_ff_items", "_ff_before", "_ff_raised", "_ff_item"


def last_alarms(times: np.ndarray, silence: int) -> tuple[np.ndarray, np.ndarray]:
    """``until`` and ``last``, both ascending: if the silence from before the sorted ``times``
    ends at ``until[i]`` or earlier, but after ``until[i - 1]``, their last alarm is at ``last[i]``."""
    times = np.unique(times)
    here = np.arange(len(times))
    following = np.searchsorted(times, times + silence)
    end = np.where(following < len(times), following, here)
    while (end[end] != end).any():  # follow the alarms twice as far each time
        end = end[end]
    first = slice(0, np.searchsorted(times, times[0] + silence) + 1)  # no earlier silence ends later
    until, last = times[first], times[end[first]]
    kept = np.append(last[1:] != last[:-1], True)
    return until[kept], last[kept]


def raising_times(times: np.ndarray, before: int, silence: int) -> np.ndarray:
    """The instant of the alarm that each of the sorted ``times`` belongs to, where the
    last alarm before them was at ``before``."""
    alarms, i = [before], np.searchsorted(times, before + silence)
    while i < len(times):
        alarms.append(times[i])
        i = np.searchsorted(times, times[i] + silence)
    found = np.array(alarms, dtype="int64")
    return found[np.searchsorted(found, times, side="right") - 1]


def cooldown_alarms(df: DataFrame, key: str, at: str, carry: list[str], silence_seconds: int,
                    reuse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One row per alarm: ``key``, ``raised_at`` and ``members``, the records it stands for.

    The first record of a key raises an alarm, and so does each first record that comes
    ``silence_seconds`` or more after the alarm before.  ``members`` are structs of the
    ``carry`` columns in the order of ``at``, then of ``carry``; the first raised the
    alarm.  Records equal in all these columns are copies and count once; those without
    a key or an instant raise nothing.  The stretches are read twice: ``reuse`` may keep them.
    """
    silence = silence_seconds * 1_000_000
    instant = F.unix_micros(at)
    item = F.struct(instant.alias("at"), F.struct(*carry).alias("record"))
    stretches = df.where(F.col(key).isNotNull() & F.col(at).isNotNull()) \
        .groupBy(key, F.floor(instant / F.lit(silence * SILENCES_IN_STRETCH)).alias(_STRETCH)) \
        .agg(F.sort_array(F.collect_set(item)).alias(_ITEMS))
    if reuse is not None:
        stretches = reuse(stretches)

    @F.pandas_udf("until array<long>, last array<long>")
    def ends(times: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([last_alarms(t, silence) for t in times], columns=["until", "last"])

    @F.pandas_udf("array<long>")
    def raised(times: pd.Series, before: pd.Series) -> pd.Series:
        return pd.Series([raising_times(t, b, silence) for t, b in zip(times, before)])

    def carried(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, alarm = None, NEVER
        for frame in frames:
            found = []
            for name, until, last in zip(frame[key], frame["until"], frame["last"]):
                if name != current:
                    current, alarm = name, NEVER
                found.append(alarm)
                i = np.searchsorted(until, alarm + silence)
                alarm = last[i] if i < len(last) else alarm
            yield frame[[key, _STRETCH]].assign(**{_BEFORE: found})

    key_type = df.schema[key].dataType.simpleString()
    before = stretches.select(key, _STRETCH, ends(F.col(_ITEMS)["at"]).alias("ends")).select(key, _STRETCH, "ends.*") \
        .repartition(key).sortWithinPartitions(key, _STRETCH) \
        .mapInPandas(carried, f"`{key}` {key_type}, {_STRETCH} long, {_BEFORE} long")
    return stretches.join(before, [key, _STRETCH]) \
        .withColumn(_RAISED, raised(F.col(_ITEMS)["at"], F.col(_BEFORE))) \
        .select(key, F.explode(F.arrays_zip(F.col(_ITEMS).alias(_ITEM), F.col(_RAISED).alias(_RAISED))).alias("_ff_pair")) \
        .select(key, f"_ff_pair.{_ITEM}", f"_ff_pair.{_RAISED}") \
        .groupBy(key, _RAISED).agg(F.sort_array(F.collect_list(_ITEM)).alias(_ITEMS)) \
        .select(key, F.timestamp_micros(_RAISED).alias("raised_at"), F.col(_ITEMS)["record"].alias("members"))
