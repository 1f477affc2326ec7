"""As-of join: each event with the version of its entity that was in force at the time.

A version is in force from ``valid_from`` until ``valid_to`` (open when NULL),
so an event meets one version at most and no event is multiplied.  Joining on
the entity alone would send a busy entity's events to one task and compare them
with all of its versions.  Versions are therefore repeated for each year they
are in force, and the join is on entity and year; an entity that is hot in one
year is dealt over several tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import hot_keys, salted, small_enough


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    columns: list[str],
    *,
    span: tuple[_dt.date, _dt.date],
    version_rows: int | None = None,
    broadcast: bool | None = None,
    sample_fraction: float = 0.01,
) -> DataFrame:
    """``events`` with ``columns`` of the version in force at time ``at``; NULL where there is none.

    Both tables have the column ``key``; ``versions`` also has ``valid_from`` and
    ``valid_to``.  ``span`` bounds the years for which versions are repeated; events
    outside of it are kept and find no version.
    """
    first, last = span[0].year, span[1].year
    since = F.greatest(F.year("valid_from"), F.lit(first))
    until = F.least(F.coalesce(F.year("valid_to"), F.lit(last)), F.lit(last))
    yearly = versions.where(since <= until).select(
        F.col(key).alias("__key"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"),
        F.struct(*columns).alias("__version"), F.explode(F.sequence(since, until)).alias("__year"),
    )
    in_force = (
        (F.col(key) == F.col("__key")) & (F.year(at) == F.col("__year"))
        & (F.col(at) >= F.col("__from")) & (F.col("__to").isNull() | (F.col(at) < F.col("__to")))
    )
    if broadcast is None:
        broadcast = small_enough(versions.select(key, "valid_from", "valid_to", *columns), rows=version_rows)
    if broadcast:
        joined = events.join(F.broadcast(yearly), in_force, "left")
    else:
        left, right = salted(events, yearly, key, "__key", hot_keys(events, key, sample_fraction=sample_fraction))
        joined = left.join(right, in_force & (F.col("__salt") == F.col("__salts")), "left")
    return joined.select(*[F.col(f"`{c}`") for c in events.columns], *[F.col(f"__version.{c}").alias(c) for c in columns])
