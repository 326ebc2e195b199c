"""Backups of a changing table: one full copy, then only what has changed.

The backups of a table are a table of a ``TableStore`` with one batch for each backup. The first holds
all rows, each later one the rows that were added, changed or removed since the one before. A batch and
its entry in the list of backups are published together, so a stopped backup leaves all earlier ones
as they were and can be run again. Every state can be restored from the backups alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcare.sources.store import TableStore

CHANGE, NUMBER = "backup_change", "backup_number"


def same_key(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def side_by_side(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """For each key its row ``old`` in ``before`` and ``new`` in ``after``; NULL where there is none."""
    row = lambda df, name: df.select(*keys, F.struct(*after.columns).alias(name))
    old, new = row(before, "old"), row(after, "new")
    return old.join(new, same_key(old, new, keys), "full").select("old", "new")


def difference(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that make ``after`` out of ``before``, each with how it changed. Keys must be unique;
    they and all values compare exactly, and NULL equals NULL."""
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    rows = side_by_side(before, after, keys).select(change.alias(CHANGE), F.coalesce("new", "old").alias("row"))
    return rows.filter(F.col(CHANGE).isNotNull()).select("row.*", CHANGE)


def back_up(store: TableStore, name: str, label: str, rows: DataFrame, keys: list[str]) -> bool:
    """Add the state ``rows`` to the backups ``name``, unless one of this label is there already."""
    labels = store.properties(name).get("labels", [])
    if label in labels:
        return False
    changed = difference(restore(store, name, labels[-1]), rows, keys) if labels else rows.withColumn(CHANGE, F.lit("added"))
    store.append(name, changed.withColumn(NUMBER, F.lit(len(labels))), {"labels": [*labels, label], "keys": keys})
    return True


def restore(store: TableStore, name: str, label: str) -> DataFrame:
    """The rows as they were backed up under ``label``.

    Only the differences are grouped by key. Rows of the full copy that none of them touches are read
    and passed on, without a shuffle as long as the differences are small."""
    state = store.state(name)
    if state is None or label not in state.properties["labels"]:
        raise KeyError(f"no backup {label} of {name}")
    keys, last = state.properties["keys"], state.properties["labels"].index(label)
    full = store.read_batches(name, state.schema, state.batches[:1]).drop(CHANGE, NUMBER)
    if last == 0:
        return full
    later = store.read_batches(name, state.schema, state.batches[1 : last + 1])
    newest = later.groupBy(*[F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)]).agg(F.max_by(F.struct(*later.columns), NUMBER).alias("row")).select("row.*")
    untouched = full.join(newest, same_key(full, newest, keys), "left_anti")
    return untouched.unionByName(newest.filter(F.col(CHANGE) != "removed").drop(CHANGE, NUMBER))


def backup_contents(store: TableStore, name: str) -> DataFrame:
    """One row per backup that holds rows: its ``number`` from 0 and how many rows it ``added``,
    ``changed`` and ``removed``."""
    count = lambda change: F.count_if(F.col(CHANGE) == change).alias(change)
    return store.read(name).groupBy(F.col(NUMBER).alias("number")).agg(count("added"), count("changed"), count("removed"))
