"""Holding rows to a declared table shape: required columns, text length limits, key
uniqueness and parent keys. Violations are reported, never silently dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, the unit server text limits count in (a character
    outside the Basic Multilingual Plane counts twice)."""
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("int")


def shape_reasons(required: list[str], limits: dict[str, int]) -> Column:
    """Sorted array of '<column>:null' and '<column>:too_long' entries for one row."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c}:null")) for c in required]
    checks += [F.when(utf16_length(F.col(c)) > n, F.lit(f"{c}:too_long")) for c, n in limits.items()]
    return F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def value_problems(df: DataFrame, key: Column, required: list[str] = (), limits: dict[str, int] | None = None, decimals: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """One row per input row and column whose value does not fit the declared shape: ``row_key``,
    ``column_name`` and ``problem``.

    ``required`` columns must not be null, text must not be longer than its limit in UTF-16 code
    units, and numbers rounded to the declared scale must fit DECIMAL(precision, scale); NaN and
    infinities never fit. NULL passes unless required."""
    checks = [(c, F.col(c).isNull(), "null") for c in required]
    checks += [(c, utf16_length(F.col(c)) > n, "too_long") for c, n in (limits or {}).items()]
    for c, (precision, scale) in (decimals or {}).items():
        whole, limit = dict(df.dtypes)[c] in ("tinyint", "smallint", "int", "bigint"), 10 ** (precision - scale)
        number = F.col(c).cast("decimal(38,0)") if whole else F.col(c).cast("double")
        bound = F.lit(str(limit)).cast("decimal(38,0)") if whole else F.lit(float(limit) - 0.5 * 10.0**-scale)
        checks.append((c, ~((number < bound) & (number > -bound)), "out_of_range"))
    found = F.array(*[F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(problem).alias("problem"))) for c, bad, problem in checks])
    return df.select(key.alias("row_key"), F.explode(F.array_compact(found)).alias("found")).select("row_key", "found.*")


def conform(df: DataFrame, required: list[str], limits: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected); rejected rows carry a ``reasons`` array. Every input
    row lands in exactly one side."""
    tagged = df.withColumn("reasons", shape_reasons(required, limits))
    valid = tagged.filter(F.size("reasons") == 0).drop("reasons")
    rejected = tagged.filter(F.size("reasons") > 0)
    return valid, rejected


def key_text(keys: list[str]) -> Column:
    """Key parts as text joined with '|', a NULL part written as 'NULL'."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def primary_key_violations_of(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur more than once or have a NULL part, with their number of rows.
    Counting combines map-side, so a hot key costs one partial count per task."""
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return per.filter((F.col("occurrences") > 1) | has_null).select(
        key_text(keys).alias("key_text"), "occurrences", has_null.alias("has_null")
    )


def foreign_key_orphans(child: DataFrame, parent: DataFrame, on: list[str]) -> DataFrame:
    """Child rows with no parent row; a child with a NULL key part passes."""
    known = parent.select(*on).distinct()
    c = child
    for k in on:
        c = c.filter(F.col(k).isNotNull())
    return c.join(known, on, "left_anti")


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Fill columns the insert did not supply; a column that is present keeps its values,
    explicit NULLs included."""
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df
