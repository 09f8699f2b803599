"""Player jobs: profile, clean, type, de-duplicate and bucket a raw player CSV.

``players_raw`` holds every CSV column as text. Cleaning runs in a fixed
order: drop ``potential``, drop rows with a NULL, cast leniently, lower-case
the text columns, drop whole-row duplicates. Ages are then bucketed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.functions import lenient_float, lenient_int, lowercase, range_bucket
from etlkit.operators.matching import connected_groups, within_edits
from etlkit.operators.profiling import (infer_types, missing_profile, null_counts,
                                        profile_to_long)
from etlkit.session import job_dir, read_table, run_dir

# Columns read as integers and as reals; the rest stay text.
INT_COLUMNS = ["id", "age", "overall", "potential", "value", "wage",
               "international_reputation", "skill_moves", "joined", "weight"]
FLOAT_COLUMNS = ["height", "release_clause"]
TEXT_COLUMNS = ["name", "nationality", "club", "preferred_foot", "position"]
DROPPED_COLUMN = "potential"
# Age buckets: upper edges (each edge belongs to the upper bucket) and labels.
AGE_EDGES = [20, 30, 36]
AGE_LABELS = ["0-19", "20-29", "30-35", "36+"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "players_raw")


def typed(df: DataFrame) -> DataFrame:
    """Lenient casts of the numeric columns present; unreadable text becomes NULL."""
    return df.withColumns({
        **{c: lenient_int(F.col(c)) for c in INT_COLUMNS if c in df.columns},
        **{c: lenient_float(F.col(c)) for c in FLOAT_COLUMNS if c in df.columns},
    })


def complete_rows(raw: DataFrame) -> DataFrame:
    """Drop ``potential``, then every row with a NULL in a remaining column."""
    return raw.drop(DROPPED_COLUMN).na.drop("any")


def clean(raw: DataFrame) -> DataFrame:
    """The cleaned player table (see the module docstring for the order of steps)."""
    return lowercase(typed(complete_rows(raw)), TEXT_COLUMNS).dropDuplicates()


def with_age_group(df: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``age_group``; a NULL age gets NULL, or '36+' with ``legacy``."""
    null_label = AGE_LABELS[-1] if legacy else None
    return df.withColumn("age_group", range_bucket(F.col("age"), AGE_EDGES, AGE_LABELS,
                                                   null_label=null_label))


def age_distribution(cleaned: DataFrame, legacy: bool = False) -> DataFrame:
    return with_age_group(cleaned, legacy).groupBy("age_group").agg(
        F.count(F.lit(1)).alias("total_players"))


def player_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row counting NULL, empty or NaN values per column of the raw table."""
    return missing_profile(_raw(spark, tables_dir))


def player_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column of the raw table, one row per column."""
    return profile_to_long(null_counts(_raw(spark, tables_dir)))


def player_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without ``potential`` that have no NULL left."""
    return complete_rows(_raw(spark, tables_dir))


def player_typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with numbers cast leniently."""
    return typed(_raw(spark, tables_dir))


def player_unreadable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that the lenient casts turn into NULL, with the number of rows that hold each."""
    raw = _raw(spark, tables_dir)
    readers = dict.fromkeys(INT_COLUMNS, lenient_int) | dict.fromkeys(FLOAT_COLUMNS, lenient_float)
    lost = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & read(F.col(c)).isNull(),
               F.struct(F.lit(c).alias("col_name"), F.col(c).alias("value")))
        for c, read in readers.items()]))
    return raw.select(F.inline(lost)).groupBy("col_name", "value").agg(
        F.count(F.lit(1)).alias("players"))


def player_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of every raw column, from all of its values."""
    return infer_types(_raw(spark, tables_dir))


def player_age_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned players with their age category."""
    return with_age_group(clean(_raw(spark, tables_dir)))


def player_age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned players per age category (NULL age forms its own group)."""
    return age_distribution(clean(_raw(spark, tables_dir)))


def player_age_distribution_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy age distribution: a player without a readable age counts as '36+'."""
    return age_distribution(clean(_raw(spark, tables_dir)), legacy=True)


def club_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned players per club and age category, with their mean overall rating."""
    grouped = with_age_group(clean(_raw(spark, tables_dir))).groupBy("club", "age_group")
    return grouped.agg(F.count(F.lit(1)).alias("players"),
                       F.avg("overall").alias("avg_overall"))


def player_cleaning_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        url: str | None = None) -> DataFrame:
    """Run the whole cleaning with its reports; return the stored cleaned table.

    Stores, each replacing earlier content: the missing-value profile of the
    raw table, the table without ``potential``, the table without incomplete
    rows, the NULL counts after the drop, the cleaned table, the cleaned rows
    with age category and the count per category. With ``url`` all of them
    also replace tables of that database.
    """
    base = job_dir(spark, "player_cleaning_job", out_dir)
    stored = []

    def store(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(base, name)
        df.write.mode("overwrite").parquet(path)
        stored.append(name)
        return spark.read.parquet(path)

    raw = _raw(spark, tables_dir)
    store(missing_profile(raw), "missing_profile")
    store(raw.drop(DROPPED_COLUMN), "without_potential")
    complete = store(complete_rows(raw), "complete_rows")
    store(profile_to_long(null_counts(complete)), "null_counts_after_drop")
    cleaned = store(lowercase(typed(complete), TEXT_COLUMNS).dropDuplicates(), "cleaned")
    store(with_age_group(cleaned), "age_categories")
    store(age_distribution(cleaned), "age_distribution")
    if url:
        from etlkit.sources.jdbc import copy_tables
        copy_tables(spark, base, stored, url)
    return cleaned


def player_probable_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose names differ by at most two letters from another's of the same nationality.

    Every spelling is compared once, whatever the number of players that share it. Matches chain.
    """
    spelled = _raw(spark, tables_dir).select(
        "id", F.trim(F.lower("name")).alias("name"), F.lower("nationality").alias("nationality")).dropna()
    folder = run_dir(spark, "player_probable_duplicates")
    names = spelled.groupBy("nationality", "name").agg(F.min("id").alias("first"))
    names.write.parquet(os.path.join(folder, "names"))
    names = spark.read.parquet(os.path.join(folder, "names"))
    shared = spelled.join(names, ["nationality", "name"]).filter("id != first").select("first", "id").distinct()
    near = within_edits(names, ["nationality"], "name", "first")
    return connected_groups(shared.union(near), os.path.join(folder, "groups"))
