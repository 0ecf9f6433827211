"""Generate synthetic data at any scale to populate or load-test a pipeline.

Each random value is a hash of the seed, the column and the row number. Output is therefore
deterministic for a given seed, on any cluster and across task retries.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.utc import instant, micros
from wakeline.workspace import parallelism

# Values and inclusive ranges that education rows are sampled from. The names are fictional.
FIRST_NAMES = (
    "Alvie",
    "Brisa",
    "Corvin",
    "Delwen",
    "Eskil",
    "Fenna",
    "Garet",
    "Halla",
    "Ivor",
    "Jessa",
)
LAST_NAMES = (
    "Ashgro",
    "Birchel",
    "Colmere",
    "Dunholt",
    "Elmsby",
    "Farwen",
    "Grevale",
    "Holwick",
    "Irgate",
    "Junwod",
)
AGES = (18, 60)
EDUCATION_LEVELS = ("Primary", "Secondary", "Tertiary")
MAJORS = (
    "Computer Science",
    "Business Administration",
    "Engineering",
    "Biology",
    "Psychology",
    "Economics",
    "History",
    "Nothing",
)
START_YEARS = (1990, 2020)
STUDY_YEARS = (2, 6)
INSTITUTION_TYPES = ("Public", "Private")
GRADES = (0, 4)

SIGNUP_INTERVAL = timedelta(milliseconds=300)

_ROWS_PER_TASK = 2_000_000


def _generate_ids(spark: SparkSession, first: int, count: int) -> DataFrame:
    num_partitions = max(parallelism(spark), count // _ROWS_PER_TASK)
    return spark.range(first, first + count, numPartitions=num_partitions)


def generate_education_rows(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` education rows with IDs starting at 1, using uniform and independent sampling."""

    def random_int(column: str, low: int, high: int) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit(f"{seed}:{column}"), "id"), F.lit(high - low + 1))
            + low
        )

    def random_choice(column: str, values: Sequence[str]) -> Column:
        return F.element_at(
            F.lit(list(values)), random_int(column, 1, len(values)).cast("int")
        )

    year_started = random_int("year_started", *START_YEARS)
    grade_fraction = random_int("average_grade", 0, 2**53) / 2**53
    return _generate_ids(spark, 1, count).select(
        "id",
        F.concat_ws(
            " ",
            random_choice("first_name", FIRST_NAMES),
            random_choice("last_name", LAST_NAMES),
        ).alias("full_name"),
        random_int("age", *AGES).alias("age"),
        random_choice("education_level", EDUCATION_LEVELS).alias("education_level"),
        random_choice("major", MAJORS).alias("major"),
        year_started.alias("year_started"),
        (year_started + random_int("study_years", *STUDY_YEARS)).alias(
            "year_completed"
        ),
        random_choice("institution_type", INSTITUTION_TYPES).alias("institution_type"),
        F.round(GRADES[0] + grade_fraction * (GRADES[1] - GRADES[0]), 1).alias(
            "average_grade"
        ),
    )


def generate_signup_events(
    spark: SparkSession, count: int, start: datetime, seed: int = 0
) -> DataFrame:
    """Generate ``count`` evenly spaced sign-up events for numbered users, each with a version 4 UUID."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), "id"))
    return _generate_ids(spark, 0, count).select(
        F.regexp_replace(
            digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
        ).alias("id"),
        F.concat(
            F.lit("user"), F.col("id").cast("string"), F.lit("@example.com")
        ).alias("email"),
        F.concat_ws(" ", F.lit("User"), "id").alias("full_name"),
        F.timestamp_micros(
            F.unix_micros(instant(start)) + F.col("id") * micros(SIGNUP_INTERVAL)
        ).alias("signup_ts"),
    )
