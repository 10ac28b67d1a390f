"""Data quality reports on the voter roll and rejected registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, struct, trim, when

from hustings.functions.votes import sum_or_zero
from hustings.operators.integrity import accepted, filter_rejected
from hustings.operators.profiles import flatten_voters, validate_applications
from hustings.schemas import VOTERS_SCHEMA
from hustings.sources.datasets import scan_table, scan_tables
from hustings.sources.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact null, blank and distinct counts, maximum length and mode.

    The table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Include every column even if the table is empty.
    column_names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )

    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(when(value.isNull(), count)).alias("null_values"),
            sum_or_zero(when(trim(value) == "", count)).alias("blank_values"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )


def find_rejected_responses(responses: DataFrame, voters: DataFrame) -> DataFrame:
    """Return the profile responses that registration would reject, each with the first rule it fails."""
    applications = materialize(
        flatten_voters(responses).select("seq", "voter_id", "reason")
    )
    return filter_rejected(validate_applications(applications, voters)).select(
        applications.columns
    )


def voter_roll_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality profile of every column of the roll."""
    return profile_columns(scan_table(spark, data_dir, "voters"))


def flatten_voter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid profile responses to the roll's schema, before key constraints are enforced."""
    applications = accepted(
        flatten_voters(scan_table(spark, data_dir, "voter_profiles"))
    )
    return applications.select("seq", *VOTERS_SCHEMA.names).distinct()


def registration_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw profile responses that cannot be registered, with their rejection reasons."""
    return find_rejected_responses(
        *scan_tables(spark, data_dir, "voter_profiles", "voters")
    )
