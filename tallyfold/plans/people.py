"""Jobs on the people table: name lengths, address tokens and duplicate detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.registry import register_functions
from tallyfold.functions.text import (
    longer_than,
    lower,
    split_lower_tokens,
    string_length,
    words,
)
from tallyfold.operators.ranges import Band, count_in_bands
from tallyfold.operators.skew import with_group_aggregates

DEFAULT_NAME_LENGTH = 2
AREA_LEVELS = ("province", "city", "district")


def with_tokens_and_length(people: DataFrame) -> DataFrame:
    """Add the address tokens as `addr_ex` and the name length as `name_len`."""
    return people.withColumns(
        {"addr_ex": split_lower_tokens("addr"), "name_len": string_length("name")}
    )


def enrich(people: DataFrame, threshold: int = DEFAULT_NAME_LENGTH) -> DataFrame:
    """Filter to names longer than `threshold`, then add address tokens and name length."""
    return with_tokens_and_length(people.filter(longer_than("name", threshold)))


def long_names(people: DataFrame, threshold: int = DEFAULT_NAME_LENGTH) -> DataFrame:
    """Select long names and their lengths in SQL, leaving the `people` temp view registered."""
    spark = people.sparkSession
    people.createOrReplaceTempView("people")
    register_functions(spark, "string_length", "longer_than")
    return spark.sql(
        "SELECT name, string_length(name) AS name_len FROM people WHERE longer_than(name, :length)",
        args={"length": threshold},
    )


def people_per_age_band(people: DataFrame, bands: Sequence[Band]) -> DataFrame:
    """Count people per age band, with each band given as a literal (name, min age, max age)."""
    counts_df = count_in_bands(
        people, "age", bands, "band string, min_age int, max_age int"
    )
    return counts_df.withColumnRenamed("count", "people_count")


def address_token_counts(people: DataFrame) -> DataFrame:
    """Count each token's occurrences, the addresses containing it and those starting with it."""
    # Prepend each address's distinct tokens to its full token list so that a single aggregation
    # counts both people and occurrences, without shuffling ids.
    tokens_df = people.select(words("addr").alias("tokens")).withColumn(
        "different", F.array_distinct("tokens")
    )
    exploded_tokens = F.posexplode(F.concat("different", "tokens")).alias(
        "index", "token"
    )
    in_distinct_prefix = F.col("index") < F.size("different")
    return (
        tokens_df.select("different", exploded_tokens)
        .groupBy("token")
        .agg(
            F.count_if(~in_distinct_prefix).alias("occurrences"),
            F.count_if(in_distinct_prefix).alias("people_count"),
            F.count_if(F.col("index") == 0).alias("leading_count"),
        )
    )


def people_by_area(people: DataFrame) -> DataFrame:
    """Roll up people count and mean age by the first one, two and three address tokens."""
    tokens = words("addr")
    districts_df = people.groupBy(
        *(F.get(tokens, index).alias(level) for index, level in enumerate(AREA_LEVELS))
    ).agg(
        F.count("*").alias("people"),
        F.count("age").alias("ages"),
        F.sum("age").alias("years"),
    )
    depth = 3 - F.grouping("city") - F.grouping("district")
    return (
        districts_df.groupingSets(
            [AREA_LEVELS[:1], AREA_LEVELS[:2], AREA_LEVELS], *AREA_LEVELS
        )
        .agg(
            depth.alias("depth"),
            F.sum("people").alias("people_count"),
            F.try_divide(F.sum("years"), F.sum("ages")).alias("mean_age"),
        )
        .select("depth", *AREA_LEVELS, "people_count", "mean_age")
    )


def name_length_profile(people: DataFrame) -> DataFrame:
    """For each name length, count the people with that length and those with a longer name.

    `wide_count` counts names with a character above U+FFFF, which takes two UTF-16 code units.
    """
    lengths_df = (
        people.filter(F.col("name").isNotNull())
        .select(
            string_length("name").alias("name_len"),
            F.length("name").alias("characters"),
        )
        .groupBy("name_len")
        .agg(
            F.count("*").alias("people_count"),
            F.count_if(F.col("name_len") > F.col("characters")).alias("wide_count"),
        )
    )
    # The unpartitioned window is small: it has one row per length, not per person.
    cumulative_count = F.sum("people_count").over(Window.orderBy(F.desc("name_len")))
    longer_count = (cumulative_count - F.col("people_count")).alias("longer_count")
    return lengths_df.select("name_len", "people_count", longer_count, "wide_count")


def duplicate_people(people: DataFrame) -> DataFrame:
    """Find duplicates by name and normalized address, with each group's lowest id and size."""
    normalized_df = people.filter(
        (F.col("name") != "") & F.col("addr").rlike(r"\S")
    ).select(
        "id",
        "name",
        F.trim(F.regexp_replace(lower("addr"), r"\s+", " ")).alias("address"),
    )
    grouped_df = with_group_aggregates(
        normalized_df,
        ["name", "address"],
        first_id=F.min("id"),
        group_size=F.count("*"),
    )
    return grouped_df.filter(F.col("group_size") > 1).select(
        "id", "first_id", "group_size"
    )
