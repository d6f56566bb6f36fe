"""Queries on the people table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.registry import filter_by_text, register_functions
from tallyfold.functions.text import longer_than
from tallyfold.models.areas import repair_areas
from tallyfold.plans import people
from tallyfold.queries import duckdb_sql as sql
from tallyfold.sources.tables import PEOPLE

AGE_BANDS = (
    ("infant", 1, 4),
    ("pupil", 5, 18),
    ("adult", 19, 64),
    ("senior", 65, None),
)
LONG_ADDRESS = 20

DERIVE_COLUMNS_SQL = f"""
SELECT *, {sql.tokens("addr")} AS addr_ex, {sql.utf16_length("name")} AS name_len FROM people"""


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add address token and name length columns to the people table."""
    return people.with_tokens_and_length(PEOPLE.read(spark, data_dir))


PEOPLE_ENRICHMENT_SQL = f"{DERIVE_COLUMNS_SQL} WHERE name_len > 2"


def people_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add address tokens and name length, keeping people whose name length exceeds two."""
    return people.enrich(PEOPLE.read(spark, data_dir))


PEOPLE_LONG_NAMES_SQL = f"""
SELECT name, {sql.utf16_length("name")} AS name_len FROM people WHERE name_len > 2"""


def people_long_names_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each name and its length with Spark SQL, where the length exceeds two."""
    return people.long_names(PEOPLE.read(spark, data_dir))


PEOPLE_FILTER_EXPRESSION_SQL = (
    f"SELECT * FROM people WHERE {sql.utf16_length('name')} > 2"
)


def people_filter_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to people whose name length exceeds two, using a SQL expression string."""
    return filter_by_text(PEOPLE.read(spark, data_dir), "longer_than(name, 2)")


FILTER_COLUMN_PREDICATE_SQL = (
    f"SELECT * FROM people WHERE {sql.utf16_length('addr')} > {LONG_ADDRESS}"
)


def filter_column_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to people whose address is too long for a label, using a Column predicate."""
    return PEOPLE.read(spark, data_dir).filter(longer_than("addr", F.lit(LONG_ADDRESS)))


FILTER_SQL_WHERE_SQL = f"""
SELECT id, {sql.utf16_length("addr")} AS addr_len, {sql.tokens("addr")} AS addr_ex
FROM people WHERE addr_len > {LONG_ADDRESS}"""


def filter_sql_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and tokens of long addresses, using registered SQL functions."""
    register_functions(spark, "string_length", "longer_than", "split_lower_tokens")
    return spark.sql(
        """SELECT id, string_length(addr) AS addr_len, split_lower_tokens(addr) AS addr_ex
           FROM {people} WHERE longer_than(addr, :length)""",
        args={"length": LONG_ADDRESS},
        people=PEOPLE.read(spark, data_dir),
    )


RENAME_PROJECT_SQL = (
    "SELECT id AS person_id, age AS years, name AS full_name FROM people"
)


def rename_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename columns by position, then select all but the address by index or name."""
    renamed_df = PEOPLE.read(spark, data_dir).toDF(
        "person_id", "full_name", "address", "years"
    )
    return renamed_df.select(renamed_df[0], renamed_df[3], "full_name")


INLINE_TABLE_SQL = """
SELECT *, (SELECT count(*) FROM people
           WHERE age >= min_age AND (max_age IS NULL OR age <= max_age)) AS people_count
FROM (VALUES ('infant', 1, 4), ('pupil', 5, 18), ('adult', 19, 64), ('senior', 65, NULL))
    AS bands(band, min_age, max_age)"""


def inline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per age band, with the bands defined in an inline table."""
    return people.people_per_age_band(PEOPLE.read(spark, data_dir), AGE_BANDS)


ADDRESS_TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS occurrences, count(DISTINCT id) AS people_count,
       count(DISTINCT id) FILTER (token = first_token) AS leading_count
FROM (SELECT id, unnest(tokens) AS token, tokens[1] AS first_token
      FROM (SELECT id, {sql.words("addr")} AS tokens FROM people))
GROUP BY token"""


def address_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct people for each address token."""
    return people.address_token_counts(PEOPLE.read(spark, data_dir))


PEOPLE_BY_AREA_SQL = f"""
SELECT depth, tokens[1] AS province, if(depth > 1, tokens[2], NULL) AS city,
       if(depth > 2, tokens[3], NULL) AS district, count(*) AS people_count, avg(age) AS mean_age
FROM (SELECT age, {sql.words("addr")} AS tokens, unnest([1, 2, 3]) AS depth FROM people)
GROUP BY ALL"""


def people_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of people and their mean age by province, city and district."""
    return people.people_by_area(PEOPLE.read(spark, data_dir))


NAME_LENGTH_PROFILE_SQL = f"""
WITH named AS (SELECT name, {sql.utf16_length("name")} AS name_len FROM people WHERE name IS NOT NULL)
SELECT name_len, count(*) AS people_count,
       (SELECT count(*) FROM named other WHERE other.name_len > named.name_len) AS longer_count,
       count(*) FILTER (length(name) < name_len) AS wide_count
FROM named GROUP BY name_len"""


def name_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people who would pass the filter at each name length threshold."""
    return people.name_length_profile(PEOPLE.read(spark, data_dir))


DUPLICATE_PEOPLE_SQL = f"""
SELECT id, min(id) OVER same AS first_id, count(*) OVER same AS group_size
FROM (SELECT id, name, {sql.words("addr")} AS tokens FROM people)
WHERE name <> '' AND len(tokens) > 0
WINDOW same AS (PARTITION BY name, tokens)
QUALIFY group_size > 1"""


def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate person records with the same name and address."""
    return people.duplicate_people(PEOPLE.read(spark, data_dir))


def address_area_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's province, city and district, inferring them for malformed addresses."""
    return repair_areas(PEOPLE.read(spark, data_dir))
