"""Streaming enrichment of new registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyfold.plans.people import DEFAULT_NAME_LENGTH, enrich
from tallyfold.sources.tables import PEOPLE
from tallyfold.streaming.triggers import pin_parameters, start


def start_enrichment(
    people: DataFrame,
    folder: str,
    threshold: int = DEFAULT_NAME_LENGTH,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the result of `enrich` to a table using Spark's exactly-once file sink."""
    pin_parameters(people.sparkSession, folder, threshold=threshold)
    writer = enrich(people, threshold).writeStream.format("parquet")
    return start(
        people.sparkSession, writer.option("path", f"{folder}/people"), folder, interval
    )


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Read the enriched records written by `start_enrichment`."""
    schema = f"{PEOPLE.schema}, addr_ex array<string>, name_len int"
    return spark.read.schema(schema).parquet(f"{folder}/people")
