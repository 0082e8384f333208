"""Export dataset tables to external systems and read the results back.

The database is configured by the session's ``spark.playmill.jdbc.*`` settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from playmill.schemas import REVIEWS, USERS
from playmill.sources.csv_files import export_csv
from playmill.sources.dataset import Dataset
from playmill.sources.jdbc import Database, bulk_load, read_query
from playmill.sources.scratch import create_scratch_folder


def csv_export(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the reviews as headerless CSV and read them back, keeping ``date`` as the exported string."""
    folder = folder or f"{create_scratch_folder(spark, 'export')}/reviews"
    export_csv(Dataset(spark, sf_dir).reviews, folder)
    export_schema = StructType(
        [
            StructField("date", StringType()) if field.name == "date" else field
            for field in REVIEWS
        ]
    )
    return spark.read.csv(folder, schema=export_schema, mode="FAILFAST")


def typed_bulk_load(
    spark: SparkSession,
    sf_dir: str,
    database: Database | None = None,
    table: str = "playmill_reviews",
) -> DataFrame:
    """Bulk load the reviews into a database table with the declared schema and read the table back."""
    database = database or Database.from_settings(spark)
    bulk_load(Dataset(spark, sf_dir).reviews, database, table, REVIEWS)
    return read_query(spark, database, f"SELECT * FROM {table}", split_by="review_id")


def sql_query_scan(
    spark: SparkSession,
    sf_dir: str,
    database: Database | None = None,
    table: str = "playmill_users",
) -> DataFrame:
    """Load the users into a database and query their reported review counts with a partitioned JDBC read."""
    database = database or Database.from_settings(spark)
    bulk_load(Dataset(spark, sf_dir).users, database, table, USERS)
    user_id, reviews, stated_reviews = (
        database.quote(spark, name) for name in ("user_id", "reviews", "stated_reviews")
    )
    return read_query(
        spark,
        database,
        f"SELECT {user_id}, {reviews} AS {stated_reviews} FROM {table}",
        split_by="user_id",
    )
