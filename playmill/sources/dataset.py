"""A snapshot of the store's data as a folder of Parquet tables.

Four typed tables contain the data loaded so far. Four ``raw_`` tables contain the next delivery as strings, with
each record's position in its source file in ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from playmill import schemas
from playmill.schemas import STAGING
from playmill.sources import files
from playmill.sources.delivery import Delivery
from playmill.sources.warehouse import Warehouse


def _raw_schema(*column_names: str) -> StructType:
    return StructType(
        [StructField("line_no", LongType()), *schemas.text_columns(column_names)]
    )


TABLES = {
    "games": schemas.GAMES,
    "recommendations": schemas.REVIEWS,
    "users": schemas.USERS,
    "games_metadata": schemas.METADATA,
    "raw_games": _raw_schema(*schemas.GAMES.names),
    "raw_recommendations": _raw_schema(*schemas.REVIEWS.names),
    "raw_users": _raw_schema(*schemas.USERS.names),
    "raw_metadata": _raw_schema("line"),
}

_STAGING_NAMES = {
    "games": "games",
    "recommendations": "recommendations",
    "users": "users",
    "games_metadata": "metadata",
}


class Dataset:
    """Reader for the tables in ``folder``, each stored as a file or folder named ``<table>.parquet``.

    ``folder`` can also be a warehouse root, in which case the four typed tables are read from its staging layer.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._is_warehouse = files.exists(spark, f"{self.folder}/{STAGING}")

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        if self._is_warehouse and table in _STAGING_NAMES:
            return (
                Warehouse(self.spark, self.folder)
                .table(STAGING, _STAGING_NAMES[table])
                .rows_folder
            )
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        stored_df = self._as_stored(table)
        schema = TABLES[table]
        if not self._is_warehouse:
            return stored_df
        # Staging column types depend on which loader wrote the table.
        return stored_df.select(
            [
                stored_df[field.name].try_cast(field.dataType).alias(field.name)
                for field in schema
            ]
        )

    def _as_stored(self, table: str) -> DataFrame:
        if self._is_warehouse:
            return self.spark.read.parquet(
                self.path(table), recursiveFileLookup=True
            ).select(TABLES[table].names)
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    def as_staging(self, *tables: str) -> Warehouse:
        """Create a temporary warehouse with the given typed tables as its staging layer, without copying data."""
        warehouse = Warehouse.temporary(self.spark)
        for table in tables:
            warehouse.publish(
                STAGING,
                _STAGING_NAMES[table],
                self.path(table),
                self._as_stored(table).schema,
            )
        return warehouse

    @property
    def games(self) -> DataFrame:
        """Store listings. IDs may be null or duplicated."""
        return self.read("games")

    @property
    def reviews(self) -> DataFrame:
        """Reviews, including duplicates and reviews of games missing from ``games``."""
        return self.read("recommendations")

    @property
    def users(self) -> DataFrame:
        """User accounts. IDs may be null or duplicated."""
        return self.read("users")

    @property
    def metadata(self) -> DataFrame:
        """Game metadata, with one tag list per game."""
        return self.read("games_metadata")

    @property
    def raw_games(self) -> DataFrame:
        """The raw games file, as string columns."""
        return self.read("raw_games")

    @property
    def raw_reviews(self) -> DataFrame:
        """The raw reviews file, as string columns."""
        return self.read("raw_recommendations")

    @property
    def raw_users(self) -> DataFrame:
        """The raw users file, as string columns."""
        return self.read("raw_users")

    @property
    def raw_metadata(self) -> DataFrame:
        """The raw JSON Lines file, as ``position`` and ``line`` columns."""
        return self.read("raw_metadata").withColumnRenamed("line_no", "position")

    @property
    def delivery(self) -> Delivery:
        """The four ``raw_`` tables as a ``Delivery``."""
        raw_dfs = (self.raw_games, self.raw_reviews, self.raw_users)
        return Delivery(
            *(df.withColumnRenamed("line_no", "position") for df in raw_dfs),
            self.raw_metadata,
        )
