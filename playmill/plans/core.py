"""Rebuild the core layer from staging by casting rows to the narrower, declared types. No shuffle is needed.

Rows with a value that doesn't fit the schema are quarantined. With ``fail_on_reject`` the build fails instead, and
the existing table is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmill.operators.conversion import convert_for_insert
from playmill.schemas import CORE, CORE_GAMES, CORE_REVIEWS, METADATA, STAGING, USERS
from playmill.sources.tables import LoadReport
from playmill.sources.warehouse import Warehouse


def _promote_to_core(
    warehouse: Warehouse, table_name: str, schema: StructType, fail_on_reject: bool
) -> LoadReport:
    converted = convert_for_insert(warehouse.table(STAGING, table_name).read(), schema)
    return warehouse.table(CORE, table_name, schema).replace(
        converted, fail_on_reject=fail_on_reject
    )


def build_core_games(
    warehouse: Warehouse, *, fail_on_reject: bool = False
) -> LoadReport:
    """Overwrite the core games table: seven columns, with a typed release date, bounded strings and a decimal price."""
    return _promote_to_core(warehouse, "games", CORE_GAMES, fail_on_reject)


def build_core_reviews(
    warehouse: Warehouse, *, fail_on_reject: bool = False
) -> LoadReport:
    """Overwrite the core reviews table.

    ``hours`` is rounded half to even, and ``date`` and ``is_recommended`` are stored as strings.
    """
    return _promote_to_core(warehouse, "recommendations", CORE_REVIEWS, fail_on_reject)


def build_core_users(
    warehouse: Warehouse, *, fail_on_reject: bool = False
) -> LoadReport:
    """Overwrite the core users table. Only users that were staged with inferred types can fail conversion."""
    return _promote_to_core(warehouse, "users", USERS, fail_on_reject)


def filter_tagged_games(metadata: DataFrame) -> DataFrame:
    """Return the games with a non-empty ``tags`` array. Null and empty-string tags count as elements."""
    return metadata.filter(F.size("tags") > 0)


def build_core_metadata(warehouse: Warehouse) -> LoadReport:
    """Overwrite the core metadata table with the games that have tags."""
    return warehouse.table(CORE, "metadata", METADATA).replace(
        filter_tagged_games(warehouse.table(STAGING, "metadata").read())
    )
