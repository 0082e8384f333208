"""Full warehouse refresh from a delivery of four files: staging, core, marts, then the correlation table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.errors import MissingTableError, PlaymillError
from playmill.plans import core, marts, staging
from playmill.plans.journal import RunJournal
from playmill.schemas import CORE, MART, STAGING
from playmill.session import run_concurrently
from playmill.sources.csv_files import LATIN_1
from playmill.sources.delivery import DELIVERY_FILES, validate_delivery
from playmill.sources.inputs import ValidatedInput
from playmill.sources.tables import LoadReport
from playmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

TABLES = (
    *((layer, name) for layer in (STAGING, CORE) for name in DELIVERY_FILES),
    *((MART, name) for name in (marts.HOURS_MART, marts.PRICE_MART, marts.TAGS_MART)),
)

Step = Callable[[], LoadReport]

# Steps keyed by target table. Steps in a phase are independent of each other but depend on all earlier phases.
Phase = dict[str, Step]


@dataclass(frozen=True)
class RefreshOptions:
    """Input handling options for a refresh.

    Attributes:
        clean: drop CSV records that are incomplete, duplicated or fail type conversion.
        filter_reviews: stage only the reviews of staged games.
        fail_on_reject: fail on the first rejected record instead of quarantining it.
        encoding: the character encoding of the CSV files.
        date_format: the Spark datetime pattern for dates in the files; ISO by default.
    """

    clean: bool = False
    filter_reviews: bool = False
    fail_on_reject: bool = False
    encoding: str = LATIN_1
    date_format: str | None = None


def _staging_phases(
    warehouse: Warehouse, sources: Mapping[str, ValidatedInput], options: RefreshOptions
) -> list[Phase]:
    base_kwargs = {"fail_on_reject": options.fail_on_reject}
    csv_kwargs = {"encoding": options.encoding, "clean": options.clean, **base_kwargs}
    dated_csv_kwargs = {**csv_kwargs, "date_format": options.date_format}

    def load_reviews() -> LoadReport:
        game_ids = (
            staging.retained_game_ids(warehouse) if options.filter_reviews else None
        )
        return staging.load_reviews(
            warehouse, sources["recommendations"], of_games=game_ids, **dated_csv_kwargs
        )

    review_steps = {"staging.recommendations": load_reviews}
    other_steps = {
        "staging.games": partial(
            staging.load_games, warehouse, sources["games"], **dated_csv_kwargs
        ),
        "staging.users": partial(
            staging.load_users, warehouse, sources["users"], **csv_kwargs
        ),
        "staging.metadata": partial(
            staging.load_metadata, warehouse, sources["metadata"], **base_kwargs
        ),
    }
    return (
        [other_steps, review_steps]
        if options.filter_reviews
        else [review_steps | other_steps]
    )


def _downstream_phases(warehouse: Warehouse, fail_on_reject: bool) -> list[Phase]:
    return [
        {
            "core.recommendations": partial(
                core.build_core_reviews, warehouse, fail_on_reject=fail_on_reject
            ),
            "core.games": partial(
                core.build_core_games, warehouse, fail_on_reject=fail_on_reject
            ),
            "core.users": partial(
                core.build_core_users, warehouse, fail_on_reject=fail_on_reject
            ),
            "core.metadata": partial(core.build_core_metadata, warehouse),
        },
        {
            f"mart.{marts.HOURS_MART}": partial(marts.build_hours_mart, warehouse),
            f"mart.{marts.PRICE_MART}": partial(marts.build_price_mart, warehouse),
            f"mart.{marts.TAGS_MART}": partial(marts.build_tags_mart, warehouse),
        },
        {f"mart.{marts.CORRELATION}": partial(marts.build_correlation, warehouse)},
    ]


def refresh(
    warehouse: Warehouse,
    input_folder: str,
    options: RefreshOptions = RefreshOptions(),
    *,
    before_step: Callable[[str], None] = lambda step: None,
) -> dict[str, LoadReport]:
    """Rebuild every table from the files in ``input_folder`` and return a report per ``layer.table``.

    Nothing is written if a file is missing or empty. A failed step is retried once before the run is aborted;
    input errors are not retried. Rerunning with the same files and options skips the completed steps.
    ``before_step`` is called before each attempt and may raise to abort that attempt.
    """
    spark = warehouse.spark
    sources = validate_delivery(spark, input_folder)
    fingerprints = {table: source.fingerprint for table, source in sources.items()}
    journal = RunJournal(warehouse, {"files": fingerprints, "options": asdict(options)})
    is_resumed = bool(journal.finished)

    def run_step(name: str, step: Step, retries: int = 1) -> None:
        try:
            before_step(name)
            journal.record(name, step())
        except Exception as error:
            if not retries or isinstance(error, PlaymillError):
                raise
            logger.warning("%s failed and is tried again: %s", name, error)
            run_step(name, step, retries - 1)

    for phase in [
        *_staging_phases(warehouse, sources, options),
        *_downstream_phases(warehouse, options.fail_on_reject),
    ]:
        pending = {
            name: partial(run_step, name, step)
            for name, step in phase.items()
            if name not in journal.finished
        }
        run_concurrently(spark, pending)
    if is_resumed:
        register_tables(warehouse)
    journal.close()
    return journal.finished


def require_staging(warehouse: Warehouse) -> None:
    """Complete any interrupted staging merge, and raise if any of the four staging tables is missing."""
    tables = [warehouse.table(STAGING, name) for name in DELIVERY_FILES]
    for table in tables:
        table.finish_pending()
    if missing := [table.name for table in tables if not table.exists()]:
        raise MissingTableError(
            f"Staging lacks {', '.join(missing)} in {warehouse.root}"
        )


def rebuild(
    warehouse: Warehouse, *, fail_on_reject: bool = False
) -> dict[str, LoadReport]:
    """Rebuild core, the marts and the correlation table from the current staging data.

    This includes changes from individual loads and streaming jobs. Nothing is written if a staging table is missing.
    """
    require_staging(warehouse)
    reports = {}
    for phase in _downstream_phases(warehouse, fail_on_reject):
        reports |= run_concurrently(warehouse.spark, phase)
    return reports


def register_tables(warehouse: Warehouse) -> None:
    """Register a warehouse's tables and view in the catalog of a session that didn't build them."""
    warehouse.publish_stored_tables()
    if (reviews := warehouse.table(STAGING, "recommendations")).exists():
        marts.publish_hours_view(reviews)


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the current ``row_count`` of each staging, core and mart table."""
    counts = (
        warehouse.table(layer, name)
        .read()
        .agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for layer, name in TABLES
    )
    return reduce(DataFrame.unionByName, counts)


def mart_overview(warehouse: Warehouse) -> DataFrame:
    """Union all stored marts and the correlation into one table."""
    names = (marts.HOURS_MART, marts.PRICE_MART, marts.TAGS_MART, marts.CORRELATION)
    return marts.overview(*(warehouse.table(MART, name).read() for name in names))
