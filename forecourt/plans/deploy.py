"""Register the silver and quarantine tables and the six gold views in the catalog for SQL users.

Persistent views must be defined in SQL, so the definitions in ``views/`` duplicate the logic in
``operators.gold``. Tests verify that both produce the same results.
"""

from collections.abc import Callable
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import sum_or_zero
from forecourt.operators.gold import EMERGING_SINCE
from forecourt.runtime.frames import union_by_name
from forecourt.sources.catalog import QUARANTINE_TABLE, SILVER_TABLE, Catalog
from forecourt.sources.lake import Lake

# Maps each gold view to the column summed for its control total.
GOLD_VIEWS = {
    "gold_market_leaders": "total_units",
    "gold_yoy_growth": "total_units",
    "gold_monthly_trend": "total_market_units",
    "gold_brand_concentration": "total_brands",
    "gold_emerging_brands": "total_units",
    "gold_quality_metrics": "rejected_count",
}
DEPLOYED = "deployed"


class DeployError(RuntimeError):
    """Raised when any table or view fails to deploy. ``outcomes`` holds the status of each one."""

    def __init__(self, outcomes: dict[str, str]):
        super().__init__(
            "\n".join(f"{name}: {outcome}" for name, outcome in outcomes.items())
        )
        self.outcomes = outcomes


def deploy(lake: Lake) -> dict[str, str]:
    """Create or update every table and view definition, and return the outcome of each.

    The views are not materialized, so they reflect every later publish. If a definition fails, the
    remaining ones are still attempted before :class:`DeployError` is raised.
    """
    catalog = lake.catalog
    definitions: dict[str, Callable[[], None]] = {
        SILVER_TABLE: lambda: catalog.switch(SILVER_TABLE, lake.silver),
        QUARANTINE_TABLE: lambda: catalog.declare(QUARANTINE_TABLE, lake.quarantine),
        **{view: partial(_define_gold_view, catalog, view) for view in GOLD_VIEWS},
    }
    outcomes, errors = {}, []
    for name, define in definitions.items():
        try:
            define()
            outcomes[name] = DEPLOYED
        except Exception as error:
            outcomes[name] = f"failed: {error}"
            errors.append(error)
    if errors:
        raise DeployError(outcomes) from errors[0]
    return outcomes


def compute_control_totals(catalog: Catalog) -> DataFrame:
    """Query each gold view by name and return its ``row_count`` and control ``total``."""
    return union_by_name(
        catalog.read(view).agg(
            F.lit(view).alias("view_name"),
            F.count("*").alias("row_count"),
            sum_or_zero(column).alias("total"),
        )
        for view, column in GOLD_VIEWS.items()
    )


def _define_gold_view(catalog: Catalog, view: str) -> None:
    template = (resources.files(__package__) / "views" / f"{view}.sql").read_text()
    query = template.format(
        silver=catalog.qualified(SILVER_TABLE),
        quarantine=catalog.qualified(QUARANTINE_TABLE),
        emerging_since=EMERGING_SINCE,
    )
    catalog.define_view(view, query)
