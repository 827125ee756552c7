"""Registry of named reports that can be run against a live lake."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import DEFAULT_YEARS
from forecourt.models import forecast, imputation, segments, survival
from forecourt.operators import (
    audits,
    gold,
    kpis,
    lookups,
    quality,
    reports,
    runs,
    sketches,
    spelling,
    trends,
)
from forecourt.operators.figures import get_monthly_quantities
from forecourt.sources.lake import Lake
from forecourt.sources.run_log import utc_now


@dataclass(frozen=True)
class ReportRequest:
    """Report inputs: the lake, plus the year and brands for reports that need them.

    Time series are limited to the valid range given by ``years``.
    """

    lake: Lake
    chosen_year: int | None = None
    chosen_brands: Sequence[str] = ()
    years: range = DEFAULT_YEARS

    def of_year(self, df: DataFrame) -> DataFrame:
        """Filter to ``chosen_year``, or return all rows if it is not set."""
        return (
            df
            if self.chosen_year is None
            else df.filter(F.col("year") == self.chosen_year)
        )

    @property
    def year(self) -> int:
        return utc_now().year if self.chosen_year is None else self.chosen_year

    @property
    def brands(self) -> Sequence[str]:
        if not self.chosen_brands:
            raise ValueError("this report needs at least one brand")
        return self.chosen_brands

    @property
    def bronze(self) -> DataFrame:
        return self.lake.bronze.read()

    @property
    def quarantine(self) -> DataFrame:
        return self.lake.quarantine.read()

    @property
    def silver(self) -> DataFrame:
        return self.lake.silver.read()

    @property
    def figures(self) -> DataFrame:
        return get_monthly_quantities(self.silver, self.years)

    @property
    def spellings(self) -> DataFrame:
        return spelling.cluster_brand_spellings(self.silver)

    @property
    def serving(self) -> DataFrame:
        return self.lake.serving.read(self.chosen_brands or None)

    @property
    def publish_runs(self) -> DataFrame:
        return self.lake.publish_runs.read()


REPORTS: dict[str, Callable[[ReportRequest], DataFrame]] = {
    "market-leaders": lambda r: r.of_year(gold.market_leaders(r.silver)),
    "yoy-growth": lambda r: gold.yoy_growth(r.silver, r.chosen_year),
    "monthly-trend": lambda r: r.of_year(gold.monthly_trend(r.silver)),
    "market-share": lambda r: r.of_year(gold.market_share(r.silver)),
    "emerging-brands": lambda r: r.of_year(gold.emerging_brands(r.silver)),
    "entry-years": lambda r: gold.entry_years(r.silver),
    "entries-and-exits": lambda r: r.of_year(gold.entries_and_exits(r.silver)),
    "latest-figure-leaders": lambda r: r.of_year(
        gold.deduplicated_market_leaders(r.silver)
    ),
    "canonical-leaders": lambda r: r.of_year(
        gold.market_leaders_by_canonical_make(r.silver, r.spellings)
    ),
    "brand-years": lambda r: r.of_year(r.lake.brand_years.read()),
    "year-lists": lambda r: reports.build_yearly_rankings(r.silver, r.year),
    "top-leaders": lambda r: reports.get_top_leaders(r.silver, r.year),
    "growth-ranking": lambda r: reports.rank_brands_by_growth(r.silver, r.year),
    "top-emerging": lambda r: reports.get_top_emerging_brands(r.silver, r.year),
    "latest-months": lambda r: reports.get_latest_months(r.silver),
    "concentration": lambda r: reports.get_concentration_history(r.silver),
    "analytics-panels": lambda r: r.of_year(
        reports.build_analytics_panels(r.silver, r.years)
    ),
    "brand-trend": lambda r: reports.get_brand_trend(r.silver, r.brands),
    "brands": lambda r: lookups.list_manufacturers(r.serving),
    "brand-documents": lambda r: lookups.build_brand_documents(r.serving),
    "brand-kpis": lambda r: kpis.kpis_by_brand_and_period(r.serving, r.years),
    "overview": lambda r: kpis.brand_group_overview(r.serving, r.brands),
    "distribution": lambda r: kpis.distribution(r.serving, r.brands),
    "health": lambda r: runs.build_health_summary(r.quarantine, r.publish_runs),
    "recent-runs": lambda r: runs.get_recent_runs(r.publish_runs, utc_now()),
    "publish-history": lambda r: runs.compute_publish_history(r.bronze, r.publish_runs),
    "publish-freshness": lambda r: runs.compute_publish_freshness(
        r.bronze, r.publish_runs
    ),
    "quality-history": lambda r: quality.daily_reject_history(r.quarantine, r.bronze),
    "error-types": lambda r: quality.error_type_totals(r.quarantine),
    "error-reasons": lambda r: quality.reason_breakdown(r.quarantine),
    "serving-drift": lambda r: audits.detect_serving_drift(
        r.bronze, r.lake.serving.read()
    ),
    "revisions": lambda r: audits.build_revision_history(r.bronze),
    "missing-months": lambda r: audits.find_missing_months(r.bronze, r.years),
    "outliers": lambda r: audits.find_quantity_outliers(r.bronze),
    "spellings": lambda r: r.spellings,
    "active-brands": lambda r: sketches.estimate_active_brands(r.silver),
    "quantity-quantiles": lambda r: sketches.estimate_quantity_quantiles(r.silver),
    "seasonality": lambda r: trends.compute_seasonality(r.figures),
    "trailing-growth": lambda r: trends.compute_trailing_year_growth(r.figures),
    "trend-lines": lambda r: trends.fit_trend_lines(r.figures),
    "month-estimates": lambda r: imputation.impute_missing_months(r.figures),
    "forecast": lambda r: forecast.forecast_year(r.figures, r.year),
    "season-segments": lambda r: segments.cluster_seasonal_profiles(r.figures),
    "entrant-survival": lambda r: survival.predict_survival(r.silver),
}
