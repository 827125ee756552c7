"""The end-to-end pipeline, from landed files to gold views."""

from collections.abc import Sequence
from dataclasses import dataclass

from forecourt.operators.gate import ValidationRule
from forecourt.plans.deploy import deploy
from forecourt.plans.ingest import IngestReport, ingest_csv
from forecourt.plans.publish import PublishReport, publish
from forecourt.sources.lake import Lake


@dataclass(frozen=True)
class PipelineReport:
    """Results of each pipeline stage."""

    ingested: IngestReport
    published: PublishReport
    deployed: dict[str, str]


def run_pipeline(
    lake: Lake,
    location: str,
    run: str | None = None,
    rules: Sequence[ValidationRule] = (),
) -> PipelineReport:
    """Ingest the CSV files at ``location``, then publish and deploy. A failed stage aborts the run."""
    ingest_report = ingest_csv(lake, location, run, rules)
    publish_report = publish(lake, ingest_report.run)
    return PipelineReport(ingest_report, publish_report, deploy(lake))
