"""The summary views behind the impact dashboard, as one tidy table.

Rows are (view, label, measure, value): publications per type with their
mean attention score, dataset rows per segment, ML patents per office
group, and patents in force per subject type at each year end. Each view
is a small grouped aggregate; the union is a few hundred rows at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions import rules
from impactlens.plans import dataset_segments as DS
from impactlens.plans import patent_cohorts as PC


def _tidy(view: str, df: DataFrame, label: str, measures: dict[str, F.Column]) -> DataFrame:
    aggregated = df.groupBy(F.col(label).cast("string").alias("label")).agg(
        *[expr.cast("double").alias(name) for name, expr in measures.items()]
    )
    rows = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("value")) for n in measures])
    return aggregated.select(F.lit(view).alias("view"), "label", F.inline(rows))


def impact_dashboard(pubs: DataFrame, datasets: DataFrame, patents: DataFrame) -> DataFrame:
    """Dashboard views: publication types, dataset segments, ML patents by office, patents in force."""
    score = F.col("altmetrics.score")
    by_type = _tidy(
        "publications_by_type",
        pubs,
        "type",
        {"publications": F.count(F.lit(1)), "mean_score": F.avg(score), "scored": F.count(score)},
    )
    segments = DS.dataset_segments(datasets, pubs, exact=True)
    by_segment = _tidy("dataset_segments", segments, "segment", {"rows": F.count(F.lit(1))})
    portfolio = PC.patent_portfolio(patents)
    ml_offices = _tidy(
        "ml_patents_by_office",
        portfolio,
        "jurisdiction",
        {"patents": F.count(F.lit(1)), "ml_patents": F.count_if("contains_ML")},
    )
    in_force = _tidy(
        "patents_in_force",
        portfolio,
        "patent_type",
        {f"total_{y}": F.sum(f"active_{y}") for y in rules.COHORT_YEARS},
    )
    return by_type.unionByName(by_segment).unionByName(ml_offices).unionByName(in_force)
