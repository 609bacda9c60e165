"""Dataset segmentation by relevance, impact and accessibility.

Eligible datasets are scored 1 to 4 on ML relevance and on their
publication's attention score by quartile cuts, and on licence
accessibility; the relevance and impact scores are combined and, with
accessibility, give one of six segments. Each dataset then appears once per
health research area of its publication.

The cuts are six numbers. Approximate cuts come from mergeable sketches;
exact cuts refine a sketch (see :mod:`impactlens.functions.quantiles`). The
six numbers are fetched once and enter the scoring as literals, so scoring
is a projection of the features: no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.functions import rules
from impactlens.functions.quantiles import approx_cuts, cuts_row, exact_cuts
from impactlens.functions.windows import rows_before, value_cells
from impactlens.operators.datasets import eligible_datasets
from impactlens.operators.publications import journal_impact
from impactlens.session import checkpoint_root

SEGMENT_COLUMNS = [
    "Dataset",
    "ML_relevance",
    "alt_metric_score",
    "license_severity",
    "category",
    "num_associated_clinical_trials",
    "num_associated_grants",
    "org_countries",
    "publication_date",
    "segment",
    "repository_url",
]


def _measures():
    return {
        "impact": F.col("impact"),
        "relevance": F.when(F.col("relevance") > 0, F.col("relevance")),
    }


def quartile_cuts(features: DataFrame, exact: bool = False) -> DataFrame:
    """Cuts at 25, 50 and 75 percent of impact (all rows) and of positive relevance.

    One row per measure: ``measure``, ``n``, ``q25``, ``q50``, ``q75``.
    """
    return (exact_cuts if exact else approx_cuts)(features, _measures())


def measure_scores(features: DataFrame, exact: bool = False) -> tuple[Column, Column]:
    """The relevance and the impact score, as expressions of ``relevance`` and ``impact`` under the cuts of ``features``."""
    cuts = cuts_row(quartile_cuts(features, exact), {"impact": "imp", "relevance": "rel"}).first()
    cut = {name: F.lit(cuts[name]).cast("double") for name in cuts.asDict()}
    return (
        C.quartile_score("relevance", cut["rel_q25"], cut["rel_q50"], cut["rel_q75"]),
        C.quartile_score("impact", cut["imp_q25"], cut["imp_q50"], cut["imp_q75"]),
    )


def score_datasets(features: DataFrame, exact: bool = False) -> DataFrame:
    """Eligible datasets with relevance, impact, accessibility, combined score and segment."""
    rel, imp = measure_scores(features, exact)
    combined = C.combined_score(rel, imp)
    access = C.accessibility("license_severity")
    return features.select(
        *features.columns,
        rel.alias("rel_score"),
        imp.alias("imp_score"),
        access.alias("acc_score"),
        combined.alias("rel_imp_combo"),
        C.segment_label(combined, access).alias("segment"),
    )


def segments_from_scores(scored: DataFrame) -> DataFrame:
    """One row per scored dataset and element of its publication's categories.

    A NULL element is labelled ``Not specified``; a publication with no
    categories leaves its datasets out. Identical rows are kept.
    """
    return scored.select(
        F.col("title").alias("Dataset"),
        F.col("relevance").alias("ML_relevance"),
        F.col("impact").alias("alt_metric_score"),
        "license_severity",
        F.explode("categories").alias("_category"),
        "num_associated_clinical_trials",
        "num_associated_grants",
        "org_countries",
        F.col("dataset_date").alias("publication_date"),
        "segment",
        "repository_url",
    ).withColumn(
        "_category", F.coalesce("_category", F.lit(rules.UNSPECIFIED_CATEGORY))
    ).withColumnRenamed("_category", "category").select(*SEGMENT_COLUMNS)


def checkpointed_features(datasets: DataFrame, pubs: DataFrame) -> DataFrame:
    """Eligible dataset features, checkpointed to the session's checkpoint folder.

    The cuts and the scoring both read the features (exact cuts read them
    three times); the checkpoint runs the dataset-publication join once.
    """
    checkpoint_root(datasets.sparkSession)
    return eligible_datasets(datasets, pubs).checkpoint(eager=True)


def dataset_segments(datasets: DataFrame, pubs: DataFrame, exact: bool = False) -> DataFrame:
    """The segmentation, one row per eligible dataset and category."""
    return segments_from_scores(score_datasets(checkpointed_features(datasets, pubs), exact))


def dataset_segment_counts(segments: DataFrame) -> DataFrame:
    """Per (segment, category): rows, mean relevance, mean score and lowest licence rank."""
    return segments.groupBy("segment", "category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("ML_relevance").alias("mean_relevance"),
        F.avg("alt_metric_score").alias("mean_score"),
        F.min("license_severity").alias("min_severity"),
    )


def segments_by_host(scored: DataFrame) -> DataFrame:
    """Per (repository host, segment): scored datasets, mean relevance and score, lowest licence rank.

    Each scored dataset counts once, before the category fan-out, so the
    table says where the datasets of each segment are deposited, and so
    which repositories to draw on first. Hosts are case-folded; a URL
    without a scheme has a NULL host, which is a group of its own.
    """
    return scored.groupBy(C.url_host("repository_url").alias("host"), "segment").agg(
        F.count(F.lit(1)).alias("n_datasets"),
        F.avg("relevance").alias("mean_relevance"),
        F.avg("impact").alias("mean_score"),
        F.min("license_severity").alias("min_severity"),
    )


def starred_datasets(scored: DataFrame) -> DataFrame:
    """The scored datasets worth adopting: Gold star and Silver star."""
    return scored.filter(F.col("segment").isin(rules.GOLD_STAR, rules.SILVER_STAR))


def adoption_queue(scored: DataFrame) -> DataFrame:
    """Gold star, then Silver star datasets in order of relevance and impact, with their ``position`` per repository host.

    Each dataset has one place. Relevance is compared to six decimals, and ties
    go to the smaller id. Datasets without a host form a queue of their own.
    """
    starred = starred_datasets(scored).select(
        "*",
        C.url_host("repository_url").alias("host"),
        (F.col("segment") != rules.GOLD_STAR).alias("_silver"),
        F.round("relevance", 6).alias("_relevance"),
    )
    # A host's datasets are put in order within cells of like relevance, never all in one task.
    starred = starred.withColumn("_cell", F.struct("_silver", value_cells(starred, "_relevance").alias("relevance")))
    queue = rows_before(starred, ["host"], "_cell", ["_silver", F.desc("_relevance"), F.desc("impact"), "id"], "_before")
    return queue.select(
        "host",
        (F.col("_before") + 1).alias("position"),
        "id",
        "title",
        "segment",
        F.col("relevance").alias("ML_relevance"),
        F.col("impact").alias("alt_metric_score"),
        F.col("license_severity").cast("long").alias("license_severity"),
        "repository_url",
    )


def gold_star_publications(datasets: DataFrame, pubs: DataFrame, exact: bool = True) -> DataFrame:
    """Publications named by Gold star datasets, with their impact features.

    A dataset is gold when its scored row is ``Gold star``, whether or not it
    survives the category fan-out. The journal impact score is the running
    one over the whole corpus, attached only to the gold publications.
    """
    scored = score_datasets(checkpointed_features(datasets, pubs), exact)
    gold = (
        scored.filter(F.col("segment") == rules.GOLD_STAR)
        .groupBy(F.col("publication_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_gold_datasets"))
    )
    own = pubs.join(gold, "id", "left_semi").select(
        "id",
        F.coalesce(C.concept_relevance("concepts"), F.lit(0.0)).alias("ML_relevance"),
    )
    # The score comes with the journal-history row, so the history's totals and
    # the rows they attach to share one shuffle of the publications.
    journal = journal_impact(pubs, only=gold.select("id"), with_score=True).select(
        "id", F.col("score").alias("alt_score"), "journal_impact_score"
    )
    return gold.join(own, "id").join(journal, "id", "left").select(
        "id", "n_gold_datasets", "alt_score", "journal_impact_score", "ML_relevance"
    )
