"""What lies ahead of a dataset: patents in the way of adopting it, others to use in its place, and the segment it may come to belong to."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.functions import rules
from impactlens.operators.datasets import licensed_datasets
from impactlens.operators.subjects import closest_in_subject, weighted_subjects
from impactlens.plans.dataset_segments import checkpointed_features, measure_scores, starred_datasets
from impactlens.plans.patent_cohorts import patent_portfolio

PREDICTORS = ["relevance", "license_severity", "num_associated_grants", "org_countries", "year"]

#: One in so many covered datasets is kept out of the fit that measures the accuracy.
HELD_OUT = 5

#: Covered datasets in one task of the fit.
ROWS_PER_TASK = 200_000


def legal_clearance(starred: DataFrame, pubs: DataFrame, patents: DataFrame) -> DataFrame:
    """Per dataset: the granted patents tied to its publication, those with ML content, and the last expiry date.

    A patent is tied to a publication if either names the other. Links are
    gathered from both sides and made distinct before patents are counted,
    so one found both ways counts once. Ids of no portfolio patent are ignored.
    """
    wanted = starred.select("publication_id").distinct()
    by_patent = patents.select(F.explode("publication_ids").alias("publication_id"), F.col("id").alias("patent_id"))
    by_publication = pubs.select(F.col("id").alias("publication_id"), F.explode("patent_ids").alias("patent_id"))
    links = by_patent.unionByName(by_publication).join(wanted, "publication_id", "left_semi").distinct()
    granted = patent_portfolio(patents).select(F.col("id").alias("patent_id"), "contains_ML", "expiration_date")
    tied = links.join(granted, "patent_id").groupBy("publication_id").agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.count_if("contains_ML").cast("long").alias("n_ml_patents"),
        F.max("expiration_date").alias("last_expiry"),
    )
    return starred.join(tied, "publication_id", "left").select(
        "id",
        "title",
        "segment",
        F.coalesce("n_patents", F.lit(0)).cast("long").alias("n_patents"),
        F.coalesce("n_ml_patents", F.lit(0)).cast("long").alias("n_ml_patents"),
        "last_expiry",
    )


def dataset_substitutes(scored: DataFrame, datasets: DataFrame, k: int = 3) -> DataFrame:
    """Per dataset that is difficult to access: the ``k`` datasets worth adopting that are closest to it in subject.

    One without any such dataset has a single row, without a substitute.
    """
    (subjects,) = weighted_subjects(datasets)
    restricted = scored.where(F.col("segment") == rules.DIFFICULT_TO_ACCESS).select("id")
    adoptable = starred_datasets(scored).select("id", "segment")
    closest = closest_in_subject(subjects.join(restricted, "id", "left_semi"), subjects.join(adoptable, "id", "left_semi"), k)
    named = closest.join(adoptable.select(F.col("id").alias("other_id"), F.col("segment").alias("substitute_segment")), "other_id")
    return restricted.join(named, "id", "left").select(
        "id",
        F.coalesce("position", F.lit(1)).cast("long").alias("position"),
        F.col("other_id").alias("substitute_id"),
        "similarity",
        "substitute_segment",
    )


def patent_subject_conflicts(
    scored: DataFrame, datasets: DataFrame, patents: DataFrame, year: int = rules.COHORT_YEARS[0], k: int = 10
) -> DataFrame:
    """Per dataset worth adopting: the ``k`` machine-learning patents in force at the end of ``year`` that are closest in subject.

    Whether a patent is linked to the dataset's publication plays no part.
    """
    of_datasets, of_patents = weighted_subjects(datasets, patents)
    in_force = patent_portfolio(patents, [year]).where(F.col("contains_ML") & (F.col(f"active_{year}") == 1))
    closest = closest_in_subject(
        of_datasets.join(starred_datasets(scored), "id", "left_semi"), of_patents.join(in_force, "id", "left_semi"), k
    )
    return closest.join(in_force.withColumnRenamed("id", "other_id"), "other_id").select(
        F.col("id").alias("dataset_id"), "position", F.col("other_id").alias("patent_id"), "similarity", "jurisdiction", "current_assignees", "expiration_date"
    )


def _with_predictors(features: DataFrame) -> DataFrame:
    """``features`` with the predictors in a vector; an unknown year is 0, apart from all known ones."""
    dated = features.withColumn("year", F.coalesce(F.year("dataset_date"), F.lit(0)))
    return VectorAssembler(inputCols=PREDICTORS, outputCol="predictors").transform(dated)


def _tree(labelled: DataFrame):
    """A decision tree for ``imp_score``. The rows are dealt and sorted by id, so that the same rows give the same tree."""
    n_tasks = labelled.count() // ROWS_PER_TASK + 1
    in_order = labelled.repartition(n_tasks, "id").sortWithinPartitions("id").select("predictors", F.col("imp_score").cast("double").alias("label"))
    return DecisionTreeClassifier(featuresCol="predictors", maxDepth=6, maxBins=128, seed=7).fit(in_order)


def _agreement(column: Column) -> Column:
    return F.avg(column.cast("double"))


def segment_forecast(datasets: DataFrame, pubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecast impact scores and segments of licensed datasets without a scored publication, and a record of the accuracy.

    A decision tree learns the impact score (1 to 4, under the exact cuts)
    from all covered datasets. The record tells how often a tree fitted
    without every fifth of them forecasts those rightly, beside how often the
    commonest score would. Without covered datasets the forecasts are NULL.
    """
    spark = datasets.sparkSession
    covered = checkpointed_features(datasets, pubs)
    open_datasets = licensed_datasets(datasets).join(covered.select("id"), "id", "left_anti")
    record = "n_covered long, n_held_out long, accuracy double, commonest_accuracy double"
    if covered.isEmpty():
        nothing = F.lit(None)
        forecast = open_datasets.select(
            "id", F.col("relevance").alias("ML_relevance"), "license_severity", nothing.cast("long").alias("predicted_impact"), nothing.cast("string").alias("segment")
        )
        return forecast, spark.createDataFrame([(0, 0, None, None)], record)

    relevance_score, impact_score = measure_scores(covered, exact=True)
    labelled = _with_predictors(covered).select("id", "predictors", impact_score.alias("imp_score")).checkpoint()
    kept_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    fitted, held_out = labelled.where(~kept_out), labelled.where(kept_out)
    accuracy = (None, None)
    if not fitted.isEmpty():
        commonest = fitted.groupBy("imp_score").count().orderBy(F.desc("count"), "imp_score").first()["imp_score"]
        tested = _tree(fitted).transform(held_out)
        accuracy = tested.agg(_agreement(F.col("prediction") == F.col("imp_score")), _agreement(F.col("imp_score") == commonest)).first()
    measured = spark.createDataFrame([(labelled.count(), held_out.count(), *accuracy)], record)

    forecast = _tree(labelled).transform(_with_predictors(open_datasets)).withColumn("predicted_impact", F.col("prediction").cast("long"))
    segment = C.segment_label(C.combined_score(relevance_score, "predicted_impact"), C.accessibility("license_severity"))
    return forecast.select("id", F.col("relevance").alias("ML_relevance"), "license_severity", "predicted_impact", segment.alias("segment")), measured
