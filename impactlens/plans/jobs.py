"""Runnable jobs: one function per published analysis.

Each job takes a ``SparkSession`` and the folder holding the corpus tables
(one ``<table>.parquet`` per table), reads only the tables it needs by their
declared schema, and returns the result as a DataFrame. With ``curated`` the
folder is the output of the curated load, whose rows need no deduplication.
Jobs that publish a table write it first (replacing any earlier run whole) and
return what was written, below ``output_dir`` if given; see
:mod:`impactlens.session` for the default.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.functions.rules import ALL_JURISDICTION_GROUPS, COHORT_YEARS
from impactlens.operators import datasets as D
from impactlens.operators import patents as PT
from impactlens.operators import publications as P
from impactlens.plans import dashboard as DB
from impactlens.plans import dataset_segments as DS
from impactlens.plans import dataset_outlook as DO
from impactlens.plans import impact_forecast as IF
from impactlens.plans import impact_model as M
from impactlens.plans import patent_cohorts as PC
from impactlens.plans import predictor_selection as SP
from impactlens.plans import publication_features as PF
from impactlens.plans import publication_summaries as PS
from impactlens.plans import quality as Q
from impactlens.plans import releases
from impactlens.plans import vocabulary as V
from impactlens.session import checkpoint_root, output_location, write_table
from impactlens.sources import curate
from impactlens.sources.completion import COMPLETED_LISTS, complete_publications
from impactlens.sources.reader import load_corpus
from impactlens.streaming.history import refresh_histories


def _publish(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    return write_table(df, output_location(spark, name, output_dir))


# -- concepts and dates -----------------------------------------------------


def ml_relevance_publications(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Mean ML-concept relevance per publication that has an ML concept."""
    return P.ml_relevance_publications(load_corpus(spark, root, curated=curated).publications)


def ml_relevance_patents(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """ML score and ML flag per patent."""
    return PT.ml_relevance_patents(load_corpus(spark, root, curated=curated).patents)


def publication_dates(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Normalised publication dates and their precision."""
    return P.publication_dates(load_corpus(spark, root, curated=curated).publications)


def patent_dates(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Converted patent dates and patent length in calendar years."""
    return PT.patent_dates(load_corpus(spark, root, curated=curated).patents)


# -- publication features ---------------------------------------------------


def grant_rollup(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Matched grants, longest activity list and funding per publication."""
    corpus = load_corpus(spark, root, curated=curated)
    return P.grant_rollup(corpus.publications, corpus.grants)


def patent_link_counts(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Active, pending and all linking patents per publication id."""
    return P.patent_link_counts(load_corpus(spark, root, curated=curated).patents)


def organisation_mix(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Organisation-country count and organisations per type, per publication."""
    corpus = load_corpus(spark, root, curated=curated)
    return P.organisation_mix(corpus.publications, corpus.organisations)


def journal_impact(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Running journal volume, score total and impact score per publication."""
    return P.journal_impact(load_corpus(spark, root, curated=curated).publications)


def author_track_record(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Summed running author output per scored publication."""
    return P.author_track_record(load_corpus(spark, root, curated=curated).publications)


def publication_features(
    spark: SparkSession, root: str, curated: bool = False, output_dir: str | None = None
) -> DataFrame:
    """The publication feature table, written and read back."""
    corpus = load_corpus(spark, root, curated=curated)
    features = PF.publication_features(
        corpus.publications, corpus.grants, corpus.patents, corpus.organisations, own=corpus.publication_fields(PF.own_fields)
    )
    return _publish(spark, features, "publication_features", output_dir)


def regression_features(
    spark: SparkSession, root: str, curated: bool = False, output_dir: str | None = None
) -> DataFrame:
    """The model-input table (scored publications), written and read back."""
    corpus = load_corpus(spark, root, curated=curated)
    model_input = PF.regression_features(
        corpus.publications, corpus.grants, corpus.patents, corpus.organisations, own=corpus.publication_fields(PF.own_fields)
    )
    return _publish(spark, model_input, "regression_features", output_dir)


# -- patents ----------------------------------------------------------------


def patent_majority_section(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Majority classification letter and subject per patent."""
    return PT.patent_majority_section(load_corpus(spark, root, curated=curated).patents)


def patent_portfolio(
    spark: SparkSession, root: str, curated: bool = False, output_dir: str | None = None
) -> DataFrame:
    """The patent portfolio table, written and read back."""
    return _publish(spark, PC.patent_portfolio(load_corpus(spark, root, curated=curated).patents), "patent_portfolio", output_dir)


def patent_retention(
    spark: SparkSession, root: str, curated: bool = False, output_dir: str | None = None
) -> DataFrame:
    """Patents in force per subject type and year end, with retention; written and read back."""
    return _publish(spark, PC.patent_retention(load_corpus(spark, root, curated=curated).patents), "patent_retention", output_dir)


def patent_survival(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Per subject type and age, the share of patents still in force."""
    return PC.patent_survival(PC.patent_portfolio(load_corpus(spark, root, curated=curated).patents))


def patent_retention_by_office(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Patents in force per office group and year end, with retention."""
    return PC.patent_retention_by_office(load_corpus(spark, root, curated=curated).patents)


def freedom_to_operate(
    spark: SparkSession,
    root: str,
    curated: bool = False,
    jurisdictions: Iterable[str] = ALL_JURISDICTION_GROUPS,
    year: int | None = None,
) -> DataFrame:
    """ML patents in the given office groups (default: all), optionally only those in force at ``year``'s end."""
    portfolio = PC.patent_portfolio(load_corpus(spark, root, curated=curated).patents)
    return PC.freedom_to_operate(portfolio, jurisdictions, year)


def patent_office_summary(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PC.patent_office_summary(PC.patent_portfolio(load_corpus(spark, root, curated=curated).patents))


def assignee_patent_counts(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PC.assignee_patent_counts(load_corpus(spark, root, curated=curated).patents)


def inventor_patent_counts(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PC.inventor_patent_counts(load_corpus(spark, root, curated=curated).patents)


def patent_status_summary(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PC.patent_status_summary(load_corpus(spark, root, curated=curated).patents)


def patents_by_grant_year(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PC.patents_by_grant_year(load_corpus(spark, root, curated=curated).patents)


def patents_expiring_by_year(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PC.patents_expiring_by_year(PC.patent_portfolio(load_corpus(spark, root, curated=curated).patents))


def claims_quantiles_by_type(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PC.claims_quantiles_by_type(PC.patent_portfolio(load_corpus(spark, root, curated=curated).patents))


def patent_publication_pairs(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    corpus = load_corpus(spark, root, curated=curated)
    return PC.patent_publication_pairs(corpus.patents, corpus.publications.select("id"))


def funder_patent_counts(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    corpus = load_corpus(spark, root, curated=curated)
    return PC.funder_patent_counts(corpus.patents, corpus.organisations)


# -- datasets ---------------------------------------------------------------


def ml_relevance_datasets(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Mean ML-concept relevance per dataset that has an ML concept."""
    return D.ml_relevance_datasets(load_corpus(spark, root, curated=curated).datasets)


def dataset_dates(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Converted dataset dates."""
    return D.dataset_dates(load_corpus(spark, root, curated=curated).datasets)


def license_severity(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Licence rank and accessibility per dataset."""
    return D.license_severity(load_corpus(spark, root, curated=curated).datasets)


def dataset_features(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Eligible datasets with relevance, impact, licence rank and counts."""
    corpus = load_corpus(spark, root, curated=curated)
    return D.dataset_features(corpus.datasets, corpus.dataset_publications)


def dataset_quartile_cuts(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Approximate impact and positive-relevance quartile cuts of the eligible datasets."""
    corpus = load_corpus(spark, root, curated=curated)
    return DS.quartile_cuts(D.dataset_features(corpus.datasets, corpus.dataset_publications), exact=False)


def dataset_segments_exact(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Dataset segments with exact quartile cuts."""
    corpus = load_corpus(spark, root, curated=curated)
    return DS.dataset_segments(corpus.datasets, corpus.dataset_publications, exact=True)


def dataset_segments(
    spark: SparkSession, root: str, curated: bool = False, output_dir: str | None = None
) -> DataFrame:
    """Dataset segments with approximate cuts, written and read back."""
    corpus = load_corpus(spark, root, curated=curated)
    segments = DS.dataset_segments(corpus.datasets, corpus.dataset_publications, exact=False)
    return _publish(spark, segments, "dataset_segments", output_dir)


def dataset_segment_counts(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Rows and means per segment and category of the exact segmentation."""
    corpus = load_corpus(spark, root, curated=curated)
    return DS.dataset_segment_counts(DS.dataset_segments(corpus.datasets, corpus.dataset_publications, exact=True))


def gold_star_publications(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Publications behind Gold star datasets, with their impact features."""
    corpus = load_corpus(spark, root, curated=curated)
    return DS.gold_star_publications(corpus.datasets, corpus.publications, exact=True)


def license_summary(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return D.license_summary(load_corpus(spark, root, curated=curated).datasets)


def dataset_segments_by_host(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Scored datasets per repository host and segment (exact cuts), each dataset once."""
    corpus = load_corpus(spark, root, curated=curated)
    return DS.segments_by_host(DS.score_datasets(DS.checkpointed_features(corpus.datasets, corpus.dataset_publications), exact=True))


def dataset_adoption_queue(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Gold star, then Silver star datasets per repository host, in the order to incorporate them."""
    corpus = load_corpus(spark, root, curated=curated)
    return DS.adoption_queue(DS.score_datasets(DS.checkpointed_features(corpus.datasets, corpus.dataset_publications), exact=True))


def dataset_legal_clearance(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Granted patents tied to the publication of each dataset worth adopting, and when the last of them lapses."""
    corpus = load_corpus(spark, root, curated=curated)
    scored = DS.score_datasets(DS.checkpointed_features(corpus.datasets, corpus.dataset_publications), exact=True)
    return DO.legal_clearance(DS.starred_datasets(scored), corpus.publications, corpus.patents)


def dataset_substitutes(spark: SparkSession, root: str, curated: bool = False, k: int = 3) -> DataFrame:
    """Datasets to use in place of relevant, high-impact ones whose licence stands in the way: the ``k`` closest in subject."""
    corpus = load_corpus(spark, root, curated=curated)
    scored = DS.score_datasets(DS.checkpointed_features(corpus.datasets, corpus.dataset_publications), exact=True)
    return DO.dataset_substitutes(scored, corpus.datasets, k)


def patent_subject_conflicts(
    spark: SparkSession, root: str, curated: bool = False, year: int = COHORT_YEARS[0], k: int = 10
) -> DataFrame:
    """Machine-learning patents in force that are closest in subject to each dataset worth adopting."""
    corpus = load_corpus(spark, root, curated=curated)
    scored = DS.score_datasets(DS.checkpointed_features(corpus.datasets, corpus.dataset_publications), exact=True)
    return DO.patent_subject_conflicts(scored, corpus.datasets, corpus.patents, year, k)


def dataset_segment_forecast(
    spark: SparkSession, root: str, curated: bool = False, output_dir: str | None = None
) -> DataFrame:
    """Forecast segments of licensed datasets without a scored publication; the forecast's accuracy is written beside."""
    corpus = load_corpus(spark, root, curated=curated)
    forecast, record = DO.segment_forecast(corpus.datasets, corpus.publications)
    _publish(spark, record, "dataset_segment_forecast_record", output_dir)
    return forecast


def repository_hosts(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return D.repository_hosts(load_corpus(spark, root, curated=curated).datasets)


def datasets_per_publication(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    corpus = load_corpus(spark, root, curated=curated)
    return D.datasets_per_publication(corpus.datasets, corpus.publications)


# -- publication summaries --------------------------------------------------


def journal_leaderboard(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.journal_leaderboard(load_corpus(spark, root, curated=curated).publications)


def journal_targets_by_area(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """The journals of each health research area, ranked by impact score."""
    return PS.journal_targets_by_area(load_corpus(spark, root, curated=curated).publications)


def journal_yearly_impact(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.journal_yearly_impact(load_corpus(spark, root, curated=curated).publications)


def researcher_profiles(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.researcher_profiles(load_corpus(spark, root, curated=curated).publications)


def top_publication_per_journal(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.top_publication_per_journal(load_corpus(spark, root, curated=curated).publications)


def top_publication_per_researcher(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.top_publication_per_researcher(load_corpus(spark, root, curated=curated).publications)


def category_impact(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.category_impact(load_corpus(spark, root, curated=curated).publications)


def publication_type_summary(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.publication_type_summary(load_corpus(spark, root, curated=curated).publications)


def ml_share_by_year(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.ml_share_by_year(load_corpus(spark, root, curated=curated).publications)


def concept_frequency(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.concept_frequency(load_corpus(spark, root, curated=curated).publications)


def grant_publication_counts(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    corpus = load_corpus(spark, root, curated=curated)
    return PS.grant_publication_counts(corpus.publications, corpus.grants)


def organisation_publication_counts(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    corpus = load_corpus(spark, root, curated=curated)
    return PS.organisation_publication_counts(corpus.publications, corpus.organisations)


def funder_country_counts(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.funder_country_counts(load_corpus(spark, root, curated=curated).publications)


def score_quantiles_by_type(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.score_quantiles_by_type(load_corpus(spark, root, curated=curated).publications)


def grant_funding_by_year(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return PS.grant_funding_by_year(load_corpus(spark, root, curated=curated).grants)


def funder_portfolio(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    corpus = load_corpus(spark, root, curated=curated)
    return PS.funder_portfolio(corpus.grants, corpus.organisations, corpus.publications, corpus.datasets)


def history_refresh(spark: SparkSession, root: str, curated: bool = False, output_dir: str | None = None) -> DataFrame:
    """Running totals of journals and authors per date, brought up to date with the publications that are new.

    With ``output_dir`` a later run continues from the totals stored there;
    without it there is nothing to continue from, and the run has a folder of its own.
    """
    location = output_location(spark, "histories" if output_dir else f"histories-{uuid.uuid4().hex}", output_dir)
    # As a pattern, since a stream takes a single file only so.
    publications = load_corpus(spark, root, curated=curated).location("publications")
    return refresh_histories(spark, f"{publications[:-1]}[{publications[-1]}]", location)


def journal_impact_adjusted(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Journals with their impact corrected for chance, so that one viral article doesn't lead to a tiny journal."""
    return PS.journal_impact_adjusted(load_corpus(spark, root, curated=curated).publications)


def ml_vocabulary_candidates(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Concepts that the machine-learning vocabulary may lack, from publications, patents and datasets."""
    corpus = load_corpus(spark, root, curated=curated)
    return V.vocabulary_candidates([corpus.publications, corpus.patents, corpus.datasets])


# -- data quality -----------------------------------------------------------


def corpus_load(
    spark: SparkSession, root: str, curated: bool = False, output_dir: str | None = None
) -> DataFrame:
    """Validate the five tables, quarantine rows without an id, drop repeats, write curated copies."""
    return curate.corpus_load(spark, load_corpus(spark, root, curated=curated), output_location(spark, "corpus", output_dir))


def completed_publications(spark: SparkSession, root: str, curated: bool = False, output_dir: str | None = None) -> DataFrame:
    """Fill gaps in the publications' links and countries from the other tables; the completed publications are written whole."""
    corpus = load_corpus(spark, root, curated=curated)
    completed = complete_publications(corpus.raw_publications, corpus.grants, corpus.patents, corpus.organisations)
    return _publish(spark, completed, "completed_publications", output_dir).select("id", *COMPLETED_LISTS, "gaps_filled")


def repeated_publications(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return Q.repeated_publications(load_corpus(spark, root, curated=curated).raw_publications)


def dangling_links(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return Q.dangling_links(load_corpus(spark, root, curated=curated))


def date_quality(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return Q.date_quality(load_corpus(spark, root, curated=curated))


def patent_link_disagreements(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    corpus = load_corpus(spark, root, curated=curated)
    return Q.patent_link_disagreements(corpus.publications, corpus.patents)


def ml_activity_by_year(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return Q.ml_activity_by_year(load_corpus(spark, root, curated=curated))


# -- impact model -----------------------------------------------------------


def _model_input(spark: SparkSession, root: str, curated: bool = False, checkpoint: bool = True) -> DataFrame:
    """The model input; checkpointed for the fit, which reads it three times, so it is built once.

    Diagnostics that read it in a single pass take it lazily instead.
    """
    corpus = load_corpus(spark, root, curated=curated)
    model_input = PF.regression_features(
        corpus.publications, corpus.grants, corpus.patents, corpus.organisations, own=corpus.publication_fields(PF.own_fields)
    )
    if not checkpoint:
        return model_input
    checkpoint_root(spark)
    return model_input.checkpoint(eager=True)


def impact_regression(
    spark: SparkSession, root: str, curated: bool = False, output_dir: str | None = None
) -> DataFrame:
    """OLS of attention score on every numeric model-input feature; the coefficient table is written."""
    model_input = _model_input(spark, root, curated)
    features = PF.model_feature_names(model_input)
    fit = M.fit_least_squares(model_input, "alt_score", features)
    _publish(spark, M.model_record(model_input, "alt_score", features, fit), "impact_model_record", output_dir)
    return _publish(spark, M.coefficient_table(spark, fit), "impact_model", output_dir)


def impact_model_all_scored(
    spark: SparkSession, root: str, curated: bool = False, output_dir: str | None = None
) -> DataFrame:
    """The impact model over all scored publications, in which a missing grant, patent or organisation counts as none."""
    model_input = PF.missing_links_as_zero(_model_input(spark, root, curated))
    features = PF.model_feature_names(model_input)
    fit = M.fit_least_squares(model_input, "alt_score", features)
    record = M.model_record(model_input, "alt_score", features, fit)
    record = _publish(spark, record, "impact_model_all_scored_record", output_dir)
    n_left_out = record.first()["n_left_out"]
    return M.coefficient_table(spark, fit).withColumn("n_left_out", F.lit(n_left_out).cast("long"))


def impact_regression_standardised(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """The impact model's coefficients with their standardised form, so features compare."""
    model_input = _model_input(spark, root, curated)
    fit = M.fit_least_squares(model_input, "alt_score", PF.model_feature_names(model_input))
    return M.standardised_coefficient_table(spark, fit)


def impact_predictions(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Fitted value and residual per complete model-input row."""
    model_input = _model_input(spark, root, curated)
    fit = M.fit_least_squares(model_input, "alt_score", PF.model_feature_names(model_input))
    return M.predictions(model_input, fit)


def journal_impact_fit(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    return M.journal_impact_fit(load_corpus(spark, root, curated=curated).publications)


def journal_impact_deciles(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Scored publications per decile of journal impact score, with their mean attention."""
    return M.journal_impact_deciles(load_corpus(spark, root, curated=curated).publications)


def author_record_deciles(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """Scored publications per decile of their authors' attention record, with their mean attention."""
    return M.author_record_deciles(load_corpus(spark, root, curated=curated).publications)


def impact_forecast(
    spark: SparkSession,
    root: str,
    curated: bool = False,
    output_dir: str | None = None,
    split_date: str = IF.SPLIT_DATE,
) -> DataFrame:
    """Errors of attention forecasts from the earlier record of journal and authors; the coefficients are written."""
    errors, coefficients = IF.impact_forecast(load_corpus(spark, root, curated=curated).publications, split_date)
    _publish(spark, coefficients, "impact_forecast_coefficients", output_dir)
    return errors


def impact_predictor_selection(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    """The features that help to predict attention, out of all candidates."""
    corpus = load_corpus(spark, root, curated=curated)
    return SP.impact_predictor_selection(corpus.publications, corpus.grants, corpus.patents, corpus.organisations)


def feature_correlations(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    model_input = _model_input(spark, root, curated, checkpoint=False)
    return M.feature_correlations(model_input, PF.model_feature_names(model_input))


def feature_summary(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    model_input = _model_input(spark, root, curated, checkpoint=False)
    numeric = ["alt_score", *PF.model_feature_names(model_input)]
    return M.feature_summary(model_input, [c for c in model_input.columns if c in numeric])


def impact_dashboard(spark: SparkSession, root: str, curated: bool = False) -> DataFrame:
    corpus = load_corpus(spark, root, curated=curated)
    return DB.impact_dashboard(corpus.publications, corpus.datasets, corpus.patents)


# -- release ------------------------------------------------------------------


def analysis_release(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Publish the result tables of all analyses of one delivery together; returns the release's manifest."""
    location = output_location(spark, "analysis_release", output_dir)
    return releases.analysis_release(spark, load_corpus(spark, root), location)
