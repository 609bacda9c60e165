"""Physical plan shape: no Python evaluation, pruned scans, no unbounded windows."""

import contextlib
import io
import os

import pytest

from impactlens.plans import jobs
from impactlens.plans import publication_features as PF
from impactlens.sources.reader import load_corpus
from impactlens.sql_reference import all_reference_sql

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_no_python_in_plans(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)


def test_portfolio_is_a_single_scan(spark, sf):
    from impactlens.plans import patent_cohorts as PC
    from impactlens.sources.reader import load_corpus

    plan = _plan(PC.patent_portfolio(load_corpus(spark, sf).patents))
    assert "Exchange" not in plan


def test_journal_window_runs_on_aggregated_rows(spark, sf):
    from impactlens.operators import publications as P
    from impactlens.sources.reader import load_corpus

    df = P.journal_impact(load_corpus(spark, sf).publications)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.index("Window [")
    # The window's input is an aggregate per (journal, date), not the raw rows.
    assert "Aggregate [journal_id" in plan[window_at:]


def _formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, sf):
    text = _formatted(jobs.patent_status_summary(spark, sf))
    reads = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert reads == ["ReadSchema: struct<legal_status:string,jurisdiction:string,claims_amount:bigint>"]


def test_filters_reach_the_scan(spark, sf):
    text = _formatted(jobs.freedom_to_operate(spark, sf))
    assert "PushedFilters: [IsNotNull(granted_date), IsNotNull(expiration_date)]" in text


def test_author_history_shares_one_publication_shuffle(spark, sf):
    # The running totals and the entries they are attached to read the same
    # deduplicated columns, so the second side reuses the first side's shuffle.
    df = jobs.author_track_record(spark, sf)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    authors_scans = [line for line in final.splitlines() if "FileScan" in line and "authors" in line]
    assert len(authors_scans) == 1


def test_scored_journal_history_reads_publications_once(spark, sf):
    # The score rides along with the journal totals, so the totals and the rows
    # they are attached to share one deduplicated scan of the publications.
    df = jobs.journal_impact_fit(spark, sf)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert len([line for line in final.splitlines() if "FileScan" in line and "publications" in line]) == 1


def test_feature_table_shares_the_history_shuffles(spark, sf):
    # Journal and author histories each read one deduplicated projection of the
    # publications for both their totals and the rows they attach to.
    corpus = load_corpus(spark, sf)
    df = PF.publication_features(corpus.publications, corpus.grants, corpus.patents, corpus.organisations)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") >= 2
    assert len([line for line in final.splitlines() if "FileScan" in line and "publications" in line]) == 5


def test_own_fields_are_taken_before_repeats_are_removed(spark, sf):
    """The tree is printed from the top: what is computed first stands last."""
    tree = load_corpus(spark, sf).publication_fields(PF.own_fields)._jdf.queryExecution().optimizedPlan().toString()
    assert tree.rindex("Window") < tree.index("aggregate(")


def test_publications_of_datasets_are_chosen_before_repeats_are_removed(spark, sf):
    tree = load_corpus(spark, sf).dataset_publications._jdf.queryExecution().optimizedPlan().toString()
    assert tree.rindex("Window") < tree.index("LeftSemi")
