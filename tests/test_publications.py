"""Journal and author histories, grants and organisations on small made-up corpora."""

import pytest

from impactlens.operators import publications as P
from impactlens.plans import publication_features as PF
from impactlens.sources.reader import dedupe_by_id


def _history(make_table):
    # Made-up publications: journal j1 with a year-only, a month and two day dates,
    # and two journal-less publications.
    rows = [
        dict(id="p1", journal=("j1", "J"), date="2020", altmetrics=(4,), authors=[("r1",)], researcher_ids=["r1"]),
        dict(id="p2", journal=("j1", "J"), date="2020-03", altmetrics=(10,), authors=[("r1",), ("r2",)], researcher_ids=["r1", "r2"]),
        dict(id="p3", journal=("j1", "J"), date="2020-03-01", altmetrics=(None,), authors=[("r1",)], researcher_ids=["r1"]),
        dict(id="p4", journal=("j1", "J"), date="2021-06-15", altmetrics=(30,), authors=[("r2",), ("r2",), (None,)], researcher_ids=["r2"]),
        dict(id="p5", journal=None, date="2020-01-01", altmetrics=(2,), authors=[("r3",)], researcher_ids=[]),
        dict(id="p6", journal=None, date="2020-02-01", altmetrics=(6,), authors=[], researcher_ids=[]),
    ]
    return make_table("publications", rows)


def test_journal_impact_counts_peers_and_undated_rows(make_table):
    got = {r["id"]: r for r in P.journal_impact(_history(make_table)).collect()}
    expect = {
        "p1": (1, 4, 4.0),
        "p2": (3, 14, 14 / 3),
        "p3": (3, 14, 14 / 3),
        "p4": (4, 44, 11.0),
        "p5": (1, 2, 2.0),
        "p6": (2, 8, 4.0),
    }
    for pid, (n, total, score) in expect.items():
        r = got[pid]
        assert (r["num_publications"], r["total_score"]) == (n, total)
        assert r["journal_impact_score"] == pytest.approx(score)


def test_author_track_record(make_table):
    got = {r["id"]: r for r in P.author_track_record(_history(make_table)).collect()}
    assert set(got) == {"p1", "p2", "p4", "p5"}
    assert (got["p1"]["total_prev_pubs"], got["p1"]["total_prev_altmetrics"]) == (1, 4)
    assert (got["p2"]["total_prev_pubs"], got["p2"]["total_prev_altmetrics"]) == (3, 24)
    assert got["p2"]["prev_pubs_per_auths"] == pytest.approx(1.5)
    assert got["p2"]["prev_altmetrics_per_auths"] == pytest.approx(12.0)
    assert (got["p4"]["total_prev_pubs"], got["p4"]["total_prev_altmetrics"]) == (6, 140)
    assert got["p4"]["num_distinct_researchers"] == 1
    assert (got["p4"]["prev_pubs_per_auths"], got["p4"]["prev_altmetrics_per_auths"]) == (6.0, 140.0)
    assert (got["p5"]["total_prev_pubs"], got["p5"]["prev_pubs_per_auths"]) == (1, None)


def test_author_ratio_strict_raises_on_empty_researcher_list(make_table):
    with pytest.raises(Exception):
        P.author_track_record(_history(make_table), strict=True).collect()


def test_regression_filter_keeps_unscored_history(make_table, spark):
    pubs = _history(make_table)
    empty = lambda name: make_table(name, [])
    model_input = PF.regression_features(pubs, empty("grants"), empty("patents"), empty("organisations"))
    got = {r["id"]: r for r in model_input.collect()}
    assert "p3" not in got
    assert got["p2"]["num_prev_pubs_by_journal"] == 3
    assert model_input.columns == PF.MODEL_INPUT_COLUMNS
    assert got["p1"]["date"] == "2020"


def _links(make_table):
    # Made-up grants, organisations and publications linking to them.
    grants = make_table(
        "grants",
        [dict(id="g1", active_years=[2019, 2020], funding_eur=100.0), dict(id="g2", active_years=[2020, 2021, 2022])],
    )
    orgs = make_table(
        "organisations",
        [dict(id="o1", types=["Education"]), dict(id="o2", types=["Company", "Healthcare"]), dict(id="o3", types=[])],
    )
    pubs = make_table(
        "publications",
        [
            dict(id="p1", supporting_grant_ids=["g1", "g2", "gX"], research_orgs=["o1", "o2", "oX"], research_org_countries=["DE", "US"]),
            dict(id="p2", supporting_grant_ids=["g1", "g1"], research_orgs=["o3"], research_org_countries=["FR"]),
            dict(id="p3", supporting_grant_ids=["g2"], research_orgs=["oX"], research_org_countries=["FR"]),
            dict(id="p4", supporting_grant_ids=["gX"], research_orgs=[], research_org_countries=[]),
        ],
    )
    return pubs, grants, orgs


def test_grant_rollup(make_table):
    pubs, grants, _ = _links(make_table)
    got = {r["id"]: tuple(r)[1:] for r in P.grant_rollup(pubs, grants).collect()}
    assert got == {"p1": (2, 3, 100.0), "p2": (2, 2, 200.0), "p3": (1, 3, None)}


def test_organisation_mix(make_table):
    pubs, _, orgs = _links(make_table)
    got = {r["id"]: r.asDict() for r in P.organisation_mix(pubs, orgs).collect()}
    assert set(got) == {"p1"}
    p1 = got["p1"]
    assert p1["num_org_countries"] == 2
    assert (p1["num_education_orgs"], p1["num_company_orgs"], p1["num_healthcare_orgs"]) == (1, 1, 1)
    assert p1["num_nonprofit_orgs"] == p1["num_other_orgs"] == 0


def test_features_keep_missing_features_null(make_table):
    pubs, grants, orgs = _links(make_table)
    features = PF.publication_features(pubs, grants, make_table("patents", []), orgs)
    got = {r["id"]: r for r in features.collect()}
    assert features.columns == PF.FEATURE_COLUMNS
    assert got["p4"]["num_associated_grants"] is None
    assert got["p4"]["num_org_countries"] is None
    assert got["p4"]["num_times_cited"] == 0
    assert got["p4"]["ML_relevance"] == 0.0
    assert got["p4"]["num_countries_involved"] is None


def test_dedupe_keeps_one_copy_per_id(make_table):
    rows = [dict(id="a", type="article"), dict(id="a", type="article"), dict(id="b")]
    assert sorted(r["id"] for r in dedupe_by_id(make_table("publications", rows)).collect()) == ["a", "b"]
