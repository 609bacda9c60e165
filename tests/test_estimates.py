"""Patent survival, adjusted journal impact and vocabulary candidates, on small tables made up for the tests."""

import pytest

from impactlens.functions import rules
from impactlens.plans import patent_cohorts, publication_summaries, vocabulary


def _patent(name, granted, expires):
    return {"id": name, "granted_date": granted, "expiration_date": expires, "cpc": ["G06N3/08"]}


def test_patents_join_at_the_age_they_have_when_first_observed(make_table):
    patents = make_table("patents", [_patent("a", "2020-05-01", "2025-06-01"), _patent("b", "2022-05-01", "2040-01-01")])
    got = {r.age: (r.n_at_risk, r.n_lapsed, r.survival) for r in patent_cohorts.patent_survival(patent_cohorts.patent_portfolio(patents)).collect()}
    assert got[4] == (2, 0, 1.0) and got[5] == (2, 1, 0.5) and got[11] == (1, 0, 0.5)
    assert sorted(got) == list(range(2, 12))


def test_later_grants_do_not_raise_survival(make_table):
    rows = [_patent("old", "2010", "2026-02")] + [_patent(f"new{i}", f"{2024 + i}-01", "2050") for i in range(8)]
    got = patent_cohorts.patent_survival(patent_cohorts.patent_portfolio(make_table("patents", rows))).orderBy("age").collect()
    shares = [r.survival for r in got]
    assert shares == sorted(shares, reverse=True) and max(shares) <= 1 and shares[-1] == 0


def _journal(name, scores):
    return [{"id": f"{name}.{i}", "journal": (name, name), "altmetrics": (s,)} for i, s in enumerate(scores)]


def test_one_viral_article_does_not_lead_to_a_tiny_journal(make_table):
    rows = _journal("steady", [80, 200, 400] * 10) + _journal("tiny", [900])
    rows += [r for i in range(10) for r in _journal(f"mixed{i}", [None, -3, 2, 40, 300] * 3)]
    got = {r.journal_id: r for r in publication_summaries.journal_impact_adjusted(make_table("publications", rows)).collect()}
    assert got["tiny"].journal_impact_score > got["steady"].journal_impact_score
    assert got["steady"].adjusted_impact > got["tiny"].adjusted_impact > got["mixed1"].adjusted_impact


@pytest.mark.parametrize("rows", [[], _journal("only", [1, 2]), _journal("a", [1]) + _journal("b", [2])])
def test_impact_is_not_adjusted_where_chance_is_unknown(make_table, rows):
    got = publication_summaries.journal_impact_adjusted(make_table("publications", rows)).collect()
    assert {r.adjusted_impact for r in got} <= {None} and len(got) == len({r["journal"][0] for r in rows})


def test_equal_journals_share_the_common_value(make_table):
    rows = _journal("a", [0, 8]) + _journal("b", [0, 8, 0, 8])
    got = publication_summaries.journal_impact_adjusted(make_table("publications", rows)).collect()
    assert [r.adjusted_impact for r in got] == pytest.approx([2.0, 2.0])


def test_candidates_are_misspelt_or_keep_company_with_the_vocabulary(make_table):
    term = rules.ML_VOCABULARY[2]
    held = [[term, "tensor", "study"], [term, "tensor", "study", "study"], ["soil", "study"], ["soil", "study", None], ["soil", "study", "Deep Learnin"]]
    docs = [make_table("patents", [{"id": str(i), "concepts": [(c, 0.5) for c in h]}]) for i, h in enumerate(held)]
    got = {r.concept: r for r in vocabulary.vocabulary_candidates(docs).collect()}
    assert got.keys() == {"tensor", "study", "soil", "Deep Learnin"}
    assert (got["study"].n_documents, got["study"].n_ml_documents, got["study"].association) == (5, 2, 0.0)
    assert got["tensor"].association == pytest.approx(6.730117) and got["soil"].association == -got["tensor"].association
    assert got["Deep Learnin"].variant_of == "deep learning" and got["tensor"].variant_of is None


def test_documents_without_concepts_give_no_candidates(make_table):
    assert vocabulary.vocabulary_candidates([make_table("datasets", []), make_table("patents", [{"id": "a"}])]).collect() == []


def test_spellings_of_vocabulary_terms(spark):
    spelt = {"artificial intelligence": "artifical intelligence", "MachineLearning": "machine learning", "ml": "ML", "MLP": None, "clusterings": "clustering", "cluster": None}
    df = spark.createDataFrame([(s,) for s in spelt], "concept string")
    assert dict(df.select("concept", vocabulary.variant_of(df.concept)).collect()) == spelt
