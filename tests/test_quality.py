"""Data-quality views on small made-up tables."""

from impactlens.plans.publication_summaries import concept_frequency
from impactlens.plans.quality import dangling_links, repeated_publications
from impactlens.sources.reader import Corpus


def test_dangling_links(spark, make_table):
    corpus = Corpus(spark, "unused")
    corpus._cache.update(
        publications=make_table(
            "publications",
            [dict(id="p1", supporting_grant_ids=["g1", "gone", "gone", None])] * 2 + [dict(id="p2", research_orgs=["o1", "g1"], patent_ids=[])],
        ),
        grants=make_table("grants", [dict(id="g1", funder_org_id="o1"), dict(id="g2")]),
        organisations=make_table("organisations", [dict(id="o1")]),
        patents=make_table("patents", [dict(id="t1", publication_ids=["p1", "p9"]), dict(id="t2", publication_ids=["p8"])]),
        datasets=make_table("datasets", [dict(id="d1", associated_publication_id="p1")]),
    )
    assert {tuple(row) for row in dangling_links(corpus).collect()} == {
        ("publication_grant", 3, 2, 1),
        ("publication_org", 2, 1, 1),
        ("publication_patent", 0, 0, 0),
        ("patent_publication", 3, 2, 2),
        ("patent_funder", 0, 0, 0),
        ("dataset_publication", 1, 0, 0),
        ("dataset_grant", 0, 0, 0),
        ("grant_funder", 1, 0, 0),
    }


def test_repeated_publications_that_differ(make_table):
    pubs = make_table(
        "publications",
        [dict(id="a", type="article"), dict(id="a", type="article"), dict(id="b", type="article"), dict(id="b", type="preprint"), dict(id="c")],
    )
    assert {tuple(row) for row in repeated_publications(pubs).collect()} == {("a", 2, True), ("b", 2, False)}


def test_concept_frequency_shuffles_a_row_per_concept(make_table):
    pubs = make_table(
        "publications", [{"id": "pub.1", "concepts": [("a", 0.5), (None, 1.0), ("b", None), ("a", 1.0)]}, {"id": "pub.2", "concepts": [("a", 0.0)]}, {"id": "pub.3"}]
    )
    found = concept_frequency(pubs)
    assert sorted(tuple(r) for r in found.collect()) == [("a", 3, 2, 0.5, False), ("b", 1, 1, None, False)]
    plan = concept_frequency(pubs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
