"""Dataset segmentation golden cases (exact cuts) and the approximate variant."""

from impactlens.operators.datasets import eligible_datasets
from impactlens.plans import dataset_segments as DS


def _corpus(make_table, ids=None):
    # Made-up datasets, each linked to its own made-up publication.
    spec = [
        ("d1", 10, None, "All rights reserved", ["a"]),
        ("d2", 20, None, "CC BY-ND 4.0", ["a"]),
        ("d3", 30, 0.25, "CC0 1.0", ["a"]),
        ("d4", 40, 0.5, "CC BY-NC-SA 4.0", ["a"]),
        ("d5", 50, 0.75, "CC BY-NC 4.0", ["a", "b"]),
        ("d6", 60, None, "MIT", [None]),
        ("d7", 70, 1.0, "cc-by-4.0", []),
        ("d8", 80, None, "CC BY-NC-ND 4.0", ["a"]),
        ("d9", 90, 1.0, None, ["a"]),
        ("d10", None, 1.0, "MIT", ["a"]),
    ]
    spec = [s for s in spec if ids is None or s[0] in ids]
    pubs = make_table(
        "publications",
        [dict(id=f"p{d}", altmetrics=(score,), category_hra=(cats,)) for d, score, _, _, cats in spec],
    )
    datasets = make_table(
        "datasets",
        [
            dict(
                id=d,
                title=f"Dataset {d}",
                license=(lic,),
                associated_publication_id=f"p{d}",
                concepts=[("ML", rel)] if rel is not None else [("virus", 1.0)],
            )
            for d, _, rel, lic, _ in spec
        ],
    )
    return datasets, pubs


EXPECTED = {
    "d1": ("Not worthwhile", 1),
    "d2": ("Not very promising", 1),
    "d3": ("Accessible but irrelavent", 1),
    "d4": ("Difficult to access", 1),
    "d5": ("Gold star", 2),
    "d6": ("Silver star", 1),
    "d8": ("Difficult to access", 1),
}


def test_exact_segments(make_table):
    datasets, pubs = _corpus(make_table)
    rows = DS.dataset_segments(datasets, pubs, exact=True).collect()
    by_title = {}
    for r in rows:
        by_title.setdefault(r["Dataset"], []).append(r)
    assert {t.split()[-1]: (rs[0]["segment"], len(rs)) for t, rs in by_title.items()} == EXPECTED
    assert by_title["Dataset d6"][0]["category"] == "Not specified"
    assert sorted(r["category"] for r in by_title["Dataset d5"]) == ["a", "b"]


def test_exact_cuts(make_table):
    datasets, pubs = _corpus(make_table)
    features = eligible_datasets(datasets, pubs)
    cuts = {r["measure"]: r for r in DS.quartile_cuts(features, exact=True).collect()}
    assert (cuts["impact"]["q25"], cuts["impact"]["q50"], cuts["impact"]["q75"]) == (20.0, 40.0, 60.0)
    assert (cuts["relevance"]["q25"], cuts["relevance"]["q50"], cuts["relevance"]["q75"]) == (25.0, 50.0, 75.0)


def test_no_positive_relevance_gives_null_segments(make_table):
    datasets, pubs = _corpus(make_table, {"d1", "d2"})
    rows = DS.dataset_segments(datasets, pubs, exact=True).collect()
    assert len(rows) == 2 and all(r["segment"] is None for r in rows)


def test_approximate_keeps_every_row(make_table):
    datasets, pubs = _corpus(make_table)
    exact = DS.dataset_segments(datasets, pubs, exact=True).collect()
    approx = DS.dataset_segments(datasets, pubs, exact=False).collect()
    assert len(exact) == len(approx)
