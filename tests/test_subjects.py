"""Closeness in subject and completed publications, on small tables made up for the tests."""

import math
import random

import pyarrow as pa

from impactlens.operators import subjects
from impactlens.operators.subjects import closest_in_subject, weighted_subjects
from impactlens.sources.completion import COMPLETED_LISTS, complete_publications


def _records(n, seed, prefix):
    """Every record holds a common concept, most of them a second one, and some hold rare ones."""
    draw = random.Random(seed)
    rows = [(f"{prefix}{i}", ["everywhere", draw.choice(["often", "often", "seldom"]), *draw.sample("abcdefghijklmnop", draw.randint(0, 6)), None]) for i in range(n)]
    return [*rows, (f"{prefix}-none", None), (f"{prefix}-empty", []), (f"{prefix}-twin", rows[0][1] * 2)]


def test_closest_in_subject_equals_comparing_all_pairs(spark):
    left, right = _records(40, 1, "x"), _records(60, 2, "y")
    held = {i: {c for c in concepts or () if c} for i, concepts in left + right}
    holders = {c: sum(c in h for h in held.values()) for h in held.values() for c in h}

    def weight(concepts):
        return sum(math.log(len(held) / holders[c]) for c in concepts)

    def frame(rows):
        return spark.createDataFrame([(i, None if cs is None else [(c, 0.5) for c in cs]) for i, cs in rows], "id string, concepts array<struct<concept string, relevance double>>")

    want = {}
    for a, _ in left:
        close = [(-round(weight(held[a] & held[b]) / weight(held[a] | held[b]), 6), b) for b, _ in right if weight(held[a] & held[b]) > 0]
        want |= {(a, place): (b, -s) for place, (s, b) in enumerate(sorted(close)[:4], 1)}
    got = closest_in_subject(*weighted_subjects(frame(left), frame(right)), k=4).collect()
    assert {(r.id, r.position): (r.other_id, round(r.similarity, 6)) for r in got} == want


def test_each_group_and_slice_of_records_is_compared(spark, monkeypatch):
    """With few records to a group, pairs stay inside the tasks and the closest are the same."""
    rows = [(i, None if cs is None else [(c, 0.5) for c in cs]) for i, cs in _records(70, 3, "z")]
    (all_,) = subjects.weighted_subjects(spark.createDataFrame(rows, "id string, concepts array<struct<concept string, relevance double>>"))
    want = {tuple(r) for r in subjects.closest_in_subject(all_, all_, k=3).collect()}
    monkeypatch.setattr(subjects, "SEEKING", 20)
    monkeypatch.setattr(subjects, "SOUGHT", 30)
    found = subjects.closest_in_subject(all_, all_, k=3)
    assert {tuple(r) for r in found.collect()} == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Join" not in plan


def test_closest_among_more_than_a_slice():
    """Records come in slices; the closest of all of them stay, the first ids among equals."""
    n = 2 * subjects.SLICE_RECORDS + 9
    concepts = [[1, 2] if i in (5, n - 1, n - 2) else [1] for i in range(n)]
    sought = pa.table({"other_id": range(n), "other_weight": [float(len(c)) for c in concepts], "concepts": concepts})
    seeking = pa.table({"id": ["a", "none"], "weight": [2.0, 1.0], "minus": [[-1.0, -1.0], [-1.0]], "concepts": [[1, 2], [7]]})
    found = subjects._closest_together(seeking, sought, 4)
    assert found.to_pydict() == {"id": ["a"] * 4, "other_id": [5, n - 2, n - 1, 0], "similarity": [1.0, 1.0, 1.0, 0.5]}


def test_nothing_is_close_where_all_hold_the_same(spark):
    rows = spark.createDataFrame([(str(i), [("same", 1.0)]) for i in range(5)], "id string, concepts array<struct<concept string, relevance double>>")
    (held,) = weighted_subjects(rows)
    assert closest_in_subject(held, held, k=2).isEmpty()


def test_completed_lists_gain_what_other_tables_know(spark, make_table):
    pubs = make_table(
        "publications",
        [
            {"id": "pub.1", "authors": [("ur.2",), (None,), ("ur.1",)], "research_orgs": ["grid.1", "grid.9"], "supporting_grant_ids": ["grant.1"]},
            {"id": "pub.2", "researcher_ids": ["ur.5", None], "patent_ids": ["EP-1"], "research_org_countries": [None], "funder_countries": ["FR"]},
            {"id": "pub.3"},
        ],
    )
    others = (
        make_table("grants", [{"id": "grant.1", "funder_org_id": "grid.2"}]),
        make_table("patents", [{"id": "EP-2", "publication_ids": ["pub.2", "pub.2", None, "pub.8"]}]),
        make_table("organisations", [{"id": "grid.1", "country_code": "DE"}, {"id": "grid.2", "country_code": "US"}]),
    )
    completed = complete_publications(pubs, *others)
    got = {r.id: tuple(r)[1:] for r in completed.select("id", *COMPLETED_LISTS, "gaps_filled").collect()}
    assert got == {
        "pub.1": (["ur.1", "ur.2"], [], ["DE"], ["US"], 3),
        "pub.2": (["ur.5"], ["EP-1", "EP-2"], [], ["FR"], 0),
        "pub.3": ([], [], [], [], 0),
    }
    again = complete_publications(completed, *others)
    assert {r.id: tuple(r)[1:] for r in again.select("id", *COMPLETED_LISTS, "gaps_filled").collect()} == {i: (*x[:4], 0) for i, x in got.items()}
    assert completed.drop(*COMPLETED_LISTS, "gaps_filled").columns == pubs.drop(*COMPLETED_LISTS).columns


def test_completion_counts_repeated_rows_once_and_sorts_none(spark, make_table):
    pubs = make_table("publications", [{"id": "pub.1", "patent_ids": ["EP-1"]}] * 3 + [{"id": "pub.2"}])
    others = [make_table(name, []) for name in ("grants", "patents", "organisations")]
    completed = complete_publications(pubs, *others)
    assert sorted((r.id, r.patent_ids) for r in completed.collect()) == [("pub.1", ["EP-1"]), ("pub.2", [])]
    assert "ShuffledHashJoin" in completed._jdf.queryExecution().executedPlan().toString()
