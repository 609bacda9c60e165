"""Patent portfolio, majority section, link counts and retention on made-up patents."""

import pytest

from impactlens.operators import publications as P
from impactlens.plans import patent_cohorts as PC


def _patents(make_table):
    # Made-up patents covering ties, unknown sections, missing codes and dates.
    rows = [
        dict(id="t1", cpc=["A61", "A62", "G06"], granted_date="2020-12-31", expiration_date="2025-01-01", legal_status="Active", publication_ids=["p1"]),
        dict(id="t2", cpc=["G06", "A61"], granted_date="2024-06-01", expiration_date="2026-12-31", legal_status="Published Application", publication_ids=["p1", "p2"]),
        dict(id="t3", cpc=["H04"], granted_date="2010-01-01", expiration_date="2023-12-31", legal_status="Expired", publication_ids=["p3"]),
        dict(id="t4", cpc=["Z99"], granted_date="2023-12-31", expiration_date="2040-01-01", legal_status="Granted", publication_ids=[]),
        dict(id="t5", cpc=[], granted_date="2020-01-01", expiration_date="2040-01-01", legal_status="Active", publication_ids=[]),
        dict(id="t6", cpc=["G06"], granted_date=None, expiration_date="2040-01-01", legal_status="Pending", publication_ids=["p1"]),
    ]
    return make_table("patents", rows)


def test_portfolio(make_table):
    got = {r["id"]: r for r in PC.patent_portfolio(_patents(make_table)).collect()}
    assert set(got) == {"t1", "t2", "t3", "t4"}
    assert got["t1"]["patent_type"] == got["t2"]["patent_type"] == "Human Necessities"
    assert got["t3"]["patent_type"] == "Electricity"
    assert got["t4"]["patent_type"] is None
    assert [got[k]["patent_length_years"] for k in ("t1", "t2", "t3", "t4")] == [5, 2, 13, 17]
    active = lambda k: [y for y in range(2023, 2034) if got[k][f"active_{y}"] == 1]
    assert active("t1") == [2023, 2024]
    assert active("t2") == [2024, 2025]
    assert active("t3") == []
    assert active("t4") == list(range(2023, 2034))


def test_retention(make_table):
    got = {r["patent_type"]: r for r in PC.patent_retention(_patents(make_table)).collect()}
    assert len(got) == 3
    hn = got["Human Necessities"]
    assert [hn[f"total_{y}"] for y in (2023, 2024, 2025, 2026)] == [1, 2, 1, 0]
    assert [hn[f"retention_{y}"] for y in (2023, 2024, 2025, 2026)] == pytest.approx([1.0, 2.0, 1.0, 0.0])
    el = got["Electricity"]
    assert el["total_2023"] == 0 and el["retention_2024"] is None
    assert all(got[None][f"retention_{y}"] == 1.0 for y in range(2023, 2034))


def test_retention_strict_raises_on_zero_base(make_table):
    with pytest.raises(Exception):
        PC.patent_retention(_patents(make_table), strict=True).collect()


def test_link_counts(make_table):
    got = {r["publication_id"]: tuple(r)[1:] for r in P.patent_link_counts(_patents(make_table)).collect()}
    assert got == {"p1": (1, 2, 3), "p2": (0, 1, 1), "p3": (0, 0, 1)}


def test_freedom_to_operate_filters_office_and_year(make_table):
    # Made-up ML patents in two offices.
    patents = make_table(
        "patents",
        [
            dict(id="e1", cpc=["G06"], jurisdiction="EP", granted_date="2020-01-01", expiration_date="2030-01-01", concepts=[("ML", 0.0)]),
            dict(id="d1", cpc=["G06"], jurisdiction="DE", granted_date="2020-01-01", expiration_date="2024-06-01", concepts=[("AI", 0.5)]),
            dict(id="n1", cpc=["G06"], jurisdiction="EP", granted_date="2020-01-01", expiration_date="2030-01-01", concepts=[("ML", None)]),
        ],
    )
    portfolio = PC.patent_portfolio(patents)
    assert [r["id"] for r in PC.freedom_to_operate(portfolio, ["Europe"]).collect()] == ["e1"]
    assert sorted(r["id"] for r in PC.freedom_to_operate(portfolio).collect()) == ["d1", "e1"]
    assert [r["id"] for r in PC.freedom_to_operate(portfolio, year=2025).collect()] == ["e1"]


def test_retention_by_office(make_table):
    got = PC.patent_retention_by_office(_patents(make_table)).collect()
    assert [r["jurisdiction"] for r in got] == ["Other"]
    other = got[0]
    assert [other[f"total_{y}"] for y in (2023, 2024, 2025, 2026)] == [2, 3, 2, 1]
    assert other["retention_2024"] == pytest.approx(1.5)
