"""Properties of the operators on generated inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from impactlens.functions import quantiles as Q
from impactlens.operators import publications as P

from conftest import table

DATES = st.sampled_from(["2020", "2020-03", "2020-03-01", "2020-03-02", "2021-01-01", None, "n.d."])


NORMALISED = {"2020-03": "2020-03-01", "2020-03-01": "2020-03-01", "2020-03-02": "2020-03-02", "2021-01-01": "2021-01-01"}


def brute_journal_totals(rows):
    """Running count and score per journal up to each row's date, undated rows first and peers included."""
    out = {}
    for i, (j, d, _) in enumerate(rows):
        day = NORMALISED.get(d)
        upto = [
            (jj, ss)
            for jj, dd, ss in rows
            if jj == j and (NORMALISED.get(dd) is None or (day is not None and NORMALISED[dd] <= day))
        ]
        scores = [ss for _, ss in upto if ss is not None]
        out[f"p{i}"] = (len(upto), sum(scores) if scores else None)
    return out


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["j1", "j2", None]), DATES, st.one_of(st.none(), st.integers(0, 50))),
        min_size=1,
        max_size=30,
    )
)
def test_journal_totals_match_brute_force(spark, rows):
    pubs = table(
        spark,
        "publications",
        [dict(id=f"p{i}", journal=(j, None) if j else None, date=d, altmetrics=(s,)) for i, (j, d, s) in enumerate(rows)],
    )
    got = {r["id"]: (r["num_publications"], r["total_score"]) for r in P.journal_impact(pubs).collect()}
    assert got == brute_journal_totals(rows)


def test_exact_cuts_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).cast("double").alias("x"))
    one = Q.exact_cuts(df.coalesce(1), {"x": F.col("x")}).collect()
    many = Q.exact_cuts(df.repartition(13), {"x": F.col("x")}).collect()
    assert one == many
