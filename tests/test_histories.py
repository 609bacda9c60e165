"""Histories of journals and authors over several deliveries of publications made up for the tests."""

import random

import pytest

from comparison import differences
from impactlens.streaming import history


def _deliveries(n=90):
    draw = random.Random(5)
    rows = [
        {
            "id": f"pub.{i}",
            "date": draw.choice(["2020", "2020-03", "2020-03-01", "2021-06-15", "2022-01-09", None]),
            "journal": (draw.choice(["j1", "j2", None]), "A"),
            "altmetrics": (draw.choice([None, draw.randint(0, 30)]),),
            "authors": draw.choice([None, [], [("ur.1",), ("ur.1",), (None,)], [("ur.2",), ("ur.3",)]]),
        }
        for i in range(n)
    ]
    rows.sort(key=lambda r: (r["date"] is None, r["date"]), reverse=True)  # the oldest come last
    return rows[:30] + rows[:4], rows[20:60], [{**rows[60], "journal": ("late", "B")}, *rows[61:], rows[0]]


def _recount(rows):
    """Totals counted anew from all publications, one row after another."""
    entries = []
    for r in {r["id"]: r for r in rows}.values():
        day, score = r["date"], r["altmetrics"][0]
        day = None if day is None or len(day) == 4 else (day + "-01")[:10]
        entries.append(("journal", r["journal"][0], day, score))
        entries += [("author", a, day, score) for (a,) in r["authors"] or [] if a and score is not None]
    out = set()
    for kind, entity, day, _ in entries:
        own = [e for e in entries if e[:2] == (kind, entity)]
        today = [e[3] for e in own if e[2] == day]
        upto = [e[3] for e in own if (e[2] or "") <= (day or "")]
        sums = [sum(s for s in part if s is not None) if any(s is not None for s in part) else None for part in (today, upto)]
        out.add((kind, entity, day, len(today), sums[0], len(upto), sums[1]))
    return sorted(out, key=str)


def test_totals_follow_each_delivery_even_after_a_broken_off_run(spark, make_table, tmp_path, monkeypatch):
    landing, location = str(tmp_path / "landing"), str(tmp_path / "histories")
    seen = []
    for number, rows in enumerate(_deliveries()):
        make_table("publications", rows).coalesce(1).write.mode("append").parquet(landing)
        seen += rows
        if number == 1:
            with monkeypatch.context() as patched:
                patched.setattr(history, "update_totals", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="ZeroDivisionError"):
                    history.refresh_histories(spark, landing, location)
        got = history.refresh_histories(spark, landing, location).collect()
        assert not differences(got, _recount(seen))
    assert sorted(history.refresh_histories(spark, landing, location).collect(), key=str) == sorted(got, key=str)


def test_a_delivery_stores_only_the_histories_it_names(spark, make_table, tmp_path):
    landing, location = str(tmp_path / "landing"), str(tmp_path / "histories")
    for journal in ("j1", "j2"):
        row = {"id": f"pub.{journal}", "date": "2024-01", "journal": (journal, "A"), "altmetrics": (3,)}
        make_table("publications", [row]).coalesce(1).write.mode("append").parquet(landing)
        history.refresh_histories(spark, landing, location)
    second = spark.read.parquet(f"{location}/totals/delivery=1").collect()
    assert [(r.entity_id, r.total_score) for r in second] == [("j2", 3)]
