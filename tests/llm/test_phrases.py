"""Collocations, against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from impactlens.llm import phrases


def brute_force(rows, top, least):
    pieces = defaultdict(list)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces[lang or "und"] += [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]
    out = []
    for lang, parts in pieces.items():
        f = Counter(tuple(p[i : i + k]) for p in parts for k in range(1, 6) for i in range(len(p) - k + 1))
        n = sum(map(len, parts))
        candidates = {q: a for q, a in f.items() if len(q) > 1 and a >= least}
        inside = {q[i:j] for q, a in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= f[q[i:j]]}
        found = []
        for q, a in candidates.items():
            if q not in inside:
                score, _, left, right = min((1000 * a * n // (f[q[:k]] * f[q[k:]]), k, f[q[:k]], f[q[k:]]) for k in range(1, len(q)))
                found.append((-score, -a, " ".join(q).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up(seed, n_words, n_rows):
    """Rows of invented words of very uneven frequency, with fixed phrases mixed in."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(n_words)]
    fixed = [draw.sample(words, k) for k in (2, 3, 4, 5, 7) for _ in range(6)]
    rows = []
    for _ in range(n_rows):
        text = []
        for _ in range(draw.randint(0, 30)):
            text += draw.choice(fixed) if draw.random() < 0.3 else [words[int(n_words * draw.random() ** 3)]]
            text.append(draw.choice(["", "", "", ".", ", ", "\n", "\t"]))
        rows.append((draw.choice(["en", "de", None]), " ".join(text).replace("w1 ", "W1 ")))
    return rows


@pytest.mark.parametrize(("top", "least"), [(5, 3), (60, 5), (2000, 4)])
def test_collocations_equal_brute_force(spark, top, least):
    rows = [*made_up(top, 120, 400), ("fr", None), ("fr", ""), ("es", "a a a a a a a a a a a É! É")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "0 as n", "'x' as phrase").repartition(3)
    got = sorted(tuple(row) for row in phrases.phrase_collocations(docs, top, least).collect())
    assert got == brute_force(rows, top, least)


def test_collocations_of_documents(spark, docs):
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    assert sorted(tuple(r) for r in phrases.phrase_collocations(docs, 50, 6).collect()) == brute_force(rows, 50, 6)


def test_scores_are_exact_beyond_64_bits(spark):
    numbers = (7 * 10**12 + 1, 9 * 10**12 + 7, 8 * 10**12 + 3, 10**12 + 9)
    df = spark.createDataFrame([numbers], "a long, n long, l long, r long")
    assert df.select(phrases._score("a", "n", "l", "r")).first()[0] == 1000 * numbers[0] * numbers[1] // (numbers[2] * numbers[3])
