"""Quality rules, source mixing, URL verdicts and languages."""

import math
import re
import time
from collections import Counter

import pytest

from impactlens.llm import language_crf, line_quality, mixing, url_filter
from tests.llm.conftest import texts_of


def test_quality_counts(docs):
    got = {r.doc_id: r for r in line_quality.quality_rules(docs).collect()}
    texts = texts_of(docs)
    assert set(got) == set(texts)
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        symbols = sum(c in "#*$%&|<>" for c in text)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated),
        )
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_menus_are_looked_for_once_a_text(spark):
    """Looked for again at each line, they would take minutes in a text of many lines."""
    text = "\n".join(f"Entry {i}" for i in range(12_000))
    begin = time.monotonic()
    (row,) = line_quality.quality_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.removed_chars == row.word_chars and not row.kept
    assert time.monotonic() - begin < 20


def _line_by_line(text):
    """Share of a text's word characters in lines that a rule removes, by a plain reading of the rules."""
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    punctuated = [bool(re.search(line_quality.PUNCTUATION, x)) for x in lines]
    short = [len(x.split()) <= 3 and not p for x, p in zip(lines, punctuated, strict=True)]
    removed = 0
    for i, line in enumerate(lines):
        start, end = i, i
        while short[i] and start and short[start - 1]:
            start -= 1
        while short[i] and end + 1 < len(lines) and short[end + 1]:
            end += 1
        breaks = len(re.findall("[ \t-\r]+", line))
        fails = (
            short[i] and end - start + 1 >= 5
            or any(p in line.lower() for known in line_quality.BOILERPLATE.values() for p in known)
            or len(re.findall(line_quality.NAVIGATION, line)) >= 3
            or not punctuated[i] and breaks >= 40
            or len(re.findall(line_quality.MARKS, line)) > 0.5 * (breaks + 1)
        )
        removed += len(re.sub("[ \t-\r]+", "", line)) if fails else 0
    return removed


#: Pages made up for the test: prose, menus of both kinds, and notices in several languages.
PROSE = "The river rose in spring, and the old mill by the bridge ran day and night."
PAGES = {
    "prose": (PROSE, True),
    "menu in a line": ("Home | News | Sport | Weather | Travel | Contact | About | Help | Jobs | Search now", False),
    "menu of lines": ("\n".join("Home News Sport Weather Travel Contact About Help Jobs Search Shop Login Events Archive".split()), False),
    "notice below prose": (f"{PROSE}\nAll rights reserved.\nNobody had seen such floods since their grandparents were young, they said.", True),
    "German notices": ("Alle Rechte vorbehalten.\nDiese Seite verwendet Cookies, um Inhalte und Anzeigen zu zeigen.\nMehr in der Datenschutzerklärung.", False),
    "French notices": ("Tous droits réservés.\nCe site utilise des cookies pour vous proposer des contenus adaptés.\nVoir la politique de confidentialité.", False),
    "Spanish notices": ("Todos los derechos reservados.\nEste sitio utiliza cookies para mostrar contenidos y anuncios.\nLea la política de privacidad.", False),
    "four short lines": (f"{PROSE}\nRiver\nMill\nBridge\nNight", True),
}


def test_line_rules_reject_page_furniture(spark):
    rows = [(name, text) for name, (text, _) in PAGES.items()]
    got = {r.doc_id: r for r in line_quality.quality_rules(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert {name: r.kept for name, r in got.items()} == {name: kept for name, (_, kept) in PAGES.items()}


def test_line_rules_equal_a_plain_reading(spark, docs):
    texts = texts_of(docs) | {-i: text for i, (text, _) in enumerate(PAGES.values(), 1)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in line_quality.quality_rules(rows).collect():
        removed = _line_by_line(texts[r.doc_id])
        assert (r.removed_chars, r.kept) == (removed, not r.base_failed and removed <= 0.5 * r.word_chars)


def _targets(sizes):
    """Share by weight, and share again what exceeds a source's cap, until nothing does."""
    names = sorted(sizes, key=lambda x: (x is None, x))
    weight = {x: (5, 2, 1)[i % 3] for i, x in enumerate(names)}
    capped, total = set(), 1.5 * sum(sizes.values())
    while True:
        rest = [x for x in names if x not in capped]
        level = (total - sum(2 * sizes[x] for x in capped)) / max(sum(weight[x] for x in rest), 1)
        over = {x for x in rest if level * weight[x] > 2 * sizes[x]}
        if not over:
            return {x: 2 * sizes[x] if x in capped else level * weight[x] for x in names}
        capped |= over


def test_mix_meets_its_targets(docs):
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    size = {i: len(re.findall("[^\x20\x09-\x0d]+", text)) for i, text in texts_of(docs).items()}
    sizes = Counter()
    for i, n in size.items():
        sizes[source[i]] += n
    rows, taken = mixing.mix_sources(docs).collect(), Counter()
    assert {r.doc_id: r.size for r in rows} == size
    targets = _targets(dict(sizes))
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]] and r.taken <= 2 * r.size
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[x] - targets[x]) <= 1 for x in targets)


def test_schedule_is_even_at_every_scale(spark):
    targets = spark.createDataFrame([(0, 600_000.0), (1, 300_000.0), (2, 100_000.0)], "place int, target double")
    slots = [r.place for r in mixing.schedule(targets).orderBy("position").collect()]
    assert Counter(slots) == {0: 600, 1: 300, 2: 100}
    for start in range(0, 900, 100):
        part = Counter(slots[start : start + 100])
        assert abs(part[0] - 60) <= 6 and abs(part[1] - 30) <= 6 and abs(part[2] - 10) <= 6


def test_url_verdicts(spark):
    urls = [
        ("http://Shop.Example.NET/en/1?x", "shop.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://a.net/en/1#top", "a.net", "/en/1", "net/", "block"),
        ("https://myexample.com/de/", "myexample.com", "/de/", None, None),
        ("https://example.com/de/x", "example.com", "/de/x", "example.com/de/", "block"),
        ("https://a.org/fr/", "a.org", "/fr/", "org/fr/", "allow"),
        ("http://b.net", "b.net", "", None, None),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], 1) for i, u in enumerate(urls)], "page_id long, url string, score int")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(urls)
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict or verdict is None and got[i].verdict in ("allow", "block")


def test_url_models_tell_look_alikes_apart(spark):
    """Made-up hosts: those without a rule read like either side."""
    rows = [(i, f"https://garden{i % 37}.org/fr/herbs{i}") for i in range(200)]
    rows += [(200 + i, f"https://winbig{i % 41}.net/xcasino{i}") for i in range(200)]
    rows += [(400, "https://garden.info/herbs"), (401, "https://winbig.info/xcasino")]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[400], got[401]) == ("allow", "block")


def test_url_scores_equal_a_plain_model(spark):
    """Scores of made-up URLs, digits and capitals included, by counting contexts one character at a time."""
    urls = [f"https://garden{i}.org/fr/Herbs{i * 7}" for i in range(20)] + [f"http://winbig{i}.net/x{i * 3}?a=1" for i in range(20)] + ["https://b.info/x1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.score for r in url_filter.judge_urls(pages).collect()}
    order, hashes = url_filter.ORDER, dict(pages.selectExpr("page_id", f"xxhash64(concat(repeat(' ', {url_filter.ORDER - 1}), url, ' '))").collect())
    sides = {"allow": range(20), "block": range(20, 40)}
    seen, contexts = {v: Counter() for v in sides}, {v: Counter() for v in sides}
    padded = [" " * (order - 1) + url + " " for url in urls]
    for verdict, ids in sides.items():
        first = min(hashes[i] for i in ids)
        for i in ids:
            if hashes[i] % 5 == 0 and hashes[i] != first:
                continue
            for end in range(order - 1, len(padded[i])):
                for n in range(1, order + 1):
                    seen[verdict][padded[i][end - n + 1 : end + 1]] += 1
                    contexts[verdict][padded[i][end - n + 1 : end], n] += 1

    def likelihood(verdict, gram):
        p = url_filter.UNIFORM
        for n in range(1, order + 1):
            part = gram[-n:]
            p = (seen[verdict][part] + url_filter.SMOOTHING * p) / (contexts[verdict][part[:-1], n] + url_filter.SMOOTHING)
        return math.log(p)

    for i, text in enumerate(padded):
        grams = [text[end - order + 1 : end + 1] for end in range(order - 1, len(text))]
        assert got[i] == pytest.approx(sum(likelihood("allow", g) - likelihood("block", g) for g in grams) / len(grams))


def test_no_pages_have_no_verdicts(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).isEmpty()


def test_url_scores_count_repeated_stretches(spark):
    """Made-up hosts: the more often a path repeats what blocked URLs have, the lower its score."""
    letters = [chr(97 + i % 26) + chr(97 + i // 26) for i in range(200)]
    rows = [(i, f"https://garden{x}.org/fr/herbs") for i, x in enumerate(letters)]
    rows += [(200 + i, f"https://winbig{x}.net/xcasino") for i, x in enumerate(letters)]
    rows += [(400, "https://garden.info/" + 3 * "xcasino/"), (401, "https://garden.info/" + 10 * "xcasino/")]
    got = {r.page_id: r.score for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got[401] < got[400] - 0.01


def test_languages_of_held_out_documents(small):
    known = {r.doc_id: r.lang for r in small.select("doc_id", "lang").collect()}
    held_out = [r for r in language_crf.identify_languages(small).collect() if r.held_out and known[r.doc_id]]
    assert sum(r.lang_pred == known[r.doc_id] for r in held_out) >= 0.97 * len(held_out) > 0


def test_languages_of_odd_texts(odd):
    got = {r.doc_id: r for r in language_crf.identify_languages(odd).collect()}
    assert len(got) == 11
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (3, 4, 5))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_crf.identify_languages(odd.limit(0)).count() == 0


def test_words_of_a_mixed_text_are_told_apart(small):
    model = language_crf.fit_on(small, "text", "lang")
    texts = {lang: next(r.text for r in small.where(f"lang = '{lang}'").orderBy("doc_id").collect() if len(r.text) > 800) for lang in ("en", "de")}
    import pyarrow as pa

    shares, _ = language_crf.predict(model, pa.array([texts["en"][:700] + " " + texts["de"][:700]]))
    found = dict(zip(model.languages, shares[0], strict=True))
    assert found["en"] > 0.3 and found["de"] > 0.3


def test_texts_in_several_languages_stay(spark, small):
    """A text put together from three languages has no majority, and stays; so do lettered texts when none has a label."""
    first = {r.lang: r.text for r in small.where("lang is not null and length(text) > 800").orderBy("doc_id").collect()}
    mixed = " ".join(first[lang][:600] for lang in sorted(first)[:3])
    rows = spark.createDataFrame([(-1, mixed, None), (-2, "123 ...", None)], "doc_id long, text string, lang string")
    docs = small.selectExpr("cast(doc_id as long) as doc_id", "text", "lang").unionByName(rows)
    assert [r.doc_id for r in language_crf.drop_unidentified(docs).where("doc_id < 0").collect()] == [-1]
    assert [r.doc_id for r in language_crf.drop_unidentified(rows).collect()] == [-1]
