"""Exact copies, near copies and repeated passages against brute-force versions."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from impactlens.llm import exact_dedup, near_dedup, suffix_dedup
from tests.llm.conftest import texts_of


def test_exact_duplicates(docs):
    folded = {i: re.sub("[\x20\x09-\x0d]+", " ", text) for i, text in texts_of(docs).items()}
    groups = defaultdict(list)
    for i, text in folded.items():
        groups[text].append(i)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == len(folded)
    for row in got:
        group = groups[folded[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(group), len(group), row.doc_id == min(group))
        assert row.text_sha256 == hashlib.sha256(folded[row.doc_id].encode()).hexdigest()


def test_exact_duplicates_with_a_full_filter(small):
    """A filter far too small only sends more rows the longer way."""
    small_filter = {tuple(row) for row in exact_dedup.exact_duplicates(small, filter_bits=64).collect()}
    assert small_filter == {tuple(row) for row in exact_dedup.exact_duplicates(small).collect()}


def test_dropping_exact_duplicates_keeps_columns(odd):
    kept = exact_dedup.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns
    assert {row.doc_id for row in kept.collect()} == {1, 3, 5, 6, 7, 8, 9, 10, 11}


def _similar_classes(texts):
    """Classes by comparing all pairs of weighted shingle sets."""
    bags, parent = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = text.encode().split()
        n = min(5, len(words))
        bags[i] = Counter(tuple(words[k : k + n]) for k in range(len(words) - n + 1)) if words else None

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(i for i in bags if bags[i]), 2):
        shared = (bags[a] & bags[b]).total()
        if shared >= 0.8 * (bags[a].total() + bags[b].total() - shared):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: root(i) for i in texts}


def test_near_duplicates(docs):
    want = _similar_classes(texts_of(docs))
    got = near_dedup.near_duplicates(docs).collect()
    assert {row.doc_id: row.class_id for row in got} == want
    sizes = Counter(want.values())
    assert all(row.class_size == sizes[row.class_id] for row in got)


def test_near_copies_meet_and_others_do_not(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(500)]
    base = list(rng.choice(words, 400))
    rows = [(0, " ".join(base))]
    for i in range(1, 30):  # each copy changes two words of the first text
        copy = list(base)
        copy[rng.integers(400)], copy[rng.integers(400)] = "x", "y"
        rows.append((i, " ".join(copy)))
    rows += [(i, " ".join(rng.choice(words, 400))) for i in range(30, 60)]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == 0 for i in range(30))
    assert all(got[i] == i for i in range(30, 60))


def test_texts_linked_by_one_other_of_a_large_group_are_found(spark):
    """Texts with 40 words changed are similar to the one with 20 changed (0.83), not to each other (0.78), though they share buckets."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(200):
        words = [f"w{k}" for k in range(3000)]
        for k in 10 * rng.choice(np.arange(1, 299), 40 if i else 20, replace=False):
            words[k] = f"x{i}"
        rows.append((i, " ".join(words)))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.class_id for r in got] == [0] * 200


def test_a_pair_is_compared_in_the_first_band_it_shares():
    """Four texts of their own classes in every bucket, each signature being the first with some coordinates changed."""
    draw = np.random.default_rng(4)
    signature = np.tile(draw.integers(256, size=near_dedup.COORDINATES, dtype=np.uint8), (4, 1))
    signature[1, :5] += 1  # bands 0 and 1 differ
    signature[2, ::2] += 1  # too few coordinates agree
    signature[3] += 1
    tags = np.zeros((4, near_dedup.BANDS), np.int16)
    tags[1, 2] = 1  # one band more differs, though its coordinates look alike
    role = np.zeros(8, bool)
    role[4:] = True
    both = np.r_[:4, :4]
    for band in range(near_dedup.BANDS):
        kept = near_dedup._with_partners(both, both, np.zeros(8, bool), role, signature[both], tags[both], band)
        assert set(both[kept]) == ({0, 1} if band <= 3 else set())


def test_signatures_agree_as_often_as_texts_are_alike():
    rng = np.random.default_rng(2)
    shared, own = rng.integers(1 << 62, size=600).astype(np.uint64), rng.integers(1 << 62, size=400).astype(np.uint64)
    hashes = np.concatenate([shared, own[:200], shared, own[200:]])
    text = np.repeat([0, 1], 800)
    agreement = np.mean([
        (s := near_dedup.signatures(near_dedup.mixed(hashes + np.uint64(k)), text, 2))[0] == s[1] for k in range(40)
    ])
    assert abs(agreement - 0.6) < 0.04


def test_repeated_passages(docs):
    seen, want = {}, {}
    for i, text in sorted(texts_of(docs).items()):
        data = text.encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        covered = np.zeros(len(data) + 1, bool)
        for k, window in enumerate(windows):
            if seen.get(window, i) < i:
                covered[k : k + 50] = True
        for window in windows:
            seen.setdefault(window, i)
        kept = bytes(b for b, c in zip(data, covered, strict=False) if not c)
        n_spans = int((covered[1:] < covered[:-1]).sum())
        want[i] = (len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest())
    got = suffix_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_suffix_levels_find_windows_of_earlier_batches():
    levels, seen = suffix_dedup.SuffixLevels(), {}
    rng = np.random.default_rng(3)
    for batch in range(12):
        ids = np.sort(rng.integers(10 * batch, 10 * batch + 12, 40))
        windows = np.array([b"%050d" % x for x in rng.integers(200, size=40)])
        got = levels.add(windows, ids)
        for window, i in zip(windows, ids, strict=True):
            seen[window] = min(seen.get(window, i), i)
        assert got.tolist() == [seen[w] < i for w, i in zip(windows, ids, strict=True)]
    assert len(levels.levels) <= 8


def test_passages_of_rows_that_share_an_id(spark):
    """Rows made up for the test: two of different length share an id, one of them is a copy, and one has no id."""
    passage = "a passage of well over fifty bytes that several of these rows have in common"
    rows = [(1, passage), (2, passage), (2, "short"), (None, f"before {passage}"), (3, None)]
    found = suffix_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept).decode()) for r in found.collect())
    n = len(passage)
    assert got == [(0, n + 7, "before "), (1, n, passage), (2, 5, "short"), (2, n, ""), (3, 0, "")]


def test_repeated_keys_come_in_one_row_per_document(spark):
    texts = [(i, " ".join(f"word{j} and" for j in range(i, i + 200))) for i in range(20)]
    keys = suffix_dedup._repeated_keys(spark.createDataFrame(texts, "id long, text string"), 7).collect()
    assert sorted(r.id for r in keys) == list(range(20)) and all(r["keys"] for r in keys)
