"""Token counts, packed sequences and token files against the tokenizers library."""

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from impactlens.llm import encoding, packing, token_counts, token_files
from tests.llm.conftest import texts_of


def encoded(path, docs):
    texts = texts_of(docs)
    found = Tokenizer.from_file(path).encode_batch(list(texts.values()), add_special_tokens=False)
    return {i: x.ids for i, x in zip(texts, found, strict=True)}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name, tokenizer_dir, odd):
    path = os.path.join(tokenizer_dir, name)
    want = encoded(path, odd)
    ids, lengths = encoding.TextEncoder(path).encode(pa.array(texts_of(odd).values()))
    parts = np.split(ids, np.cumsum(lengths)[:-1])
    assert [x.tolist() for x in parts] == list(want.values())


def test_token_counts(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    ids, texts = encoded(path, docs), texts_of(docs)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(docs, path).collect()}
    assert got == {i: (len(texts[i].encode()), len(x), len(x) > 512) for i, x in ids.items()}


def test_packed_pieces(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    ids = {i: [*x, 2] for i, x in encoded(path, docs).items()}
    rows = packing.pack_documents(docs, path).orderBy("doc_id", "piece").collect()
    read, sequences = {i: [] for i in ids}, {}
    for r in rows:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == len(read[r.doc_id]) and zlib.crc32(np.array(piece, "<u4").tobytes()) == r.ids_crc32
        read[r.doc_id] += piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert read == ids
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    lengths = np.array([r.length for r in rows], int)
    assert len(sequences) <= len(set(packing.best_fit(lengths, 1024)[0].tolist())) * 1.02 + 1


def test_lengths_that_go_with_the_partition_are_packed_together(spark, tokenizer_dir):
    """Pieces of 6 tokens in one partition, of 4 in the other: each pair fills a sequence of 10."""
    docs = spark.range(0, 5000, numPartitions=2).selectExpr("id AS doc_id", "repeat(' a', if(id < 2500, 5, 3)) AS text")
    rows = packing.pack_documents(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), capacity=10).collect()
    assert sorted({r.length for r in rows}) == [4, 6] and len(rows) == 5000
    assert len({r.sequence_id for r in rows}) == 2500


def test_sequences_handed_on_take_others_in_as_well_as_all_would():
    """Of 2,500 sequences of 600 tokens and one each of 900 and 1,020, the tightest takes in what arrives."""

    def sequences(lengths, first):
        return pd.DataFrame({"sequence_id": np.arange(len(lengths)) + first, "offset": 0, "filled": lengths, "length": lengths})

    done = packing._placed(sequences([600] * 2500 + [900, 1020], 0), 1024, 1024, 16)
    for arriving, filled in ((4, 1024), (124, 1024), (400, 1000)):
        merged = packing._placed(pd.concat([done[done.open], sequences([arriving], 9000)]), 1024, 1024, 16)
        assert merged.filled[merged.sequence_id == merged.sequence_id[merged.length == arriving].item()].tolist() == [filled] * 2
    assert done.open.sum() == 18


def test_token_files_round_trip(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    ids = dict(sorted({i: [*x, 2] for i, x in encoded(path, docs).items()}.items()))
    rows = token_files.token_file_digests(docs, path).orderBy("doc_id").collect()
    starts = np.cumsum([0, *map(len, ids.values())]).tolist()
    want = [(i, s, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for (i, x), s in zip(ids.items(), starts, strict=False)]
    assert [tuple(r) for r in rows] == want


def test_rank_code_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        control, data = token_files.pack_ranks(ranks[:n])
        assert len(control) == -(-n // 4)
        assert token_files.unpack_ranks(control, data, n).tolist() == ranks[:n].tolist()
