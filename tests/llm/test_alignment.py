"""Alignment of two tokenizers, against a plain version that walks every text byte by byte."""

import hashlib
import os
from collections import Counter

from impactlens.llm import alignment

from .conftest import texts_of

NAMES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _spans(tokens):
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def brute_force(texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer, pre_tokenizers

    a = Tokenizer.from_file(os.path.join(folder, NAMES[0]))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, NAMES[1]))
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    of_symbol = {}
    for char in {" ", *"".join(texts.values())}:
        of_symbol |= dict(zip(byte_level.pre_tokenize_str(char)[0][0], char.encode(), strict=True))
    rows, held = {}, Counter()
    for i, text in texts.items():
        whole = (" " + text).encode()
        in_a = [(t, bytes(of_symbol[c] for c in a.id_to_token(t))) for t in a.encode(" " + text, add_special_tokens=False).ids]
        in_b = []
        for t in b.encode(text):
            piece = b.id_to_piece(t)
            in_b.append((t, bytes([int(piece[3:5], 16)]) if b.is_byte(t) else piece.replace("▁", " ").encode()))
        if not text or b"".join(x for _, x in in_a) != whole or b"".join(x for _, x in in_b) != whole:
            rows[i] = None
            continue
        in_a, in_b = _spans(in_a), _spans(in_b)
        links, start = [], 0
        for t, begin, end in in_a:
            while in_b[start][2] <= begin:
                start += 1
            k = start
            while k < len(in_b) and in_b[k][1] < end:
                links.append((t, in_b[k][0]))
                k += 1
        cuts = sorted({e for *_, e in in_a} & {e for *_, e in in_b})
        groups, before = [], 0
        for cut in cuts:
            sides = [",".join(str(t) for t, _, e in side if before < e <= cut) for side in (in_a, in_b)]
            groups.append("|".join(sides))
            before = cut
        rows[i] = (len(in_a), len(in_b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
        held.update(set(links))
    best = {}
    for (t, _), n in held.items():
        best[t] = max(best.get(t, 0), n)
    return {
        i: (0, 0, 0, 0, 0, 0, "")
        if row is None
        else (*row[:3], len(row[3]), sum(held[x] == best[x[0]] for x in row[3]), sum(held[x] for x in row[3]), row[4])
        for i, row in rows.items()
    }


def test_alignment_equals_brute_force(docs, tokenizer_dir):
    paths = [os.path.join(tokenizer_dir, name) for name in NAMES]
    texts = {i: text[:3000] for i, text in texts_of(docs).items()}
    docs = docs.selectExpr("doc_id", "substring(text, 1, 3000) as text", "1 as block")
    got = {row.doc_id: tuple(row)[1:] for row in alignment.align_tokens(docs, *paths).collect()}
    assert got == brute_force(texts, tokenizer_dir)


def test_alignment_of_odd_texts(spark, tokenizer_dir):
    """Texts made up for their borders; two rows have no id, and two share one."""
    paths = [os.path.join(tokenizer_dir, name) for name in NAMES]
    odd = [" ", "  ", "a ", " a", "a  b\n c", "a\n", "▁x", "a▁ b", "a\u00a0 b", "\x00", "<s> <|endoftext|> x", "don't  I'll", "\x1c x", "\U0001F600 日", "", "a b"]
    want = brute_force(dict(enumerate(odd)), tokenizer_dir)
    ids = [None, None, 2, 2, *range(4, len(odd))]
    docs = spark.createDataFrame(list(zip(ids, odd, strict=True)), "doc_id long, text string")
    got = [tuple(row) for row in alignment.align_tokens(docs, *paths).collect()]
    assert sorted(got, key=str) == sorted(((i, *want[n]) for n, i in enumerate(ids)), key=str)
