"""Token alignment against a version that goes through whole texts byte by byte."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from tokenizers import decoders

from cartlift.llm import alignment
from cartlift.llm.alignment import Rows, align_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = (f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")


def test_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(alignment, "TERMS_AT_ONCE", 5)
    draw = np.random.default_rng(1)
    left, right = draw.integers(0, 3, (7, 9)) * draw.integers(0, 2, (7, 9)), draw.integers(0, 3, (9, 4))

    def sparse(dense):
        rows, columns = np.nonzero(dense)
        return Rows(np.searchsorted(rows, np.arange(len(dense) + 1)), columns, dense[rows, columns])

    product = sparse(left) @ sparse(right)
    dense = np.zeros((7, 4), int)
    dense[np.repeat(np.arange(7), np.diff(product.starts)), product.columns] = product.values
    assert (dense == left @ right).all()
    assert (sparse(left).transposed(9).starts == sparse(left.T).starts).all()


def brute_force(texts):
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte_of = {c: b for b in range(256) for c in [tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(b))[0][0]] if b < 128}
    rows, count = [], Counter()
    for text in texts:
        whole = " " + (text or "")
        a, b = first.encode(whole, add_special_tokens=False), second.encode(text or "")
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        # A byte-level entry has one character for each of its bytes.
        length_a = [len(first.id_to_token(i)) for i in a.ids]
        if not text or b"".join(bytes_b) != whole.encode():
            rows.append(None)
            continue
        assert byte_of and decoders.ByteLevel().decode(a.tokens) == whole
        owner_a = [i for i, n in enumerate(length_a) for _ in range(n)]
        owner_b = [i for i, p in enumerate(bytes_b) for _ in p]
        links = sorted(set(zip(owner_a, owner_b)))
        ends = set(np.cumsum(length_a)) & set(np.cumsum([len(p) for p in bytes_b]))
        groups, i, j, at_a, at_b = [], 0, 0, 0, 0
        for end in sorted(ends):
            own, other = [], []
            while at_a < end:
                own.append(a.ids[i])
                at_a, i = at_a + length_a[i], i + 1
            while at_b < end:
                other.append(b[j])
                at_b, j = at_b + len(bytes_b[j]), j + 1
            groups.append((own, other))
        pairs = [(a.ids[x], b[y]) for x, y in links]
        count.update(pairs)
        rows.append((len(a.ids), len(b), groups, pairs))
    most = {}
    for (_, y), n in count.items():
        most[y] = max(n, most.get(y, 0))
    for row in rows:
        if row is None:
            yield (0, 0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, pairs = row
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        shared = sum(len(x) * len(y) for x, y in groups)
        yield (n_a, n_b, len(groups), len(pairs), shared, sum(count[p] == most[p[1]] for p in pairs), sum(count[p] for p in pairs), text)


# Texts made up for the test, with white space, controls and strings of special tokens.
TEXTS = [None, "", " ", "a", "two words", "  two   words  ", "tab\tand\n\n  lines \n end", "don't  DON'T 12345 3.14", "a▁b", "<s> </s><|endoftext|>",
         "naïve café 北方的山 😀😀 ภูเขา", "x\x00y\x1c z\x85 w　 v  u", "antidisestablishmentarianism " * 30, "two words", "\n", "é" * 500, "0" * 999]


@needs_files
def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 40)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string")
    got = {r["doc_id"]: tuple(r[c] for c in (*alignment.MEASURES, "n_best", "count_sum", "groups")) for r in align_tokens(docs, *FILES).collect()}
    want = list(brute_force(TEXTS))
    for i, row in enumerate(want):
        assert got[i] == row, TEXTS[i]
    hashed = {r["doc_id"]: r["groups"] for r in align_tokens(docs, *FILES, digest=True).collect()}
    assert hashed == {i: hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "" for i, r in enumerate(want)}


@needs_files
def test_no_documents_have_no_alignment(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
