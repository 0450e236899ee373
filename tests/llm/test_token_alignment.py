"""Aligned tokens equal a restatement that encodes whole texts and counts every link in a dictionary."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vidlytics.llm import token_alignment


@pytest.fixture(scope="module")
def paths(tokenizer_path):
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def _links(texts, paths):
    """Per text: numbers of tokens, linked pairs, and the groups in writing."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    byte = {_shown(b): bytes([b]) for b in range(256)}
    out = []
    for _, text in texts:
        if not text:
            out.append((0, 0, [], ""))
            continue
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        a_bytes = [b"".join(byte[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            out.append((0, 0, [], ""))
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        common = sorted(set(a_ends) & set(b_ends))
        a_at, b_at = dict(zip(a_ends, range(len(a)))), dict(zip(b_ends, range(len(b))))
        groups, i, j = [], 0, 0
        for end in common:
            groups.append(",".join(map(str, a[i : a_at[end] + 1])) + "|" + ",".join(map(str, b[j : b_at[end] + 1])))
            i, j = a_at[end] + 1, b_at[end] + 1
        out.append((len(a), len(b), [(a[a_at[end]], b[b_at[end]]) for end in common], ";".join(groups)))
    return out


def _shown(value):
    """The character that byte-level tokens show for a byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(value) if value in plain else chr(256 + [b for b in range(256) if b not in plain].index(value))


@pytest.mark.parametrize("block_links", [500, 1 << 22])
def test_documents_equal_whole_texts(spark, texts, paths, monkeypatch, block_links):
    made_up = [(40_001, "x▁y has the sign for a space"), (40_002, "<s> and </s> <0x0A>"), (40_003, "the the the the the cat"),
               (40_004, "ﬁne １"), (40_005, "é ́x"), (40_006, "a ​ b　c")]
    rows = [*texts, *made_up]
    want, links = [], _links(rows, paths)
    counts = Counter(pair for row in links for pair in row[2])
    best = {}
    for (a, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for (key, _), (n_a, n_b, pairs, groups) in zip(rows, links, strict=True):
        want.append((key, n_a, n_b, len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs),
                     hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block_links)
    docs = spark.createDataFrame([(key, text, 1) for key, text in rows], "doc_id long, text string, block int").repartition(3)
    index = token_alignment.align_texts(docs, *paths)
    got = [(r["doc_id"], r["n_a"], r["n_b"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"])
           for r in token_alignment.score_documents(index).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    in_documents = Counter(pair for row in links for pair in set(row[2]))
    assert {((r["a"], r["b"]), r["n_documents"], r["links"]) for r in token_alignment.count_pairs(index).collect()} == {
        (pair, in_documents[pair], n) for pair, n in counts.items()}


def test_bitmaps_hold_few_and_many_places():
    few, many = np.array([3, 70, 65_535]), np.arange(0, 65_536, 7)
    codes = np.concatenate([few | 5 << 16, many | 9 << 16]).astype("<u8")
    pairs, found = token_alignment.bitmaps(codes)
    assert pairs.tolist() == [5, 9] and [len(bitmap) for bitmap in found] == [6, token_alignment.BITMAP_BYTES]
    assert [token_alignment.places_of(bitmap).tolist() for bitmap in found] == [few.tolist(), many.tolist()]


def test_no_documents(no_docs, paths):
    assert token_alignment.score_documents(token_alignment.align_texts(no_docs, *paths)).count() == 0
