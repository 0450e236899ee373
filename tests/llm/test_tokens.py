"""Encoding, packing, token files and token counts against the tokenizers library on its own."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vidlytics.llm import chunk_encoding, packing, token_counts, token_files
from vidlytics.llm.bpe import UnitEncoder

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoders(tokenizer_path):
    return [UnitEncoder(tokenizer_path(name)) for name in (WORDS, BYTES)]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_chunks_encode_as_whole_texts(docs, texts, tokenizer_path, plain_ids, name):
    got = chunk_encoding.encode_texts(docs, tokenizer_path(name)).collect()
    want = Counter((key, tuple(plain_ids(name, text))) for key, text in texts)
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in got) == want


def test_shared_passages_are_cut_alike():
    passage = " ".join(f"word{i * i}" for i in range(3000))
    a, b = chunk_encoding.cut("some start " + passage), chunk_encoding.cut("quite another one " + passage)
    assert "".join(a) == "some start " + passage
    assert len(set(a) & set(b)) >= len(a) - 2


@settings(max_examples=150, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("ab'sÉ \n\t\u0301\x1c1,") | st.characters(codec="utf-8"), max_size=60))
def test_units_encode_as_whole_texts(tokenizer_path, text):
    for name in (WORDS, BYTES):
        encoder = UnitEncoder(tokenizer_path(name))
        assert encoder.encode([text, f"x {text}"]) == [encoder.encode_whole(text), encoder.encode_whole(f"x {text}")]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.sampled_from("ab'sÉ  \n\n\r\t\u0301\x1c1,.") | st.characters(codec="utf-8"), max_size=40), max_size=4))
def test_many_texts_encode_as_whole_texts(encoders, texts):
    for encoder in encoders:
        assert encoder.encode_many(texts) == [encoder.encode_whole(text) for text in texts]
        assert encoder.encode(texts) == [encoder.encode_whole(text) for text in texts]


def test_many_texts_look_up_each_distinct_unit_once(tokenizer_path):
    looked_up = []

    class Known(dict):
        def __getitem__(self, key):
            looked_up.append(key)
            return super().__getitem__(key)

    encoder = UnitEncoder(tokenizer_path(BYTES))
    encoder.known = Known(encoder.known)
    text = "one line of words,\nthen one more line of words.\n\n" * 500 + "end"
    assert encoder.encode_many([text]) == [encoder.encode_whole(text)]
    assert len(looked_up) < 50


def test_digests_of_ids_and_decoded_text(spark, tokenizer_path, plain_ids):
    from tokenizers import Tokenizer

    rows = spark.createDataFrame([(1, "Some words, then more."), (2, None)], "doc_id long, text string")
    encoded = chunk_encoding.encode_texts(rows, tokenizer_path(WORDS))
    got = {r["doc_id"]: r for r in chunk_encoding.round_trip_digests(encoded, tokenizer_path(WORDS)).collect()}
    ids = plain_ids(WORDS, "Some words, then more.")
    decoded = Tokenizer.from_file(tokenizer_path(WORDS)).decode(ids, skip_special_tokens=False)
    assert got[1]["n_tokens"] == len(ids)
    assert got[1]["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert got[1]["decoded_sha256"] == sha256(decoded.encode()).hexdigest()
    assert got[2]["n_tokens"] == 0 and got[2]["ids_sha256"] == got[2]["decoded_sha256"] == sha256(b"").hexdigest()


def _fewest(lengths: list[int], capacity: int) -> int:
    """Fewest sequences for a handful of pieces, by trying every first set."""
    if not lengths:
        return 0
    first, *rest = lengths
    sets = (s for n in range(len(rest) + 1) for s in combinations(range(len(rest)), n) if first + sum(rest[i] for i in s) <= capacity)
    return 1 + min(_fewest([x for i, x in enumerate(rest) if i not in s], capacity) for s in sets)


def _sequences(counts: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    used, out = Counter(), defaultdict(list)
    for length, number, sequence, offset, times in packing.plan_sequences(counts).tolist():
        assert number == used[length]
        used[length] += times
        for i in range(times):
            out[sequence + i].append((offset, length))
    assert all(used[n] == c for n, c in enumerate(counts.tolist()))
    for pieces in out.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends < len(counts)
    return out


@settings(max_examples=200, deadline=None)
@given(lengths=st.lists(st.integers(1, 12), max_size=8))
def test_plan_is_valid_and_nearly_optimal(lengths):
    found = len(_sequences(np.bincount(lengths, minlength=13)))
    assert found <= _fewest(lengths, 12) + (len(lengths) > 5)


def test_plan_of_many_pieces_comes_close_to_the_lower_bound():
    lengths = np.minimum(np.random.default_rng(1).lognormal(6, 1, 50_000).astype(int) + 1, 2048)
    found = len(_sequences(np.bincount(lengths, minlength=2049)))
    assert found <= 1.001 * lengths.sum() / 2048 + 1


def test_packed_pieces_hold_all_ids(docs, texts, tokenizer_path, plain_ids, no_docs):
    rows = packing.pack_documents(docs, tokenizer_path(WORDS), capacity=256).collect()
    got = Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows)
    want = Counter()
    for key, text in texts:
        ids = np.array([*plain_ids(WORDS, text), 0], dtype="<u4")
        want.update((key, i, at, len(ids[at : at + 256]), crc32(ids[at : at + 256].tobytes())) for i, at in enumerate(range(0, len(ids), 256)))
    assert got == want
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in places.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    assert packing.pack_documents(no_docs, tokenizer_path(WORDS)).count() == 0


@settings(max_examples=100, deadline=None)
@given(ids=st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 40), max_size=300))
def test_words_give_back_their_ids(ids):
    ids = np.array(ids, dtype="<u4")
    words, escapes = token_files.pack_ids(ids)
    out = token_files.unpack_ids(words, len(ids))
    assert (out[escapes] == token_files.ESCAPE).all()
    out[escapes] = ids[escapes]
    assert (out == ids).all() and len(words) <= max(len(ids), 0)


def test_token_files_hold_documents_in_key_order(docs, texts, tokenizer_path, plain_ids, no_docs):
    files = token_files.write_token_files(docs, tokenizer_path(BYTES), end_id=0)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in rows) == Counter(
        (key, np.array([*plain_ids(BYTES, text), 0], dtype="<u4").tobytes()) for key, text in texts)
    assert [r["doc_id"] for r in rows] == sorted((key for key, _ in texts), key=lambda key: -1 if key is None else key)
    assert [r["start"] for r in rows] == [sum(len(r["ids"]) // 4 for r in rows[:i]) for i in range(len(rows))]
    empty = token_files.write_token_files(no_docs, tokenizer_path(BYTES), end_id=0)
    assert token_files.read_token_files(empty).count() == 0


def test_counts_after_edits_match_a_new_count(docs, texts, tokenizer_path, plain_ids):
    size = F.length(F.coalesce("text", F.lit("")))
    edits = F.array(*[F.struct((size * at).cast("int").alias("at"), F.lit(cut).alias("cut"), F.lit(put).alias("put"))
                      for at, cut, put in [(0.5, 3, ""), (0.0, 1, " begin"), (0.9, 700, "x  y"), (1.0, 5, " end "), (0.3, 0, None), (0.2, 300, "")]])
    trees = token_counts.build_trees(docs.withColumn("edits", edits), tokenizer_path(BYTES))
    for r in token_counts.apply_edits(trees, tokenizer_path(BYTES)).collect():
        assert r["n_tokens"] == len(plain_ids(BYTES, r["text"])) == r["tree"][0]
        assert sum(r["leaves"]) == len(r["text"])
    assert {len(r["text"]) for r in token_counts.apply_edits(trees.withColumn("edits", F.lit(None).cast(trees.schema["edits"].dataType)), tokenizer_path(BYTES)).collect()} == {
        len(text or "") for _, text in texts}


def test_an_edit_encodes_only_its_surroundings(tokenizer_path):
    encoder = UnitEncoder(tokenizer_path(WORDS))
    tree = token_counts.TokenTree.build_all(["some words of a long text " * 4000], encoder)[0]
    tree.edit(50_000, 10, "changed", encoder)
    assert tree.tokens == len(encoder.encode_whole(tree.text)) // 4
    assert tree.encoded_chars < 5 * token_counts.LEAF_CHARS


@pytest.mark.parametrize("step", [0, 257])
def test_later_edits_cost_no_more_than_the_first(tokenizer_path, step):
    """400 edits, at one place or all over the text, that insert, replace and delete."""
    encoder = UnitEncoder(tokenizer_path(WORDS))
    tree = token_counts.TokenTree.build_all(["some words of a long text " * 4000], encoder)[0]
    for i in range(400):
        before = tree.encoded_chars
        tree.edit(20_000 + i * step, i % 3 * 40, ["more words ", "", " and a longer passage with several words of its own" * 3][i % 3], encoder)
        assert tree.encoded_chars - before < 1000
    assert tree.tokens == len(encoder.encode_whole(tree.text)) // 4
    assert sum(tree.leaves) == len(tree.text)
