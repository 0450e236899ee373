"""Cut texts equal a plain restatement on whole strings, and come back from their outputs."""

import hashlib

import pytest

from vidlytics.llm import fill_in_middle


def _plain(key, text):
    """Form, cuts and new text of one document, by string operations alone."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def marked(texts):
    """The shared texts, and made-up ones with whole marks and parts of marks."""
    return [*texts, (20_001, "has <P> in it"), (20_002, "<M>"), (20_003, "<S" * 50), (20_004, "P>S>M>" * 50), *((30_000 + i, "ab" * (i % 3)) for i in range(60))]


@pytest.mark.parametrize("frame", [7, 1 << 16])
def test_cut_texts_equal_whole_strings(marked, frame):
    for key, text in marked:
        form, prefix, middle, _ = _plain(key, text)
        if form == "plain" or len(text) > 5000 * frame:
            continue
        frames = [fill_in_middle.compress(text[i : i + frame]) for i in range(0, len(text), frame)]
        ends = [min(i + frame, len(text)) for i in range(0, len(text), frame)]
        parts = fill_in_middle.split_frames(frames, ends, [prefix, prefix + middle])
        assert [fill_in_middle.text_of(part) for part in parts] == [text[:prefix], text[prefix : prefix + middle], text[prefix + middle :]]


def test_documents(spark, marked):
    docs = spark.createDataFrame([(key, text, 1, "x") for key, text in marked], "doc_id long, text string, n int, frames string").repartition(3)
    moved = fill_in_middle.move_middles(fill_in_middle.choose_cuts(fill_in_middle.compress_texts(docs)))
    want = sorted(((key, len(text or ""), *_plain(key, text)) for key, text in marked), key=repr)
    rows = moved.collect()
    got = [(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], fill_in_middle.text_of(r["output"])) for r in rows]
    assert sorted(got, key=repr) == want
    assert {"plain", "psm", "spm"} == {r[2] for r in got}
    digests = {(r["doc_id"], r["n"], r["output_sha256"], r["restored_sha256"]) for r in fill_in_middle.digest_texts(moved).collect()}
    assert digests == {(key, len(text or ""), hashlib.sha256(_plain(key, text)[3].encode()).hexdigest(),
                        hashlib.sha256((text or "").encode()).hexdigest()) for key, text in marked}


def test_no_documents(no_docs):
    moved = fill_in_middle.move_middles(fill_in_middle.choose_cuts(fill_in_middle.compress_texts(no_docs)))
    assert fill_in_middle.digest_texts(moved).count() == 0
