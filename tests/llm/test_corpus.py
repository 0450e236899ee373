"""URL rules, languages, quality, near duplicates, nearest vectors and chat transcripts against plain Python."""

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from vidlytics.llm import chat_transcripts, components, language, near_duplicates, nearest, quality, url_rules
from vidlytics.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_longest_url_rule_decides(spark):
    rules = [url_rules.Rule(*r) for r in [
        ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
        ("a.org", "/x", "allow"), ("a.org", "/x", "block"), ("", "/robots", "block")]]
    cases = [
        ("http://a.net/x", "a.net", "/x", "net/", "block"), ("HTTP://Www.Example.NET/en/1?q#f", "www.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"), ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
        ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"), ("http://a.org/xyz", "a.org", "/xyz", "a.org/x", "block"),
        ("http://net", "net", "", None, "allow"), ("http://net?a/b", "net", "", None, "allow"), ("http://c.com/robots.txt", "c.com", "/robots.txt", "/robots", "block"),
        ("no scheme/net/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("x://A\n.net/\n#", "a\n.net", "/\n", "net/", "block"),
        ("http://q?u=http://a.net/", "q", "", None, "allow")]
    urls = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases)], "page_id int, url string, verdict string")
    got = url_rules.judge_urls(urls, rules).orderBy("page_id").collect()
    assert [(r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == cases
    assert url_rules.judge_urls(urls.limit(0), rules).count() == 0


def test_languages_of_held_out_texts(spark, sf01, no_docs):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.fit_languages(docs.where("doc_id % 3 != 1"))
    got = language.predict_languages(docs.where("doc_id % 3 = 1"), model)
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    assert got.where("NOT score BETWEEN 0 AND 1").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ² !?"), (4, "ж")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language.predict_languages(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3
    untrained = language.fit_languages(no_docs)
    assert {r["lang_pred"] for r in language.predict_languages(odd, untrained).collect()} == {"und"}


def _measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + j for found in places.values() if len(found) > 1 for i in found for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(docs, texts):
    got = quality.measure(docs).select("doc_id", *quality.MEASURES).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((key, *_measures(text))) for key, text in texts)


def test_quality_limits_follow_the_group(spark, no_docs):
    """Symbols are usual in one made-up source and stand out in the other."""
    plain, marked = ("word%d other%d " * 40), ("word%d ## other%d " * 40)
    rows = [(i, (marked if source == "tables" or i % 300 == 7 else plain) % tuple(range(i, i + 80)), "en", source)
            for i, source in enumerate(["prose"] * 300 + ["tables"] * 300)] + [(900, "too short", None, None)]
    measured = quality.measure(spark.createDataFrame(rows, no_docs.schema))
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(measured, quality.learn_limits(measured)).collect()}
    assert [i for i, k in kept.items() if not k] == [7, 900]
    none = quality.measure(no_docs)
    assert quality.judge(none, quality.learn_limits(none)).count() == 0


def _shingles(text: str | None, width: int) -> frozenset:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1))))


def _groups(rows: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, int]:
    sets, root = [(key, _shingles(text, width)) for key, text in rows], {key: key for key, _ in rows}

    def find(key: int) -> int:
        return key if root[key] == key else find(root[key])

    for i, (a, left) in enumerate(sets):
        for b, right in sets[:i]:
            if left and right and 100 * len(left & right) >= percent * len(left | right):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: find(key) for key in root}


def test_near_duplicates_match_all_pairs(spark, no_docs, monkeypatch):
    """Copies with some words changed, so that their similarities lie on both sides of the threshold; all words are made up."""
    for name in ("BAND_ROWS", "SET_ROWS"):
        monkeypatch.setattr(near_duplicates, name, 20)  # several blocks in a group
    random = np.random.default_rng(5)
    rows: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, "One word"), (4, "one  WORD"), (5, "Ä word"), (6, "ä word")]
    for base in range(8):
        words = [f"w{x}" for x in random.integers(0, 5000, 120)]
        for _ in range(80 if base == 0 else 6):
            own = list(words)
            for at in random.integers(0, len(own), random.integers(0, 9)):
                own[at] = f"n{random.integers(0, 10**6)}"
            rows.append((len(rows) + 1, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for width, percent in ((3, 85), (5, 80)):
        got = near_duplicates.near_duplicate_groups(docs, width, percent).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == _groups(rows, width, percent)
        assert {r["doc_id"]: r["n_shingles"] for r in got} == {key: len(_shingles(text, width)) for key, text in rows}
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    again = docs.union(docs.limit(9)).union(spark.createDataFrame([(None, "one word")], docs.schema))
    got = near_duplicates.near_duplicate_groups(again).collect()
    assert len(got) == len(rows) + 10 and [r["kept"] for r in got if r["doc_id"] is None] == [True]
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_a_large_group_is_sent_a_few_times(spark, monkeypatch):
    """Made-up texts that differ in one word of 60: four times the copies send about four times the sets."""
    monkeypatch.setattr(near_duplicates, "SET_ROWS", 20)
    sent = []
    meet = near_duplicates._meet

    def counted(members, group):
        lots = meet(members, group)
        if group == "component":
            sent.append(lots.count())
        return lots

    monkeypatch.setattr(near_duplicates, "_meet", counted)
    sums = []
    for n in (150, 600):
        rows = [(i, " ".join(f"x{i}" if at == i % 3 else f"w{at}" for at in range(60))) for i in range(n)]
        got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert len(got) == n and {r["component_id"] for r in got} == {0}
        sums.append(sum(sent))
        sent.clear()
    assert sums[0] <= 2 * 150 and sums[1] <= 2 * 600


def test_components_around_frequent_ids(spark, monkeypatch):
    """Stars around their smallest and their largest id, joined by one link."""
    monkeypatch.setattr(components, "MANY_LINKS", 20)
    links = [(1, i) for i in range(2, 90)] + [(1000, i) for i in range(200, 290)] + [(50, 250), (2000, 2001)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 1 for link in links[:-1] for i in link} | {2000: 2000, 2001: 2000}
    assert {r["id"]: r["component"] for r in got} == want and len(got) == len(want)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select((F.col("id") * 7 % 211).alias("a"), ((F.col("id") + 1) * 7 % 211).alias("b"))
    got = connected_components(links.union(spark.createDataFrame([(500, 500)], links.schema))).collect()
    chain = {i * 7 % 211 for i in range(1, 201)}
    assert {r["id"]: r["component"] for r in got} == {key: min(chain) for key in chain} | {500: 500}


def test_nearest_vectors_by_cosine(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding")
    odd = [(9000, None), (9050, [0.0] * 64), (9001, [None] * 64), (9002, [float("nan")] * 64), (9003, [1.0, 2.0]), (None, [1.0] * 64), (9004, [])]
    copy = table.where("vec_id = 50").select(F.lit(9100).cast("long").alias("vec_id"), "embedding")
    rows = table.union(copy).union(copy).union(spark.createDataFrame(odd, table.schema))
    got = defaultdict(list)
    for r in nearest.nearest_vectors(rows, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    ids, vectors = zip(*[(r["vec_id"], r["embedding"]) for r in table.union(copy).collect()])
    ids, vectors = np.array(ids), np.array(vectors, dtype=float)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = wanted = 0
    for query in np.flatnonzero(ids % 50 == 0):
        scores = units @ units[query]
        best = [i for i in np.lexsort((ids, -np.round(scores, 12))) if i != query][:5]
        found = got[ids[query]]
        assert len(found) == 5 and [s for _, s in found] == sorted((s for _, s in found), reverse=True)
        assert all(abs(scores[ids == i][0] - s) < 1e-12 for i, s in found)
        hits += len({i for i, _ in found} & set(ids[best].tolist()))
        wanted += 5
    assert set(got) == set(ids[ids % 50 == 0].tolist()) and hits == wanted
    assert got[9100][0][0] == 50 and got[50][0][0] == 9100
    assert nearest.nearest_vectors(rows.limit(0), F.lit(True)).count() == 0


def test_every_candidate_counts_where_there_are_few(spark):
    """Made-up vectors: few in all, and two of a dimension of their own."""
    random = np.random.default_rng(3)
    rows = [(i, random.normal(size=64).tolist()) for i in range(6)] + [(6, [1.0, 0.0]), (7, [-1.0, 0.0])]
    got = defaultdict(set)
    for r in nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect():
        got[r["query_id"]].add(r["vec_id"])
    assert got == {i: set(range(6)) - {i} for i in range(6)} | {6: {7}, 7: {6}}


def test_roles_come_back_from_transcripts(spark):
    """Made-up conversations in which every seventh marker is missing."""
    rows = []
    for i in range(120):
        markers = [("User: ", "Assistant: "), ("Q: ", "A: ")][i % 2]
        said = [(["user", "assistant"][t % 2], f"{'Could you tell me this?' if t % 2 == 0 else 'Here is what I know about it.'}\nNote: line {t}") for t in range(4)]
        text = "\n\n".join(("" if (i + t) % 7 == 0 else markers[t % 2]) + words for t, (_, words) in enumerate(said))
        rows.append((i, text, [role for role, _ in said for role in (role, None)], said))
    table = spark.createDataFrame([r[:3] for r in rows], "conv_id int, transcript string, roles array<string>")
    model = chat_transcripts.fit_roles(table.where("conv_id < 60"))
    got = {r["conv_id"]: [tuple(turn) for turn in r["turns"]] for r in chat_transcripts.parse_transcripts(table, model).collect()}
    assert sum(got[i] == said for i, _, _, said in rows[60:]) >= 57
    odd = spark.createDataFrame([(1, None), (2, " \n\n"), (3, "no marker at all")], "conv_id int, transcript string")
    parsed = {r["conv_id"]: r for r in chat_transcripts.parse_transcripts(odd, model).collect()}
    assert parsed[1]["turns"] == parsed[2]["turns"] == [] and parsed[1]["rendered"] == "" and len(parsed[3]["turns"]) == 1
    untrained = chat_transcripts.fit_roles(table.limit(0))
    assert chat_transcripts.parse_transcripts(odd, untrained).where("size(turns) > 0").count() == 0


def test_short_unmarked_turns_keep_their_text(spark):
    """Made-up conversations whose unmarked turns look like markers; the same words also stand behind markers."""
    answers = ["thanks", "ok", "yes please", "Note: see below"]
    rows = []
    for i in range(80):
        said = [("user", "What is this?"), ("assistant", "It is a test."), ("user", answers[i % 4]), ("assistant", "Note: that is all.")]
        marks = ["User: ", "### Assistant\n", "" if i % 2 else "User: ", "### Assistant\n"]
        roles = [role for name, _ in said for role in ([name, None] if name == "assistant" else [name])]
        rows.append((i, "\n\n".join(mark + text for mark, (_, text) in zip(marks, said, strict=True)), roles, said))
    table = spark.createDataFrame([r[:3] for r in rows], "conv_id int, transcript string, roles array<string>")
    model = chat_transcripts.fit_roles(table)
    assert model.markers == {"user", "assistant"}
    got = {r["conv_id"]: "\n".join(turn["text"] for turn in r["turns"]) for r in chat_transcripts.parse_transcripts(table, model).collect()}
    assert got == {i: "\n".join(text for _, text in said) for i, _, _, said in rows}


def test_quality_limits_move_with_the_size_of_a_group(spark):
    """Made-up measures: some sources use longer words; each further text draws a limit further from the language's."""
    sizes = {"1": 1, "199": 199, "200": 200, "1500": 1500}
    rows = [("prose", 500)] * 9000 + [(source, 1500) for source, n in sizes.items() for _ in range(n)]
    measured = spark.createDataFrame(rows, "source string, word_chars long").select(
        F.lit("en").alias("lang"), "source", "word_chars", F.lit(100).alias("n_words"), F.lit(1).alias("n_lines"),
        *[F.lit(0).alias(name) for name in ("n_symbols", "n_dup_lines", "n_repeat_words")])
    found = {r["source"]: r["limits"]["word_length"] for r in quality.learn_limits(measured).collect()}
    limits = [found[source] for source in sizes]
    assert limits == sorted(limits) and limits[0] < 9 < 16 < limits[3]
    assert limits[2] - limits[1] < 0.05
