"""Operators that compare rows with each other, against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

import corpus_pipeline
from flightlens.llm import common, line_dedup, quality_rules, shingle_join, source_mix, vector_forest
from flightlens.llm.components import components
from tests.llm.rows import ODD, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups(keys, linked):
    """The smallest key that links lead to, for each key."""
    root = {k: k for k in keys}
    for _ in keys:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert len({found[i] for i in range(61)}) == len({found[i] for i in range(100, 140)}) == 1
    assert len(set(found.values())) == 2


def edited_copies(seed, groups=6, copies=12):
    draw, rows = random.Random(seed), []
    for _ in range(groups):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(20, 120))]
        for _ in range(copies):
            words = [w if draw.random() > 0.012 else f"e{draw.randint(0, 99)}" for w in base]
            rows.append((len(rows) + 20, " ".join(words)))
    return rows + [(r[0], r[1]) for r in ODD]


def test_near_duplicates_equal_brute_force(spark):
    rows = edited_copies(3)
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = groups(sets, links)
    found = shingle_join.near_duplicates(documents(spark, rows), words=4, percent=85).collect()
    assert sorted(map(tuple, found)) == sorted((key, len(sets[key]), root[key]) for key, _ in rows)


def test_near_duplicates_of_nothing(spark):
    assert shingle_join.near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_take_less_room_than_the_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(common, "work_folder", lambda spark: str(tmp_path))
    draw = random.Random(8)
    rows = []
    for i in range(0, 60, 2):
        words = [f"w{draw.randint(0, 9999)}" for _ in range(10_000)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(["edited", *words[1:]]))]
    found = shingle_join.near_duplicates(documents(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i, _ in rows}
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(len(text) for _, text in rows)


def test_texts_that_share_only_a_passage_are_not_compared(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(common, "work_folder", lambda spark: str(tmp_path))
    draw = random.Random(5)
    passages = [[f"w{draw.randint(0, 99_999)}" for _ in range(60)] for _ in range(31)]
    rows = [(i, " ".join(passages[i] + passages[i + 1])) for i in range(30)]
    long = [f"w{draw.randint(0, 99_999)}" for _ in range(20_000)]
    rows += [(30, "edited " + rows[0][1]), (31, " ".join(long)), (32, " ".join(["edited", *long]))]
    # Rows without a key: the first has a twin with one, the second is only like one.
    rows += [(None, rows[3][1]), (None, "edited " + rows[6][1])]
    found = shingle_join.near_duplicates(documents(spark, rows), words=4, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == {i: {30: 0, 32: 31}.get(i, i) for i in range(33)}
    assert {r["component_id"] for r in found if r["doc_id"] is None} == {3, None}
    compared = spark.read.parquet(*map(str, tmp_path.rglob("candidates-*"))).collect()
    assert len({frozenset(pair) for pair in compared}) == 2


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "LEAF", 16)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = np.vstack([base, *(base[:25] + rng.normal(size=(25, 16)) * 0.15 for _ in range(8)), base[:3], base[:3] * 2])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert len(vector_forest.Tree(unit.astype(np.float32), 16 / len(unit), rng).splits) > 5
    near = unit @ unit.T >= 0.9
    root = groups(range(len(vectors)), [(int(a), int(b)) for a, b in np.argwhere(near)])
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [1.0, None]), (904, [float("nan")] * 16), (905, [1.0] * 3)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = vector_forest.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    expected = [(i, int(near[i].sum()) - 1, root[i], root[i] == i) for i in range(len(vectors))] + [(i, 0, i, True) for i, _ in odd]
    assert sorted(map(tuple, found)) == expected


def test_near_copies_stay_in_few_leaves():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(20_000, 64))
    rows[:5000] = rows[0] + 0.1 * rng.normal(size=(5000, 64))
    rows = (rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.float32)
    held, leaf_sizes = np.zeros(len(rows), int), []
    for _, at in vector_forest.Tree(rows, 256 / 600_000, rng).leaves(rows):
        held[at] += 1
        leaf_sizes.append(len(at))
    assert held.min() >= 1 and held.max() <= 60 and held[:5000].mean() < 4
    assert max(leaf_sizes) < 2 * 5000


def test_large_leaves_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_forest, "BLOCK", 7)
    rows = [(i, [1.0, i / 1000]) for i in range(60)]
    found = vector_forest.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(59, 0)}


def test_shared_lines_equal_brute_force(spark):
    draw = random.Random(4)
    lines = [f"shared line number {i}" for i in range(30)] + ["short", "", "  Shared LINE number 1\t"]
    rows = [(i * 7 % 101, "\n".join(draw.choices(lines, k=draw.randint(0, 9)))) for i in range(1, 90)] + [(200 + r[0], r[1]) for r in ODD]
    key = lambda line: line_dedup_key(line)
    owner = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(i, owner.get(key(line), i))
    expected = []
    for i, text in rows:
        parts = (text or "").split("\n")
        kept = [x for x in parts if len(key(x)) < 10 or owner[key(x)] == i]
        expected.append((i, "\n".join(kept), len(parts), len(parts) - len(kept)))
    found = line_dedup.drop_shared_lines(documents(spark, rows)).select("row.doc_id", "kept.*").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def line_dedup_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def test_runs_are_compacted(spark):
    runs = line_dedup.LineRuns(fanout=2)
    for i in range(5):
        batch = spark.createDataFrame([(i, 1, 1), (i, i + 10, 0)], "document long, hash_a long, hash_b long")
        shared = runs.add(batch).collect()
        assert [r["owner"] for r in shared] == ([0] if i else [])
    assert [len(level) for level in runs.levels] == [1, 0, 1]


def test_runs_are_joined_as_they_lie(spark):
    runs = line_dedup.LineRuns()
    batch = spark.range(100).selectExpr("id document", "id % 40 hash_a", "id % 40 hash_b")
    for _ in range(2):
        runs.add(batch)
    with line_dedup.sorted_buckets(spark):
        plan = runs.look_up(batch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert plan.count("Exchange") == 1 and plan.count(" Sort ") == 1, plan


def test_mix_reaches_targets(spark):
    draw = random.Random(6)
    rows = [(i, "w " * draw.randint(1, 60), "en", draw.choice(["a", "b", "c", "d", None])) for i in range(3000)]
    rows += [(5000, None, "en", "empty"), (5001, "", "en", "empty")]
    docs = documents(spark, rows)
    found = {r["doc_id"]: r for r in source_mix.mix(docs).collect()}
    assert len(found) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in found.values())
    for source in {r[3] for r in rows}:
        own = [found[r[0]] for r in rows if r[3] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    targets = {r[3]: found[r[0]]["target"] for r in rows}
    assert abs(sum(targets.values()) - 1.5 * sum(r["size"] for r in found.values())) < 1e-6
    assert {k: r["taken"] for k, r in found.items()} == {r["doc_id"]: r["taken"] for r in source_mix.mix(docs).collect()}


def test_text_counts_equal_brute_force(spark):
    draw = random.Random(8)
    rows = [(i, "".join(draw.choice(["a ", "b ", "c\n", "d", "# ", "é\t", "\n"]) for _ in range(draw.randint(0, 120)))) for i in range(200)]
    rows += [(1000 + r[0], r[1]) for r in ODD]
    expected = []
    for i, text in rows:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        repeated = len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)})
        expected.append((i, len(words), sum(map(len, words)), sum(c in quality_rules.SYMBOLS for c in text or ""),
                         len(lines) - len(set(lines)), repeated, len(words) < 50 or 100 * repeated > 50 * len(words)))
    found = quality_rules.judge(documents(spark, rows)).drop("lang", "source")
    assert sorted(tuple(r)[:-1] for r in found.collect()) == sorted(expected)


def test_thresholds_adapt_to_the_source(spark):
    draw = random.Random(9)
    text = lambda mark: " ".join(f"word{draw.randint(0, 9999)}{mark}" for _ in range(80))
    rows = [(i, text("#" if i % 2 else ""), "en", "code" if i % 2 else "news") for i in range(400)]
    rows += [(900, text("#"), "en", "news"), (901, text("#"), "en", "code")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(documents(spark, rows)).collect()}
    assert not kept.pop(900) and all(kept.values())


def test_one_row_of_each_group_of_copies_stays(spark):
    draw = random.Random(11)
    texts = [" ".join(f"w{draw.randint(0, 999)}" for _ in range(60)) for _ in range(5)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[2] + " end"), (None, texts[3]),
            (7, texts[4]), (None, texts[4]), (8, texts[4])]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, rows), "").collect()
    assert sorted(r["text"].removesuffix(" end") for r in kept) == sorted(texts)
    assert [r["doc_id"] for r in kept if r["text"] == texts[4]] == [7]


def test_thresholds_change_smoothly_with_the_number_of_documents(spark):
    def high(n):
        rows = [(i, "long" * 5 if i < n else "ab", "en", "a" if i < n else "b") for i in range(n + 300)]
        limits = quality_rules.thresholds(quality_rules.text_counts(documents(spark, rows)))
        return limits.where("of_source = 'a'").first()["word_length_high"]

    few, more, many = high(49), high(50), high(400)
    assert few < more < few + 1 < many


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(i, text, None, "web") for i, text in enumerate(["some words", "ein Text", "", None, "123"])]
    kept = corpus_pipeline.keep_known_languages(spark, documents(spark, rows), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1]


def test_found_language_fills_a_gap(spark):
    rows = [(i, "the cat and the dog " * 9, "en", "web") for i in range(9)] + [(20, "the dog and the cat", None, "web")]
    kept = corpus_pipeline.keep_known_languages(spark, documents(spark, rows), "").collect()
    assert len(kept) == 10 and {r["lang"] for r in kept} == {"en"}


def test_stages_keep_all_columns_and_take_text_ids(spark):
    names = ["_id", "_row", "_copy", "_copies", "row", "name", "found", "copies", "key", "id", "version"]
    draw = random.Random(12)
    rows = [(f"doc{i}", " ".join(f"w{draw.randint(0, 999)}" for _ in range(60)), "en", "web", *names) for i in range(30)]
    rows.append((None, *rows[0][1:]))
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        found = kept.collect()
        assert {tuple(r) for r in found} <= set(rows) and len({r["doc_id"] for r in found}) >= 25


def test_quartiles_are_exact_to_a_step_and_repeat(spark):
    # Made-up counts of 200,000 documents of one source.
    counts = spark.range(200_000).selectExpr("id", "'en' lang", "'web' source", "100L n_words", "400 + id * 7919 % 211 word_chars",
                                             "id * 31 % 17 n_symbols", "0L n_dup_lines", "id * 13 % 97 n_repeat_words")
    found = [quality_rules.quartiles(quality_rules.sketches(counts.repartition(n)), "of_lang").first() for n in (3, 8)]
    assert found[0] == found[1] and found[0]["documents"] == 200_000
    rows = counts.toPandas()
    for name, (ratio, _, step) in quality_rules.RATIOS.items():
        for q in (1, 3):
            exact = rows.eval(ratio).quantile(q / 4, interpolation="lower")
            assert abs(found[0][f"{name}_q{q}"] - exact) <= step


def test_no_documents_to_judge(spark):
    assert quality_rules.judge(documents(spark, [])).count() == 0


def test_encoded_corpus_decodes_to_its_texts(spark):
    found = corpus_pipeline.encode_corpus(spark, documents(spark, ODD), "").collect()
    expected = sorted((r[0], hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in ODD)
    assert sorted((r["doc_id"], r["decoded_sha256"]) for r in found) == expected


def test_pipeline_stages_on_odd_and_empty_tables(spark):
    draw = random.Random(10)
    plain = [(i, " ".join(f"w{draw.randint(0, 999)}" for _ in range(60)), "en", "web") for i in range(100, 160)]
    copies = [(i + 100, text + " end", lang, source) for i, text, lang, source in plain[:20]]
    for rows in (plain + copies + ODD, []):
        docs = documents(spark, rows)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, "")
            assert kept.columns == docs.columns
            docs = spark.createDataFrame(kept.collect(), kept.schema)
            if stage is corpus_pipeline.keep_one_of_near_copies and rows:
                ids = {r["doc_id"] for r in docs.collect()}
                assert {r[0] for r in plain} <= ids and not ids & {r[0] for r in copies}
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()
