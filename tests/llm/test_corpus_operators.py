"""Corpus operators on small invented texts, against brute force or exact expectations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import decontamination, hosts, language, lines, mixing, passages, quality, sharding, simhash, vectors
from wardflow.llm.components import connected_components

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "vun", "sep") for b in ("ra", "dor", "lim", "net", "quo", "sta", "bel")]
ODD = [(None, None), (None, "x"), (7, ""), (7, ""), (8, " \n\t"), (9, "ß…\u0000!")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_components_of_long_chain_and_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(1000, k) for k in range(1001, 1100)] + [(3, 3), (None, 4)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{k: 1000 for k in range(1001, 1100)}}


def test_simhash_groups_equal_brute_force(corpus):
    base = prose(1, 300).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 290, 9)]
    rows = [(i, t) for i, t in enumerate([*near, *(prose(s, 80) for s in range(40)), near[0].upper()])] + ODD
    prints = np.array([simhash.fingerprint(t, 4) for _, t in rows], np.int64).view(np.uint64)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    ids = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in set(group)}
    got = simhash.near_duplicates(corpus(rows)).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == sorted(
        (str(i), int(p), str(ids[g])) for (i, _), p, g in zip(rows, prints.view(np.int64), group, strict=True))


def test_vantage_tree_links_whole_dense_ball():
    center = np.uint64(0x0123456789ABCDEF)
    ball = np.array([center ^ np.uint64(1 << i) ^ np.uint64(1 << j) for i in range(64) for j in range(i)], np.uint64)
    assert len(set(simhash.link_close(ball, [np.arange(len(ball))], 4))) == 1


def test_decontamination_tolerates_two_words_in_thirteen(spark, corpus):
    item = prose(5, 13).split()
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, None), (4, "too short")], "item_id long, text string")

    def leak(*changed):
        words = [w if i not in changed else "other" for i, w in enumerate(item)]
        return f"{prose(8, 30)} {', '.join(words).upper()}! {prose(9, 30)}"

    docs = [(1, leak()), (2, leak(4)), (3, leak(0, 7)), (4, leak(1, 6, 11)), (5, prose(6, 500)), *ODD]
    got = {(r.doc_id, r.item_id, r.first_word, r.end_word, r.substitutions)
           for r in decontamination.benchmark_overlaps(corpus(docs), bench).collect()}
    assert got == {(doc, item, 30, 43, changed) for doc, changed in ((1, 0), (2, 1), (3, 2)) for item in (1, 2)}


def test_decontamination_keeps_shared_windows_and_separate_passages(spark, corpus):
    shared, first, second = prose(21, 20), prose(22, 20), prose(23, 20)
    bench = spark.createDataFrame([(1, f"{shared} {first}", "x"), (2, f"{second} {shared}", "x")], "item_id long, text string, seed string")
    docs = corpus([(7, shared), (8, f"{first} {prose(24, 50)} {shared}"), (8, f"{first} {prose(24, 50)} {shared}")])
    got = sorted((r.doc_id, r.item_id, r.first_word, r.end_word) for r in decontamination.benchmark_overlaps(docs, bench).collect())
    # item 2 has words before the shared ones, and a window may differ in two
    assert got == [(7, 1, 0, 20), (7, 2, 0, 20), (8, 1, 0, 20), (8, 1, 70, 90), (8, 2, 68, 90)]
    assert decontamination.benchmark_overlaps(docs.limit(0), bench).count() == 0
    assert decontamination.benchmark_overlaps(docs, bench.limit(0)).count() == 0


def test_mix_clamps_small_sources_and_meets_targets(corpus):
    rows = [(i, prose(i, 10), "big") for i in range(900)] + [(1000 + i, prose(i, 10), "tiny") for i in range(5)] + [
        (2000 + i, prose(i, 10), None) for i in range(100)] + [(None, None, "big")]
    docs = corpus(rows)
    plan = mixing.mixing_plan(docs)
    targets = {r.source: r.target for r in plan.collect()}
    assert targets["tiny"] == 150 and targets[None] == 3000 and abs(targets["big"] - 6900) < 1e-6
    taken = dict(mixing.mixed(docs).groupBy("source").agg(F.sum(mixing.word_count(F.col("text")))).collect())
    assert all(abs(taken[s] - t) <= 5 for s, t in targets.items())
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_one_more_shard_only_takes_rows(corpus):
    got = sharding.shard_listing(corpus([(i, prose(i, 3)) for i in range(2000)] + ODD), 8).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in got)
    assert 0.06 < sum(r.grown_shard == 8 for r in got) / len(got) < 0.16
    for s in range(8):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("crowded", [1, 3_000])
def test_passages_equal_brute_force(corpus, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    shared, page = prose(1, 90), prose(2, 400)
    rows = [(1, f"é {shared} {prose(3, 50)}"), (2, f"{prose(4, 70)} {shared}"), (3, page), (4, page), (5, "ab" * 700),
            (6, page[:1300] + "X" + page[1300:]), (7, shared[:399]), (10, prose(5, 300)), *ODD[:4]]
    texts = [(t or "").encode() for _, t in rows]
    seen = {}
    for t in texts:
        for i in range(len(t) - 399):
            seen[t[i:i + 400]] = seen.get(t[i:i + 400], 0) + 1
    want = []
    for (i, _), t in zip(rows, texts, strict=True):
        gone = bytearray(len(t))
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        want.append((str(i), len(t), sum(gone), bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, bytes(r.kept)) for r in passages.without_repeats(corpus(rows)).collect()]
    assert sorted(got) == sorted(want)


def test_frequent_passage_never_gathers_its_surroundings(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED", 20)
    found = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 7)] * 50 + [(3, 1), (3, 2)], "anchor long, string long")
    fitting, crowded, _ = passages.by_crowding(found)
    assert {r.anchor for r in fitting.collect()} == {2, 3}
    assert {r.anchor for r in crowded.collect()} == {1}


def test_exact_neighbours_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    points = [list(map(float, v)) for v in rng.normal(size=(1500, 8))] + [[1.0] * 8] * 60
    rows = list(enumerate(points)) + [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (9003, [None] * 8)]
    got = {}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for r in vectors.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=20).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    x = np.array(points, np.float32).astype(float)
    assert set(got) == set(range(0, 1560, 50))
    for q, found in got.items():
        scores = (x * x[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:20]
        assert [found[k] for k in range(1, 21)] == order


def test_different_vectors_of_equal_score_rank_by_id(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, *map(float, rng.integers(-9, 9, 5))]) for i in range(1, 2001)] + [(0, [3.0, 0.0, 0.0, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vectors.nearest_neighbours(table, F.col("vec_id") == 0, k=20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 3.0) for i in range(1, 21)]


def test_relaxed_search_keeps_nine_tenths(spark):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(40, 8)) * 4
    rows = [(i, list(map(float, middles[i % 40] + rng.normal(size=8)))) for i in range(6000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    exact, relaxed = ({(r.query_id, r.vec_id) for r in vectors.nearest_neighbours(table, F.col("vec_id") % 50 == 0, 20, factor).collect()}
                      for factor in (1.0, 1.2))
    assert len(exact & relaxed) >= 0.9 * len(exact)


def test_quality_and_language_tell_classes_apart(spark, corpus):
    good = [(i, prose(i, 60)) for i in range(120)]
    bad = [(1000 + i, " | ".join(prose(i, 60).upper().split())) for i in range(120)]
    labelled = corpus(good + bad).withColumn("quality", (F.col("doc_id") < 1000).cast("int"))
    model = quality.train(labelled.where("doc_id % 3 > 0"), labelled.select("doc_id", "quality"))
    scores = labelled.where("doc_id % 3 = 0").select("quality", quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert all((r.s > 0.5) == (r.quality == 1) for r in scores)
    assert 0 <= corpus(ODD).select(quality.quality_score(F.col("text"), model).alias("s")).agg(F.min("s")).first()[0] <= 1
    network = language.train(labelled.where("doc_id % 3 > 0").withColumn("lang", F.when(F.col("quality") == 1, "aa").otherwise("bb")))
    named = labelled.where("doc_id % 3 = 0").select("quality", language.language_of(F.col("text"), network).alias("l")).collect()
    assert np.mean([(r.l.lang == "aa") == (r.quality == 1) for r in named]) > 0.95
    odd = [tuple(r.l) for r in corpus([(1, None), (2, "12 !"), (3, "")]).select(language.language_of(F.col("text"), network).alias("l")).collect()]
    assert odd == [("und", 0.0)] * 3


def test_network_gradient_matches_differences():
    network = language.ByteNetwork(["a", "b"])
    lanes = np.random.default_rng(2).integers(0, 256, (3, 5, language.STRIDE), np.uint8)
    codes, traces = network.codes(lanes), ([], [])
    _, odds = network.label(codes, traces)
    odds[:, :, 0] -= 1
    found = network.ahead.learn(codes, traces[0], (odds @ network.out.T)[..., :language.UNITS])[1]
    def loss():
        return -np.log(network.label(codes)[1][:, :, 0].astype(float)).sum()
    for i, j in ((0, 0), (3, 20), (7, 40)):
        kept = network.ahead.loop[i, j]
        network.ahead.loop[i, j] = kept + 1e-2
        above = loss()
        network.ahead.loop[i, j] = kept - 1e-2
        slope, network.ahead.loop[i, j] = (above - loss()) / 2e-2, kept
        assert abs(slope - found[i, j]) < 0.02 * max(1, abs(slope))


def test_lines_keep_the_first_of_near_copies(corpus):
    line = prose(1, 40)
    near = line.replace(line.split()[20], "novel", 1)
    docs = corpus([(1, f"first\n{line}\n\nend"), (2, f"{near}\nown line\n"), (3, f"{line} \r\n{prose(9, 40)}"), (4, line.upper()), *ODD[:4]])
    got = {r.doc_id: (r.n_lines, r.removed_lines) for r in lines.repeated_lines(docs.where("doc_id IS NOT NULL")).collect()}
    assert got == {1: (4, []), 2: (3, [0]), 3: (2, [0]), 4: (1, [0]), 7: (0, [])}
    assert lines.repeated_lines(docs).count() == 8


def test_no_near_copy_is_lost_among_lines_of_one_template(corpus):
    draw = random.Random(3)

    def word(n):
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    template, texts = " ".join(word(6) for _ in range(14)), []
    for _ in range(150):  # invented lines: pairs that differ in their last letter, all with the same start
        own = f"{template} {word(24)}"
        texts += [own + "1", own + "2"]
    sets = [{t[i:i + 5] for i in range(len(t) - 4)} for t in texts]
    alike = {(i, j) for i in range(300) for j in range(i + 1, 300) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert alike == {(i, i + 1) for i in range(0, 300, 2)}
    draw.shuffle(order := list(range(300)))
    got = lines.repeated_lines(corpus([(place, texts[i]) for place, i in enumerate(order)])).collect()
    place = {i: at for at, i in enumerate(order)}
    assert {r.doc_id for r in got if r.removed_lines} == {max(place[i], place[j]) for i, j in alike}


def test_lines_of_several_shared_buckets_are_paired_once(spark):
    texts = spark.createDataFrame([(i, f"{prose(2, 40)} {i}") for i in range(4)], "id long, line string")
    met = spark.createDataFrame([(band, i, i - 1, 0) for band in (7, 8) for i in (1, 2, 3)], "band long, id long, previous long, first long")
    unlinked = spark.createDataFrame([], "node long, root long")
    got = lines.unlinked_pairs(met, unlinked, lines.sketches(texts), 0.8).collect()
    assert sorted(map(tuple, got)) == [(a, b) for a in range(4) for b in range(a + 1, 4)]


def test_line_pairs_are_judged_like_their_shingle_sets(spark):
    draw, texts = random.Random(5), {}
    for i in range(120):  # invented lines with 0 to 15 replaced words, so on both sides of the threshold
        words = prose(i % 4, 60 + i % 4 * 30).split()
        for at in draw.sample(range(len(words)), i // 8):
            words[at] = "".join(draw.choices("abcdefgh", k=5))
        texts[i] = " ".join(words)
    sets = [{t[i:i + 5] for i in range(len(t) - 4)} for t in texts.values()]
    pairs = [(i, j) for i in range(120) for j in range(i + 1, 120)]
    alike = {(i, j) for i, j in pairs if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    table = spark.createDataFrame(list(texts.items()), "id long, line string")
    got = lines.similar_pairs(spark.createDataFrame(pairs, "a long, b long"), lines.sketches(table), table, 0.8).collect()
    assert 0 < len(alike) < len(pairs) and sorted(map(tuple, got)) == sorted(alike)


def test_hosts_are_judged_by_rule_then_reputation(spark):
    urls = ["http://A.example.NET/en/1?x", "https://b.net/", "b.net/", None, "http://example.com/de/", "http://notexample.com/de/",
            "x://k.org/fr/2", "http://b.net", *["http://bad.biz/p"] * 200, *["http://fine.biz/p"] * 200]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= 208), 0) for i in range(8, 408)], "doc_id long, quality int, toxic int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judged_urls(pages, labels).collect()}
    assert [got[i] for i in range(8)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "/", "net/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("example.com", "/de/", "example.com/de/", "block"), ("notexample.com", "/de/", None, "allow"),
        ("k.org", "/fr/2", "org/fr/", "allow"), ("b.net", "", None, "allow")]
    assert got[8][3] == "block" and got[300][3] == "allow"
