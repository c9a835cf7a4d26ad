"""Spelling variants against a brute-force comparison of all words (made-up ones)."""

import random

from wardflow.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) > len(a) + 1:
        return False
    cuts = {b[:i] + b[i + 1:] for i in range(len(b))}
    return a != b and (a in cuts if len(a) < len(b) else len(a) == len(b) and any(
        a[:i] + a[i + 1:] == b[:i] + b[i + 1:] for i in range(len(a))))


def expected(counts, least_chars=5, least_count=3, dominance=2):
    known = {w: n for w, n in counts.items() if len(w) >= least_chars and n >= least_count}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {}
    for w, n in known.items():
        best = min(near[w], key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= dominance * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}


def check(spark, counts):
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    got = spelling.spelling_variants(spark.createDataFrame([*rows, (None,)], "word string"))
    assert {tuple(r) for r in got.collect()} == expected(counts)


def test_matches_brute_force_also_when_tiles_are_split(spark, monkeypatch):
    draw = random.Random(5)
    counts = {"".join(draw.choice("abé") for _ in range(draw.randint(4, 7))): draw.choice([1, 3, 4, 9, 20, 81]) for _ in range(900)}
    counts |= {"a" * n: 3 ** n // 60 for n in range(5, 9)}  # runs of one letter, and a chain of forms
    counts |= {"x" * 5000: 3, "x" * 5001: 6, "x" * 2500 + "y" + "x" * 2499: 12}
    check(spark, counts)
    monkeypatch.setattr(spelling, "TILE_WORDS", 8)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 5)
    check(spark, counts)


def test_other_scripts_and_no_words(spark):
    check(spark, {"\U0001f600\U0001f601\U0001f602abc": 3, "\U0001f600\U0001f602abc": 7, "日本語日本語": 3, "日本語日本誤": 6})
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n int")).count() == 0


def test_words_keep_accents_and_lower_only_ascii(spark, corpus):
    docs = corpus([(1, "ÉTÉ d'Été x2y"), (2, None), (3, ""), (None, "Straße"), (1, "x" * 300_000)])
    got = sorted((r.doc_id or 0, r.word) for r in spelling.words_of(docs).collect())
    assert got == sorted([(0, "straße"), (1, "ÉtÉ"), (1, "d"), (1, "Été"), (1, "x"), (1, "y"), (1, "x" * 300_000)])
