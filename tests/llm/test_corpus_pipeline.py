"""The stages of the corpus pipeline on small tables."""

import corpus_pipeline
from tests.llm.test_corpus_operators import prose


def test_unrelated_texts_with_null_or_repeated_ids_stay(spark, corpus):
    texts = [prose(s, 80) for s in range(8)]
    docs = corpus([*((None, t) for t in texts[:4]), *((5, t) for t in texts[4:7]), (None, texts[0]), (9, texts[4]), (3, texts[7]), (None, texts[7])])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.text: r.doc_id for r in kept} == dict(zip(texts, [None] * 4 + [5] * 3 + [3], strict=True))


def test_without_any_known_language_texts_with_letters_stay(spark, corpus):
    docs = corpus([(1, "plain words"), (2, "日本語"), (3, None), (4, ""), (5, "12 - 34!")])
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]
