"""Secret spans against a plain scan of each text. All credentials are made up for the tests."""

import random
import re

from wardflow.llm.credentials import found_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def alone(text):
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def scan(corpus, texts):
    found = found_secrets(corpus(list(enumerate(texts)))).collect()
    assert len(found) == len(texts)
    return {r.doc_id: [(s.kind, s.start, s.end, s.alone) for s in r.spans] for r in found}


def test_spans_that_stand_alone_match_a_plain_scan(corpus):
    draw = random.Random(11)
    bits = ["password", "TOKEN", "Api_key", "secret", "=", ":", " ", "'", '"', "\n", "x9", "token=ab", "é\U0001f600", "AKIA", "AKIA" + "B7" * 8,
            "0af", "0123456789abcdef" * 2, "hunter2.", "İK"]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 40))) for _ in range(300)] + [None, "", "ab " * 200_000 + "token: hunter22"]
    texts += ["secret=token: abcdefgh", "token==abcde", "AKIAAKIA" + "Z" * 14]
    got = scan(corpus, texts)
    assert all([s[:3] for s in got[i] if s[3]] == alone(t) for i, t in enumerate(texts))


def test_weak_parts_need_their_complement(corpus):
    random_word, key = "Zx8/" * 10, "AKIA" + "Q3" * 8
    texts = [random_word, f"user: robin {random_word}", f"user: robin {'. ' * 160}{random_word}", f"{key} {random_word}", key,
             "see https://example.org/a", f"https://example.org/a {key}", f"https://example.org/a {key} {random_word}",
             "user: robin password=hunter22", "longwordwithoutanydigits user: robin"]
    got = [[s[0] for s in spans] for _, spans in sorted(scan(corpus, texts).items())]
    assert got == [[], ["user", "random"], [], ["access", "random"], ["access"], [], ["access"], ["address", "access", "random"],
                   ["user", "assign"], []]


def test_no_documents(corpus):
    assert scan(corpus, []) == {}
