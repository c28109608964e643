"""Lexical search, source audit and quality rules against plain Python versions, on small invented rows with odd cases."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from syllabus_lake.llm import lexical_search, quality_rules, source_divergence

random = np.random.default_rng(11)
WORDS = ["".join(random.choice(list("abcdeé"), random.integers(1, 5))) for _ in range(60)]
COLUMNS = "doc_id long, text string, lang string, source string, n long, terms string, failed string"


def prose(n: int) -> str:
    return " ".join(random.choice(WORDS, n))


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Repeated bags, repeated rows and ids, NULL, empty and blank texts, digits, and one very long text."""
    same = prose(30).split()
    texts = [" ".join(same), " ".join(reversed(same)), " ".join(same).upper() + "!", None, "", " \n\t", "7 7 7", "É é", prose(40_000)]
    texts += [prose(int(n)) for n in random.integers(1, 80, 120)]
    made = [(i, t, [None, "", "en", "de"][i % 4], [None, "s", "t"][i % 3]) for i, t in enumerate(texts)]
    return [*made, made[9], (9, "other text", "en", "u"), (200, None, "fr", "alone"), (201, "1", "fr", "b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "clash", "clash") for r in rows], COLUMNS).repartition(3)


def test_best_documents_equal_a_full_scan(spark, docs, rows):
    items = [(1, prose(12)), (2, " ".join(WORDS[:3] * 2)), (3, None), (4, "?"), (5, "unheard of"), (1, prose(5)), (6, prose(300))]
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), 7)
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = [(r[0], Counter(term.findall(lower(r[1])))) for r in rows]
    total, held = sum(b.total() for _, b in bags), [b for _, b in bags if b]
    frequency = Counter(t for b in held for t in b)
    expected = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 75 + 25 * bag.total() * len(held) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * frequency[t] + 1)))
            score = sum(weight(t) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in term.findall(lower(text)))
            scores += [(-score, i)] if score else []
        expected += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:7], 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_search_in_blocks_finds_the_same(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, prose(20)) for i in range(12)], "item_id long, text string")
    whole = sorted(map(tuple, lexical_search.search(docs, items, 3).collect()))
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 400)
    assert sorted(map(tuple, lexical_search.search(docs, items, 3).collect())) == whole
    assert lexical_search.search(docs.limit(0), items, 3).count() == lexical_search.search(docs, items.limit(0), 3).count() == 0


def test_items_are_cut_into_blocks(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 3)
    items = lexical_search.Items.read(pa.table({"item_id": [1, 2, 3, 4], "text": ["a b A", "b", "c d e f", None]}))
    blocks = [(b.start, b.stop, items.vocabulary.take(pa.array(used)).to_pylist(), uses.tolist()) for b, used, uses in items.blocks()]
    assert blocks[:2] == [(0, 1, ["a", "b"], [[2], [1]]), (1, 2, ["b"], [[1]])]
    assert blocks[2:] == [(2, 3, ["c", "d", "e", "f"], [[1]] * 4), (3, 4, [], [])]


@pytest.mark.parametrize("slice_words", [1 << 17, 5])
def test_divergence_equals_a_dense_comparison(docs, rows, monkeypatch, slice_words):
    monkeypatch.setattr(source_divergence, "SLICE_WORDS", slice_words)
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, of_lang, held = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        bag = Counter(term.findall(lower(text)))
        counts[lang or "", source or ""].update(bag)
        of_lang[lang or ""].update(bag)
        held[lang or ""].update(bag.keys())
    expected = []
    for lang in of_lang:
        kept = [t for t, n in held[lang].items() if n >= 10]
        rate = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        sources, q = {s: rate(c) for (of, s), c in counts.items() if of == lang}, rate(of_lang[lang])
        for s, p in sources.items():
            pairs = sorted((-sum(gap(p[t], r[t]) for t in kept), o) for o, r in sources.items() if o != s)
            terms = sorted((-gap(p[t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > q[t])[:10]
            expected += [(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(pairs, 1)]
            expected += [(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(terms, 1)]
    assert sorted(tuple(r) for r in source_divergence.audit(docs).collect()) == sorted(expected)
    assert any(r[:3] == ("fr", "alone", "pair") and r[4] == 0 for r in expected)


def test_rates_are_exact_beyond_64_bits():
    n, size = 4_000_000_000_000_007, 8_999_999_999_999_999
    assert int(source_divergence._array_rate(n, size)) == 1 + 10**9 * n // size


def test_nothing_to_audit(docs):
    assert source_divergence.audit(docs.limit(0)).count() == 0
    assert quality_rules.ledger(docs.limit(0)).count() == 0


def measured(text: str | None) -> tuple[int, ...]:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered)


def test_measurements_equal_plain_counts(spark, docs, rows):
    odd = ["a b c d e\na b c d e\n\n \n \na b c d e ", "x " * 9, "é#|\x0b<é>", "a b c d", "a\r\na\r\na", "b c d e f b c d e f b"]
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    judged = quality_rules.ledger(docs.select("doc_id", "text", "failed").unionByName(extra, allowMissingColumns=True))
    expected = [(r[0], *measured(r[1])) for r in rows] + [(1000 + i, *measured(t)) for i, t in enumerate(odd)]
    assert sorted(tuple(r)[:7] for r in judged.collect()) == sorted(expected)


def test_policies_read_the_ledger_alone(spark):
    bits = {name: quality_rules.mask([name]) for name in quality_rules.RULES}
    few, words, symbols, lines = bits.values()
    ledger = spark.createDataFrame([(0,), (few,), (few,), (few | symbols,), (words | lines,), (lines,)], "failed long")
    assert ledger.where(~quality_rules.fails(["few words", "symbols"])).count() == 3
    found = {tuple(r) for r in quality_rules.ablations(ledger, ["few words", "repeated words", "symbols"]).collect()}
    assert found == {("few words", 3, 2), ("repeated words", 1, 1), ("symbols", 1, 0)}
