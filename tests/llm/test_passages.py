"""Benchmark passages, spelling variants and periodic runs, against brute force on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tempora.llm import decontamination, periodic_runs, spelling

# Every operator must ignore columns that carry the names it uses itself.
CLASHING = "doc_id long, text string, item_id string, hits string, items string, n_words string, word string, n string, near string, runs string, collapsed string"


def documents(spark, texts):
    return spark.createDataFrame([(i, text, *[None] * 9) for i, text in enumerate(texts)], CLASHING)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_passages(texts, items, width):
    found = {}
    for i, text in enumerate(texts):
        words, hit, named = plain_words(text), set(), set()
        for item, passage in items:
            own = plain_words(passage)
            size = min(width, len(own))
            strings = {tuple(own[at : at + size]) for at in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in strings:
                    hit |= set(range(at, at + size))
                    named.add("" if item is None else str(item))
        found[i] = (len(words), hit, sorted(named))
    return found


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_passages_are_found_whatever_the_number_of_blocks(spark, block_bytes):
    rnd = random.Random(1)
    text = lambda most: "".join(rnd.choice(["a", "B", "c", "É", "7"]) + rnd.choice([" ", ", ", "\n"]) for _ in range(rnd.randrange(most)))
    items = [(i, text(12)) for i in range(12)] + [(3, "a B c"), (None, "7 7 7"), (90, None), (91, ""), (92, " - "), (3, "a B c")]
    texts = [None, "", "...", "a", "c É " * 3000, *(text(60) for _ in range(40))]
    rows = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_test_passages(documents(spark, texts), rows, width=4, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, {w for h in r.hits for w in range(h.start, h.end)}, r["items"]) for r in found} == plain_passages(texts, items, 4)
    assert all(a.end < b.start for r in found for a, b in zip(r.hits, r.hits[1:]))


def test_no_benchmark_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["some words", "some words"])
    assert [tuple(r) for r in decontamination.find_test_passages(docs, none).orderBy("doc_id").collect()] == [(0, 2, [], []), (1, 2, [], [])]
    assert decontamination.find_test_passages(docs.limit(0), none).count() == 0


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    forms, near = {}, {}
    for word, n in counts.items():
        others = [other for other in counts if abs(len(other) - len(word)) < 2 and is_near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        near[word], forms[word] = len(others), best if best and counts[best] >= 2 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), n, near[w], forms[w] and counts[forms[w]]) for w, n in counts.items()}


@pytest.mark.parametrize("words_per_filter", [1 << 20, 5])
def test_variants_equal_brute_force(spark, monkeypatch, words_per_filter):
    monkeypatch.setattr(spelling, "WORDS_PER_FILTER", words_per_filter)
    rnd = random.Random(2)
    words = {"".join(rnd.choices("abéÿ", k=rnd.randrange(4, 8))) for _ in range(150)} | {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499, "z" * 70, "z" * 64}
    counts = {word: 2 ** rnd.randrange(9) for word in sorted(words)}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts)
    assert {r.word: tuple(r)[1:] for r in found} == plain_variants(counts)


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Straße STRAßE straße", "naïve-naïve naïve2naïve", "four four four", "twice twice", "Größe Größe größe " * 2000]
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 5)
    found = {r.word: r.n for r in spelling.word_counts(documents(spark, texts)).collect()}
    assert found == {word: n for word, n in expected.items() if n >= 3}
    assert spelling.spelling_variants(spelling.word_counts(documents(spark, []))).count() == 0


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                if at + period - start >= max(least, 2 * period):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(rnd):
    words = [str(rnd.randrange(rnd.choice([1, 2, 4]))) for _ in range(rnd.randrange(90))]
    for _ in range(rnd.randrange(3)):
        at = rnd.randrange(len(words) + 1)
        words[at:at] = words[: rnd.randrange(1, 15)] * rnd.randrange(2, 6)
    return words


def test_runs_equal_brute_force(spark):
    rnd = random.Random(3)
    texts = [None, "", " \n", "a", "a " * 12, "a " * 11, "a\x0bb c\td " * 40_000, *(" ".join(repetitive_words(rnd)) for _ in range(400))]
    found = periodic_runs.periodic_runs(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    for r in found:
        words = (texts[r.doc_id] or "").split()
        runs = [(0, 160_000, 4)] if len(words) > 1000 else plain_runs(words)
        assert (r.n_words, [tuple(run) for run in r.runs]) == (len(words), runs)
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_do_not_cross_texts(spark):
    found = periodic_runs.periodic_runs(documents(spark, ["a b c"] * 50).coalesce(1)).collect()
    assert all(r.runs == [] and r.collapsed == "a b c" for r in found)


def test_wavelet_tree_answers():
    rnd = np.random.default_rng(4)
    values = rnd.permutation(200)
    tree = periodic_runs.WaveletTree(values)
    start = rnd.integers(0, 200, 300)
    end = rnd.integers(start + 1, 201)
    bound = rnd.integers(0, 300, 300)
    expected = [int((values[a:b] < x).sum()) for a, b, x in zip(start, end, bound)]
    assert tree.count_below(start, end, bound).tolist() == expected
    nth = rnd.integers(0, end - start)
    assert tree.smallest(start, end, nth).tolist() == [int(np.sort(values[a:b])[n]) for a, b, n in zip(start, end, nth)]
