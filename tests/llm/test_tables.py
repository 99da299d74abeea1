"""Components, shards, embeddings, urls and archives, against brute force on small rows made up for the tests."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.llm import fixity, near_vectors, shards, top_vectors, url_templates
from tempora.llm.components import connected_components


def reachable(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_random_graphs(spark):
    rnd = random.Random(1)
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1001 + i) for i in range(100)]
    sparse = [(rnd.randrange(2000, 2300), rnd.randrange(2000, 2300)) for _ in range(130)]
    edges = chain + star + sparse + [(5, 5), (6000, 6000), (7, 6), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = [(a, b) for a, b in edges if a is not None and a != b]
    assert found == reachable({n for e in linked for n in e}, linked)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("total", [1, 2, 3, 7, 16, 97, 1000])
def test_places_are_a_permutation(spark, total):
    places = [r[0] for r in spark.range(total).select(shards.permuted(F.col("id"), total, 5)).collect()]
    assert sorted(places) == list(range(total))
    assert total < 97 or places != sorted(places)


def test_shards_are_even_gapless_and_repeatable(spark):
    texts = [None, "", "é", *(f"text {i % 7}" for i in range(200))]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, "text 0", "other")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = shards.shard_documents(docs, 16).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(found) == sorted(shards.shard_documents(docs.repartition(5), 16).collect())
    assert shards.shard_documents(docs.limit(0)).count() == 0


def odd_vectors():
    """Clusters of near copies, exact and scaled copies, ties, and vectors that must take no part."""
    rnd = np.random.default_rng(3)
    rows = []
    for _ in range(12):
        centre = rnd.normal(size=8)
        rows += [(centre + rnd.normal(size=8) * 0.06).astype(np.float32).tolist() for _ in range(14)]
    rows += [rows[0]] * 6 + [[2 * x for x in rows[0]]] + [None, [], [0.0] * 8, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7, [None] + [1.0] * 7]
    return [(i, v, None if i % 17 == 5 else i % 3 and 1) for i, v in enumerate(rows)]


def sound(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("node_rows", [8192, 20])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, node_rows):
    monkeypatch.setattr(near_vectors, "NODE_ROWS", node_rows)
    rows = odd_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("node", F.lit("x"))
    able = [(i, np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows if label is not None and sound(v) and any(v)]
    links = [(i, j) for i, v, a in able for j, w, b in able if i < j and a == b and v @ w >= 0.98]
    group = reachable(range(len(rows)), links)
    found = {r.vec_id: r[1:] for r in near_vectors.near_vectors(table).collect()}
    assert len(links) > 100
    assert found == {i: (sum(i in pair for pair in links), group[i], group[i] == i) for i in range(len(rows))}
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [8192, 30])
def test_top_vectors_equal_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(top_vectors, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(top_vectors, "QUERY_BLOCK", block)
    rows = odd_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    whole = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows if sound(v)}
    expected = set()
    for query in (i for i in whole if i % 4 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    repeated = table.unionByName(table.where("vec_id < 50"))
    found = top_vectors.top_by_inner_product(repeated, F.col("vec_id") % 4 == 0).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert top_vectors.top_by_inner_product(table.limit(0), F.col("vec_id") % 4 == 0).count() == 0


def test_threshold_stops_before_the_end():
    """A few long vectors on sorted lists: the rest is never scored."""
    rows = np.sort(np.random.default_rng(1).integers(0, 5, (5000, 2)), axis=0).astype(float)
    rows[-30:] += 1000
    _, found, score = top_vectors.top_in_block(np.array([[1.0, 2.0]]), np.array([-1]), rows, np.arange(5000), 20)
    exact = np.lexsort((np.arange(5000), -(rows @ [1, 2])))[:20]
    assert found.tolist() == exact.tolist() and score.tolist() == (rows[exact] @ [1, 2]).tolist()


def test_urls_by_rule_and_by_template(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "bad.com/ads/": "block"}
    # Made-up urls: one host whose advertisement paths are blocked by rule, with a mirror that no rule covers.
    urls = [None, "no scheme", "HTTP://Example.ORG/es/x?q#f", "http://www.example.org/de/1", "http://example.org", "x://myorg/a"]
    urls += [f"http://bad.com/ads/{i}" for i in range(60)] + [f"http://bad.com/news/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert [tuple(found[i][1:5]) for i in range(6)] == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("example.org", "/es/x", "example.org/es/", "block"),
        ("www.example.org", "/de/1", "org/", "allow"),
        ("example.org", "", None, "allow"),
        ("myorg", "/a", None, "allow"),
    ]
    assert found[10].template == "/ads/*" and found[10].blocked_share > 0.9
    assert found[70].template == "/news/*"
    assert {found[i].verdict for i in range(6, 66)} == {"block"} and {found[i].verdict for i in range(66, 106)} == {"allow"}
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_small_sections_of_a_large_host_are_judged_apart(spark):
    """Each section has under a twentieth of the host's urls, but for one."""
    rules = {"big.com/fr/": "allow", "big.com/ok/": "allow", "big.com/de/": "block", "big.com/ads/1": "block"}
    paths = [f"{section}/{i}" for section, count in (("fr", 60), ("ok", 40), ("de", 40)) for i in range(count)]
    paths += [f"ads/{i}" for i in range(170, 210)] + [f"section{i}/{j}" for i in range(90) for j in range(10)]
    pages = spark.createDataFrame([(i, f"http://big.com/{p}") for i, p in enumerate(paths)], "page_id long, url string")
    found = url_templates.judge_urls(pages, rules).collect()
    assert len(found) == len(paths)
    assert {r.path.split("/")[1] for r in found if r.verdict == "block"} == {"de", "ads"}
    assert {r.verdict for r in found if r.path.startswith("/ads/")} == {"block"}
    assert {r.template for r in found if r.path.startswith("/section7/")} == {"/section7/*"}


def test_pages_crawled_again_keep_their_template(spark):
    urls = [f"http://shop.com/de/{i}" for i in range(80)] * 3 + ["http://shop.com//de/81", "http://shop.com/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_templates.judge_urls(pages, {"com/de/": "block"}).collect()
    assert {r.template for r in found if "/de/" in r.path} == {"/de/*"}
    # The doubled slash escapes the rule but not the template.
    assert {(r.path, r.verdict) for r in found if r.rule is None} == {("//de/81", "block"), ("/en/1", "allow")}


def test_branches_far_down_are_judged_apart(spark):
    top = "deep.com/" + "/".join("abcdefghijklmn")
    rules = {f"{top}/ads/1": "block", f"{top}/news/1": "allow"}
    urls = [f"http://{top}/{section}/{i}" for section in ("ads", "news") for i in range(170, 210)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_templates.judge_urls(pages, rules).collect()
    assert {(r.path.split("/")[-2], r.verdict) for r in found} == {("ads", "block"), ("news", "allow")}


def test_template_rejects_unruled_urls_of_a_blocked_branch(spark):
    """Labels say that nearly all of a branch is blocked; its other urls follow, the clean branch doesn't."""
    rows = [("h", ["ads", "*"], True)] * 80 + [("h", ["ads", "*"], None)] + [("h", ["news", "*"], False)] * 80
    shares = url_templates.blocked_shares(spark.createDataFrame(rows, "host string, template array<string>, blocked boolean")).collect()
    by_branch = {r.template[0]: r.blocked_share for r in shares}
    assert by_branch["ads"] > 0.9 and by_branch["news"] < 0.1


def test_audit_finds_exactly_the_damage(spark):
    # Made-up archives; offsets reach over several levels of ranges.
    good = [(f"a{i % 3}", i * 40_000, f"record {i}".encode()) for i in range(1500)] + [(None, None, None)]
    bad = [r for i, r in enumerate(good) if i not in (7, 900)]
    bad[100] = (*bad[100][:2], b"damaged")
    bad += [("a1", 5, b"new"), good[3], good[3]]
    schema = "archive string, offset long, content binary"
    one, other = spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)
    found = {(r.archive, r.offset): r.status for r in fixity.audit_replicas(one, other).collect()}
    assert found == {good[7][:2]: "missing", good[900][:2]: "missing", good[101][:2]: "changed", ("a1", 5): "extra"}
    assert fixity.audit_replicas(one, one).count() == 0
    assert fixity.audit_replicas(one.limit(0), other.limit(0)).count() == 0


def test_audit_lists_every_damaged_record_of_an_offset(spark):
    # Made-up records without an offset, and two that share one.
    rows = [("a", None, b"one"), ("a", None, b"two"), ("a", None, b"kept"), ("a", 7, b"three"), ("a", 7, b"four")]
    schema = "archive string, offset long, content binary"
    one, other = spark.createDataFrame(rows, schema), spark.createDataFrame([rows[2], ("a", 7, b"new")], schema)
    found = fixity.audit_replicas(one, other).collect()
    assert sorted((r.offset, r.status) for r in found) == [(-1, "missing"), (-1, "missing"), (7, "changed"), (7, "missing")]
    assert len({r.expected for r in found}) == 4
