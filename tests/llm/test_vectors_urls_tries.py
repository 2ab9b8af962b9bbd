"""Hard negatives, URL verdicts and the trie of conversation prefixes, against plain versions of what they promise."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tillstream.llm import conversation_trie, hard_negatives, url_rules

VECTORS = "vec_id long, embedding array<float>, label int, score string, vector int"
TURNS = "conv_id long, turn long, role string, text string, depth int, parent string"


def negatives_by_hand(rows):
    good = sorted({(i, tuple(v), label) for i, v, label, *_ in rows if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)})
    whole = {i: (np.floor(256 * np.float32(v).astype(float)).astype(int), label) for i, v, label in good}
    want = set()
    for a, (x, label) in whole.items():
        if a % 50:
            continue
        ranked = sorted((-int(x @ y), i, other) for i, (y, other) in whole.items() if i != a)
        for p, i, _ in [r for r in ranked if r[2] == label][:5]:
            fitting = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            want |= {(a, i, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fitting)}
    return want


@pytest.mark.parametrize("sample", [1024, 16, 0])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, sample):
    monkeypatch.setattr(hard_negatives, "SAMPLE", sample)
    monkeypatch.setattr(hard_negatives, "BLOCK", 4)
    draw = np.random.default_rng(5)
    rows = [(i, (draw.normal(size=12) * 0.8 ** np.arange(12)).round(2).tolist(), int(draw.integers(4)), "x", 1) for i in range(300)]
    rows += [(i, rows[3][1], i % 3, "x", 1) for i in range(300, 420)]  # one vector repeated under many ids
    rows += [(500, None, 1, "x", 1), (501, [float("nan")] * 12, 1, "x", 1), (502, [None] * 12, 1, "x", 1), (550, rows[0][1], None, "x", 1), (None, rows[0][1], 1, "x", 1), rows[7]]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), "vec_id % 50 = 0").collect()
    want = negatives_by_hand(rows)
    assert len(found) == len(want) > 50 and {tuple(r) for r in found} == want


def test_pairs_are_dropped_before_their_scores_are_complete():
    draw = np.random.default_rng(1)
    x, y = (np.floor(256 * draw.normal(size=(n, 32)) * 0.7 ** np.arange(32)) for n in (20, 400))
    scores = x @ y.T
    least = np.quantile(scores, 0.98, axis=1)
    i, j, found = hard_negatives._reaching(x, y, least)
    assert {*zip(i, j)} == {*zip(*np.nonzero(scores >= least[:, None]))} and (found == scores[i, j]).all()


def test_no_vectors_have_no_hard_negatives(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), "vec_id % 50 = 0").count() == 0


LISTED = {"bad/": "block", "good.bad/en/": "allow", "shop/": "allow"}


@pytest.mark.parametrize("url, host, path, rule", [
    ("http://A.B.bad/x?y", "a.b.bad", "/x", "bad/"), ("http://bad", "bad", "", None), ("http://notbad/x", "notbad", "/x", None),
    ("https://www.good.bad/en/1#top", "www.good.bad", "/en/1", "good.bad/en/"), ("https://good.bad/english", "good.bad", "/english", "bad/"),
    ("x://É.shop/a://b/c", "É.shop", "/a://b/c", "shop/"), ("bad/en/", "", "", None), ("", "", "", None), (None, "", "", None)])
def test_listed_urls(spark, url, host, path, rule):
    found = url_rules.judged_by_list(url_rules.url_parts(spark.createDataFrame([(url, "other")], "url string, rule string")), LISTED).first()
    assert (found["host"], found["path"], found["rule"]) == (host, path, rule)


def test_urls_are_judged_like_the_listed_ones_that_share_their_tokens(spark):
    urls = [f"http://{name}{i}.{end}/casino/p{i}" for i in range(20) for name, end in (("a", "bad"), ("b", "worse"))]
    urls += [f"http://c{i}.shop/books/p{i}" for i in range(20)] + [f"http://d{i}.bad/rare{i}/only/here" for i in range(20)]
    asked = {"http://new.org/casino/9": "block", "http://new.org/books/9": "allow", "http://new.org/only/here": "allow", "http://new.org/": "allow", None: "allow", "odd": "allow"}
    table = spark.createDataFrame([(u, "x", 1) for u in [*urls, *asked, *asked]], "url string, tokens string, confidence int")
    found = url_rules.url_verdicts(table, LISTED | {"worse/": "block"}).collect()
    # "only" and "here" are blocked by a single entry of the list, which says nothing about other hosts.
    assert len(found) == table.count() and all(r["verdict"] == asked[r["url"]] for r in found if r["url"] in asked)
    assert {tuple(r["matched"] or ()) for r in found if r["url"] == "http://new.org/casino/9"} == {("/casino",)}


def test_all_words_of_long_urls_are_learned_from(spark):
    # Made-up addresses that share 40 words; only the last one tells the blocked ones apart.
    path = "/".join(f"{a}{b}" for a in "abcdefgh" for b in "vwxyz")
    urls = [f"http://{site}/{path}/{word}/{i}" for site, word in (("a.net", "casino"), ("b.bad", "casino"), ("c.shop", "books"), ("d.good", "books")) for i in ("p", "q", "r", "s", "t", "u")]
    listed = {"net/": "block", "bad/": "block", "shop/": "allow", "good/": "allow"}
    asked = {f"http://new.org/{path}/casino": "block", f"http://new.org/{path}/books": "allow"}
    found = url_rules.url_verdicts(spark.createDataFrame([(u,) for u in [*urls, *asked]], "url string"), listed).collect()
    assert {r["url"]: r["verdict"] for r in found if r["url"] in asked} == asked
    assert all("/casino" in r["matched"] for r in found if r["url"] == f"http://new.org/{path}/casino")


def test_urls_without_listed_ones_are_allowed(spark):
    assert url_rules.url_verdicts(spark.createDataFrame([], "url string"), LISTED).count() == 0
    assert url_rules.url_verdicts(spark.createDataFrame([("http://x.y/z",), (None,)], "url string"), LISTED).select("verdict").distinct().collect() == [("allow",)]


def trie_by_hand(conversations):
    """``conversations``: lists of (role, text) by conversation."""
    ids, parent, last, members, ends = {}, {}, {}, defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        node = 0
        members[0].append(c)
        for turn in conversations[c]:
            child = ids.setdefault((node, turn), len(ids) + 1)
            parent[child], last[child], node = node, turn, child
            members[node].append(c)
        ends[node].append(c)
    depth, children, leaves, saved = {0: 0}, defaultdict(list), {}, {}
    for node in sorted(parent):
        depth[node] = depth[parent[node]] + 1
        children[parent[node]].append(node)
    for node in sorted(members, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", last[node][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    return sorted((members[n][0], depth[n], members[parent[n]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n], digest(n)) for n in members)


def trie_found(spark, conversations):
    rows = [(c, i, role, text, 0, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    nodes = conversation_trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    return sorted(tuple(-1 if x is None else x for x in r) for r in nodes.collect())


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 7)
    # Made-up chat turns of few words, so that many conversations begin alike.
    draw = random.Random(2)
    made = {c: [("user", draw.choice(["hi", "hi there", ""])) for _ in range(draw.randrange(6))] for c in range(-20, 150)}
    made |= {c: [("user", "hi")] * (c - 190) for c in range(200, 240)}  # every beginning of a long conversation
    made[300] = [("user", "hi")] * 3 + [("assistant", f"{i} and more") for i in range(70)]
    assert trie_found(spark, made) == trie_by_hand(made)


def test_trie_of_nothing_and_of_odd_turns(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    assert trie_found(spark, {5: [], 10: []}) == trie_by_hand({5: [], 10: []})
    odd = spark.createDataFrame([(1, 3, "a", "x"), (1, None, None, None), (1, 3, "a", "x"), (2, 1, "", ""), (None, 1, "a", "lost")], "conv_id long, turn long, role string, text string")
    assert [r["n_convs"] for r in conversation_trie.prefix_trie(odd).orderBy("depth").collect()] == [2, 2, 1, 1]
