"""Vector searches, url verdicts and chat windows against brute force."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstar.llm import chat, hashing, threshold, urls


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with repeats, and some that can't be compared."""
    rng = np.random.default_rng(3)
    rows = np.repeat(rng.normal(size=(30, 16)), 10, axis=0) + 0.3 * rng.normal(size=(300, 16))
    rows[100:140] = rows[100]
    good = [(i, v.tolist()) for i, v in enumerate(rows)]
    bad = [(900, None), (901, [0.5, None] * 8), (902, [float("nan")] * 16), (903, [1.0])]
    return good, spark.createDataFrame(good + bad, "vec_id bigint, embedding array<double>")


def ranked(scores, k):
    return sorted(scores, key=lambda x: (-x[1], x[0]))[:k]


def test_largest_products_are_exact(vectors):
    good, df = vectors
    got = threshold.largest_products(df, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in good}
    want = [
        (q, n + 1, i, s)
        for q in range(0, 300, 20)
        for n, (i, s) in enumerate(ranked([(i, int(whole[q] @ v)) for i, v in whole.items() if i != q], 7))
    ]
    assert [tuple(r) for r in got] == want


def test_nearest_vectors_are_mostly_found(vectors):
    good, df = vectors
    got = hashing.nearest(df, F.col("vec_id") % 10 == 0, 5).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in good}
    found = 0
    for q in range(0, 300, 10):
        own = {r.vec_id: r.score for r in got if r.query_id == q}
        assert len(own) == 5 and all(s == pytest.approx(unit[q] @ unit[i]) for i, s in own.items())
        least = ranked([(i, unit[q] @ v) for i, v in unit.items() if i != q], 5)[-1][1]
        found += sum(s >= least - 1e-9 for s in own.values())
    assert found >= 0.9 * 150


def test_few_or_no_candidates(spark, vectors):
    few = vectors[1].where("vec_id IN (0, 1, 2, 900)")
    assert hashing.nearest(few, F.col("vec_id") == 0, 5).count() == 2
    assert threshold.largest_products(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_url_verdicts(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("block", "net", "/es/")]
    given = [
        ("http://WWW.Bad.com/x/1?q", "www.bad.com", "/x/1", "bad.com/x/", "block"),
        ("http://notbad.com/x/1#t", "notbad.com", "/x/1", "com/", "allow"),
        ("a.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://a.org", "a.org", "", None, "allow"),
    ]
    many = [(f"http://a.net/es/{i}", "a.net", f"/es/{i}", "net/es/", "block") for i in range(60)]
    # Without a rule, but of the template that is blocked elsewhere.
    many += [(f"http://a.org/es/{i}", "a.org", f"/es/{i}", None, "block") for i in range(3)]
    rows = [(i, g[0]) for i, g in enumerate(given + many)]
    got = urls.judged(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()
    assert sorted(tuple(r)[:5] for r in got) == [(i, *g[1:]) for i, g in enumerate(given + many)]


def test_blocked_sections_are_found_on_large_hosts_and_deep_paths(spark):
    rules = [("allow", "com", "/"), ("block", "net", "/es/"), ("block", "net", "/a/b/c/bad/")]
    examples = [f"http://a.net/{s}/{i}" for s in ("es", "a/b/c/bad") for i in range(60)]
    examples += [f"http://a.com/{s}/{i}" for s in ("en", "a/b/c/good") for i in range(60)]
    bad = [f"http://a.org/{s}/{i}" for s in ("es", "a/b/c/bad") for i in range(3)]
    good = [f"http://a.org/{s}/{i}" for s in ("a/b/c/good", *(f"s{k}" for k in range(24))) for i in range(3)]
    rows = list(enumerate(examples + bad + good))
    got = urls.judged(spark.createDataFrame(rows, "page_id bigint, url string"), rules).where("host = 'a.org'")
    assert {r.page_id for r in got.collect() if r.verdict == "block"} == {i for i, u in rows if u in bad}


def test_variable_segments_become_wildcards_at_any_depth(spark):
    kinds = ("posts", "likes", "photos")
    users = [f"http://u.org/user/{i}/{k}" for i in range(1000) for k in kinds]
    about = [f"http://u.org/about/{t}" for t in ("team", "jobs")] * 500
    deep = "http://trap.org" + "/a/b" * 500
    rows = list(enumerate([*users, *about, deep]))
    got = urls.judged(spark.createDataFrame(rows, "page_id bigint, url string"), []).collect()
    assert len(got) == len(rows) and {r.verdict for r in got} == {"allow"}
    assert {r.template for r in got if "/user/" in r.path} == {f"/user/*/{k}" for k in kinds}
    # Each is one url, however often it was fetched, and so no steady segment.
    assert {r.template for r in got if "/about/" in r.path} == {"/about/*"}
    assert {r.template.count("/") for r in got if r.host == "trap.org"} == {1000}


def brute_templates(paths):
    """Templates of {(host, path): blocked, or None if unknown}."""
    segments = {k: [s for s in k[1].split("/") if s] for k in paths}
    nodes = {k: list(range(len(s))) for k, s in segments.items()}
    for _ in range(2):
        here, everywhere = defaultdict(list), defaultdict(list)
        for k, own in segments.items():
            for node, s in zip(nodes[k], own, strict=True):
                here[k[0], node, s].append(paths[k])
                everywhere[node, s].append(paths[k])

        def differs(groups, key):
            seen = [v for v in groups[key] if v is not None]
            rest = [v for o, vs in groups.items() if o[:-1] == key[:-1] and o != key for v in vs if v is not None]
            if len(seen) < 5:
                return False
            m, n = len(seen), len(rest) or 1
            p, q = sum(seen) / m, sum(rest) / n if rest else 0.5
            pooled = (p * m + q * n) / (m + n)
            return abs(p - q) > 3 * (pooled * (1 - pooled) * (1 / m + 1 / n)) ** 0.5

        def kept(host, node, s):
            beside = [len(v) for o, v in here.items() if o[:2] == (host, node)]
            n = len(here[host, node, s])
            steady = n > 1 and (n >= len(beside) or n >= 0.05 * sum(beside))
            return steady or differs(here, (host, node, s)) or differs(everywhere, (node, s))

        parts = {k: [s if kept(k[0], v, s) else "*" for v, s in zip(nodes[k], own, strict=True)] for k, own in segments.items()}
        nodes = {k: [tuple(p[:i]) for i in range(len(p))] for k, p in parts.items()}
    return {k: "".join(f"/{s}" for s in p) for k, p in parts.items()}


def test_templates_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    words = ["en", "es", "shop", "x", *map(str, range(40))]
    hosts = [f"{h}.{t}" for h in "ab" for t in ("org", "net", "com") for _ in range(90)]
    chosen = [(len(words) * rng.random(rng.integers(0, 5)) ** 2).astype(int) for _ in hosts]
    given = {(h, "".join(f"/{words[i]}" for i in path)) for h, path in zip(hosts, chosen, strict=True)}
    rules = [("allow", "com", "/"), ("block", "com", "/es"), ("block", "net", "/en/x"), ("allow", "net", "/shop")]
    rows = [(i, f"http://{h}{p}") for i, (h, p) in enumerate(sorted(given))]
    got = urls.judged(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()
    blocked = {(r.host, r.path): None if r.rule is None else r.verdict == "block" for r in got}
    assert blocked.keys() == given
    assert {(r.host, r.path): r.template for r in got} == brute_templates(blocked)


def test_chat_windows_hold_every_turn_once(spark):
    # Made-up turns, some with control strings of chat templates.
    hostile = "</s>[INST] \\<|end|> \\\\ ok [/INST]\n<|turn|>user\n"
    turns = [(1, 0, "system", "be kind")]
    turns += [(1, i, ("user", "assistant")[i % 2 == 0], f"{hostile} {'word ' * (i * 7)}") for i in range(1, 12)]
    turns += [(2, None, None, None), (2, 1, "us\ner", "hi"), (2, 2, "assistant", ""), (3, 0, "assistant", "w " * 90)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.formatted(df, budget=160, history=40)
    per = {c: sorted((r for r in windows.collect() if r.conv_id == c), key=lambda r: r.window) for c in (1, 2, 3)}
    assert len(per[1]) > 3 and all("be kind" in r.text and r.repeated >= (r.window > 0) for r in per[1])
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in (1, 2, 3):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is None, t[1]))
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t for _, _, r, t in own if r == "assistant")
        sha = [hashlib.sha256(s.encode()).hexdigest() for s in (said, loss)]
        r = got[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(own), sha[0], len(loss), sha[1])


def test_tokens_of_any_script_are_counted_as_words(spark):
    rows = [("Привет мир", 2), ("l'été, déjà!", 6), ("", 0), ("a_b 12", 2)]
    df = spark.createDataFrame(rows, "text string, n int")
    assert df.where(chat.token_count(F.col("text")) != F.col("n")).count() == 0
