"""Operators on pages and vectors: small made-up tables against brute force."""

import random

import numpy as np

from starloom.llm import page_text, urls, vectors

RULES = [urls.Rule("block", "net", "/"), urls.Rule("allow", "a.net", "/en/")]


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], "page_id long, url string, html string, host string")


def test_longest_rule_wins_and_hosts_are_cut_exactly(spark):
    seen = ["http://A.NET/en/1?x", "https://b.a.net/de#y", "xa.net/en/", None, "", "x://other.org?q=://z.net/", "http://net"]
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages(spark, [(u, None) for u in seen]), RULES).collect()}
    assert got == {
        0: ("a.net", "/en/1", "a.net/en/", "allow"), 1: ("b.a.net", "/de", "net/", "block"), 2: ("", "", None, "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("other.org", "", None, "allow"), 6: ("net", "", None, "allow"),
    }


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    link = lambda host: f'<a class=x href="https://{host}/p">x</a>'
    rows = [("http://bad.net/1", link("bad2.net")), ("http://bad2.net/1", ""), ("http://farm.org/1", link("bad.net") + link("bad2.net")), ("http://good.org/1", link("a.net")), ("http://a.net/en/1", link("good.org"))]
    got = {r.host: r.verdict for r in urls.judge_urls(pages(spark, rows), RULES).collect()}
    assert got == {"bad.net": "block", "bad2.net": "block", "farm.org": "block", "good.org": "allow", "a.net": "allow"}


def test_verdicts_do_not_depend_on_how_many_link_to_a_blocked_host(spark):
    link = '<a href="https://bad{0}.net/p">x</a>'
    for n in (2, 100):
        rows = [(f"http://bad{n}.net/1", "")] + [(f"http://farm{k}.org/1", link.format(n)) for k in range(n)]
        assert {r.verdict for r in urls.judge_urls(pages(spark, rows), RULES).collect()} == {"block"}


def test_host_scores_of_a_random_graph(spark):
    pick = np.random.default_rng(3)
    links = pick.integers(0, 4, (12, 12)) * (pick.random((12, 12)) < 0.3) * (1 - np.eye(12, dtype=int))
    good, bad = pick.random(12), pick.random(12)
    share = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    expected = np.linalg.solve(np.eye(12) - 0.85 * share.T, good), np.linalg.solve(np.eye(12) - 0.85 * share, bad)
    seeds = spark.createDataFrame([(str(i), float(good[i]), float(bad[i])) for i in range(12)], "host string, good double, bad double")
    rows = [(str(i), str(j), int(links[i, j])) for i, j in zip(*np.nonzero(links))]
    got = urls.host_scores(seeds, spark.createDataFrame(rows, "source string, target string, n long"), tolerance=0.05).collect()
    assert len(got) == 12 and all(np.allclose((r.trust, r.distrust), (expected[0][int(r.host)], expected[1][int(r.host)]), atol=0.05) for r in got)


def test_host_scores_of_a_long_chain_and_a_ring_are_converged(spark):
    chain = [(f"h{i}", f"h{i - 1}", 1) for i in range(1, 14)]
    seeds = spark.createDataFrame([("h0", 0.0, 1.0), ("r0", 1.0, 0.0)], "host string, good double, bad double")
    links = spark.createDataFrame([*chain, ("r0", "r1", 2), ("r1", "r0", 1)], "source string, target string, n long")
    got = {r.host: (r.trust, r.distrust) for r in urls.host_scores(seeds, links).collect()}
    ring = 1 / (1 - 0.85**2)
    expected = {f"h{i}": (0, 0.85**i) for i in range(14)} | {"r0": (ring, 0), "r1": (0.85 * ring, 0)}
    assert got.keys() == expected.keys() and all(np.allclose(got[h], expected[h], atol=1e-3) for h in expected)


def test_markup_decides_what_the_article_is():
    html = """<html><head><title>t</title><script>var a = "</p>";</script></head><body><nav><p>menu</nav><div class="ad">buy</div>
    <article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>four<aside>note</aside><section class=comments>reader</section></article><footer>&copy;"""
    assert page_text.page_lines(html) == (["A & B", "one two three", "four"], True)
    assert page_text.page_lines(None) == ([], True) and page_text.page_lines("<nav>only") == ([], True)


def test_shared_lines_are_a_longest_common_subsequence():
    pick = random.Random(1)
    for _ in range(300):
        a, b = ([pick.choice("abcd") for _ in range(pick.randint(0, 9))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        shared = page_text.shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == table[-1, -1] and all(a[k] in rest for k in sorted(shared))


def test_markup_does_not_hide_the_article():
    lines = lambda html: page_text.page_lines(html)[0]
    text = "<p>The text of the page, word by word.</p>"
    own = ["The text of the page, word by word."]
    assert lines(f"<article><svg/><aside/>{text}</article>") == own
    for name in ("has-sidebar", "no-comments", "content-sidebar-wrap", "social page"):
        assert lines(f"<div class='{name}'><article>{text}<div class=share>x</div></article><p>more</div><div class=sidebar>menu</div>") == own
    assert lines(f"<article></article><div>{text}</div>") == own
    assert page_text.page_lines(f"<div>{text}</div><article>Teaser</article>") == ([*own, "Teaser"], False)
    assert lines(f"<article>{text}</article><div class=comments><article>{text * 9}</article></div>") == own
    assert lines(f"<div>{text}</div><div class=comments><article>{text * 9}</article></div>") == own


def test_pages_without_an_article_lose_what_their_neighbour_shares(spark):
    page = lambda text: f"<div>Home</div><p>{text}</p><p>All rights reserved</p>"
    rows = [(f"http://h.org/{i}", page(f"text {i}")) for i in range(9)] + [("http://alone.org/", page("mine")), (None, None)]
    got = {r.page_id: r.text for r in page_text.main_text(pages(spark, rows)).collect()}
    assert got == {i: f"text {i}" for i in range(9)} | {9: "Home\n\nmine\n\nAll rights reserved", 10: ""}


def test_copies_without_an_article_keep_their_text(spark):
    page = lambda *text: "<div>Home</div>" + "".join(f"<p>{t}</p>" for t in text) + "<p>All rights reserved</p>"
    story = [" ".join(f"w{i}x{k}" for i in range(20)) for k in range(12)]
    rows = [(f"http://h.org/b?copy={i}", page(*story)) for i in range(40)]
    rows += [(f"http://h.org/b?near={i}", page(*story[:-1], f"{story[-1]} {i}")) for i in range(20)]
    alone = [(f"http://copies.org/?{i}", page(*story)) for i in range(3)]
    for others in ([("http://h.org/a", page("before"))], [("http://h.org/c", page("after"))]):
        for parts in (1, 8):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got = [r.text for r in page_text.main_text(pages(spark, rows + alone + others)).orderBy("page_id").collect()]
            assert got[:40] == ["\n\n".join(story)] * 40
            assert got[40:60] == ["\n\n".join([*story[:-1], f"{story[-1]} {i}"]) for i in range(20)]
            assert got[60:63] == ["\n\n".join(["Home", *story, "All rights reserved"])] * 3 and got[63] in ("before", "after")


def test_articles_are_compared_and_kept_whole(spark):
    page = lambda *text: "<nav>Home</nav><article>" + "".join(f"<p>{t}</p>" for t in text) + "</article>"
    stories = [[f"story {i} tells much of its own", "Share this page", f"story {i} ends here", "All rights reserved"] for i in range(9)]
    rows = [(f"http://h.org/{i}", page(*story)) for i, story in enumerate(stories)]
    rows += [("http://h.org/0", page(*stories[0])), ("http://h.org/00", ""), ("http://alone.org/", page("mine")), (None, None)]
    expected = [("\n\n".join(story), [1, 3]) for story in [*stories, stories[0]]] + [("", []), ("mine", []), ("", [])]
    for parts in (1, 8):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        assert [(r.text, r.shared) for r in page_text.main_text(pages(spark, rows)).orderBy("page_id").collect()] == expected


def made_vectors(spark, n=700):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(40, 12))
    rows = [(i, (centres[i % 40] * pick.uniform(1, 3) + pick.normal(size=12) * pick.choice([0, 0.1, 0.2])).tolist(), int(pick.integers(0, 2))) for i in range(n)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [float("inf")] * 12, [None] * 12, []]
    rows += [(n + k, v, 0) for k, v in enumerate(odd)] + [(n + 10 + k, rows[0][1], rows[0][2]) for k in range(30)] + [(n + 50, rows[0][1], None), (None, rows[0][1], 0)]
    return rows, spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, id int")


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 64)
    monkeypatch.setattr(vectors, "PIECE_ROWS", 8)
    rows, table = made_vectors(spark)
    good = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    ids, labels = np.array([r[0] for r in good]), np.array([r[2] for r in good])
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(ids), dtype=bool)
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(linked, root, ids.max()).min(axis=1))
    expected = {i: (0, i, True) for i, *_ in rows if i is not None} | {None: (0, None, False)}
    expected |= {i: (n, r, i == r) for i, n, r in zip(ids.tolist(), linked.sum(axis=1).tolist(), root.tolist())}
    got = vectors.near_duplicate_vectors(table).collect()
    assert linked.any() and len(got) == len(rows) and {r.vec_id: tuple(r)[1:] for r in got} == expected


def test_search_equals_brute_force(spark):
    rows, table = made_vectors(spark)
    good = [r for r in rows if r[0] is not None and r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()]
    whole = np.array([np.floor(256 * np.array(r[1] or [0.0] * 12)) for r in good]).astype(int)
    expected = set()
    for (i, *_), v in zip(good, whole):
        if i % 50 == 0:
            best = sorted((-int(s), j) for (j, *_), s in zip(good, whole @ v) if j != i)[:5]
            expected |= {(i, k, j, -s) for k, (s, j) in enumerate(best, 1)}
    for shard_rows in (100, 10_000):
        assert {tuple(r) for r in vectors.top_products(table, table.vec_id % 50 == 0, shard_rows=shard_rows).collect()} == expected


def test_empty_tables_give_empty_results(spark):
    _, table = made_vectors(spark, 40)
    empty = table.where("false")
    assert vectors.near_duplicate_vectors(empty).count() == 0 and vectors.top_products(empty, empty.vec_id % 50 == 0).count() == 0
    none = pages(spark, [("a", "b")]).where("false")
    assert page_text.main_text(none).count() == 0 and urls.judge_urls(none, RULES).count() == 0
