"""Operators that compare rows with each other, against brute force. All rows are made up."""

import datetime as dt

import numpy as np

from logis.llm import graph, near_texts, near_vectors, page_text, revisits


def brute_components(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            if (low[a], low[b]) != (least, least):
                low[a] = low[b] = least
                changed = True
    return low


def test_components_of_random_links(spark):
    draw = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in draw.integers(0, 60, (45, 2))] + [(100, 100 + k) for k in range(1, 40)] + [(200 + k, 201 + k) for k in range(12)]
    got = {r.id: r.component for r in graph.components(spark.createDataFrame([*links, (None, 1)], "a bigint, b bigint")).collect()}
    want = brute_components({x for link in links for x in link}, links)
    assert got == {i: c for i, c in want.items() if any(i in link and link[0] != link[1] for link in links)}


def test_near_texts_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = []
    for group in range(12):
        base = [f"w{n}" for n in draw.integers(0, 5000, 60)]
        for _ in range(int(draw.integers(1, 9))):
            copy = list(base)
            for at in draw.integers(0, 60, int(draw.integers(0, 7))):
                copy[at] = f"v{draw.integers(0, 5000)}"
            rows.append((len(rows), " ".join(copy), "x"))
    rows += [(500, None, "x"), (501, "", "x"), (502, "Solo", "x"), (503, "solo", "x"), (504, "  ", "x"), (None, "lost id", "x")]
    got = near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, component string"), width=2).collect()
    assert len(got) == len(rows)
    sets = {i: set(zip(w, w[1:])) or set(w) for i, t, _ in rows if i is not None for w in [(t or "").lower().split()]}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), c) for i, c in brute_components(sets, links).items()
    }


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    base = draw.normal(size=(60, 16))
    vectors = [base[i % 60] + draw.normal(size=16) * 0.12 for i in range(300)]
    rows = [(i, v.tolist(), i % 60 % 3) for i, v in enumerate(vectors)] + [(300, vectors[0].tolist(), 0), (301, vectors[0].tolist(), 0)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, vectors[1].tolist(), None), (404, [None] * 16, 1), (405, [1.0, 2.0], 1)]
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int"), recall=0.9999).collect()}
    assert len(got) == len(rows) + len(odd)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    n = {i: 0 for i in unit}
    for a, b in links:
        n[a] += 1
        n[b] += 1
    assert {i: (got[i].n_links, got[i].component_id) for i in unit} == {i: (n[i], c) for i, c in brute_components(unit, links).items()}
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, *_ in odd)


def pairs_at(cosine, n, length, draw):
    one, other = draw.normal(size=(2, n, length))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return one, cosine * one + (1 - cosine**2) ** 0.5 * other


def test_near_vectors_at_the_threshold_are_found_among_many_short_ones(spark):
    one, other = pairs_at(0.9301, 10_000, 16, np.random.default_rng(8))
    rows = [(2 * i + k, v.tolist(), 0) for i, pair in enumerate(zip(one, other)) for k, v in enumerate(pair)]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    component = {r.vec_id: r.component_id for r in found.collect()}
    assert sum(component[2 * i] == component[2 * i + 1] for i in range(10_000)) > 9_920


def test_recall_holds_for_large_labels():
    for length, width in ((16, 15), (64, 20)):
        one, other = pairs_at(0.93, 4000, length, np.random.default_rng(9))
        # Learned from other vectors than those compared.
        codes = near_vectors.learn_codes(pairs_at(0.93, 4000, length, np.random.default_rng(10))[0], [0, width], 0.93, 0.995)
        keys = [codes.keys(v, width) for v in (one, other)]
        assert (keys[0] == keys[1]).any(axis=1).mean() > 0.99
        apart = np.bitwise_count(keys[0] ^ keys[1]).sum(axis=1)
        assert (apart <= codes.distance[width]).mean() > 0.998


def test_large_label_with_many_links_against_brute_force(spark):
    """Groups of a few to hundreds of vectors around common centres, close to the threshold."""
    draw = np.random.default_rng(11)
    sizes = [1] * 3000 + [2, 3, 5, 8] * 250 + [60] * 10 + [700]
    centres = np.repeat(draw.normal(size=(len(sizes), 32)), sizes, axis=0)
    vectors = centres + draw.normal(size=centres.shape) * 0.22
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int"))
    n_links = dict(found.select("vec_id", "n_links").collect())
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    got = np.array([n_links[i] for i in range(len(vectors))])
    assert true.sum() > 100_000 and (got <= true).all()
    assert got.sum() > 0.99 * true.sum()


PAGE = """<html><head><title>T</title></head><body><nav>Menu</nav><div class="cookie-notice">We use cookies on this page.</div>
<div class="post-{n}"><h1>Tom &amp; Jo {n}</h1><p>First   part<br>of it, with <a href="x">a link</a>.<p>Second part &lt;{n}&gt;.<div class="ad">Buy!</div></div>
<div class="comments"><p>Nice article, I liked it very much, thanks for writing it all down.</p></div><footer>Foot</footer>
<script>var x = "<p>no</p>";</script></body></html>"""


def test_page_texts(spark):
    rows = [(n, "http://a.example/x", PAGE.replace("{n}", str(n)), "x") for n in range(4)]
    rows += [(10, None, "<p>alone</p>", "x"), (11, "http://a.example/y", None, "x"), (12, "bad", "", "x"), (13, "http://a.example/z", "<nav>only</nav>", "x")]
    got = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string, path string")).collect()}
    for n in range(4):
        assert got[n] == f"Tom & Jo {n}\nFirst part of it, with a link.\nSecond part <{n}>."
    assert (got[10], got[11], got[12], got[13]) == ("alone", "", "", "")


def test_page_text_spread_over_several_containers(spark):
    part = "A sentence of the made-up article that is long enough to count. "
    bodies = [
        f'<section class="intro"><p>{part * 2}</p></section><section class="details"><p>{part * 5}</p></section>',
        f'<h1>Heading</h1><div class="entry"><p>{part * 9}</p></div>',
        f"<p>{part}</p><ul><li>{part * 4}</li></ul><p>{part}</p>",
    ]
    rows = [(i, f"http://{i}.example/x", f'<body><nav>Menu</nav><div class="story">{body}</div><div>Short line</div></body>') for i, body in enumerate(bodies)]
    got = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    line = lambda n: (part * n).strip()
    assert got == {0: f"{line(2)}\n{line(5)}", 1: f"Heading\n{line(9)}", 2: f"{line(1)}\n{line(4)}\n{line(1)}"}


def test_pages_of_a_host_with_two_layouts(spark):
    part = "A sentence of the made-up article that is long enough to count. "
    usual = f'<body><div class="content"><p>{part * 5}</p></div></body>'
    other = f'<body><div class="content"><p>Short intro.</p></div><div class="story"><p>{part * 9}</p></div></body>'
    menu = f'<body><article><p>{part}</p><div class="menu"><p>Soup of the day</p></div></article><div class="menu">Home</div></body>'
    rows = [(i, "http://a.example/x", usual) for i in range(9)] + [(9, "http://a.example/y", other), (10, "http://b.example/z", menu)]
    got = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[0] == (part * 5).strip() and (part * 9).strip() in got[9]
    assert got[10] == f"{part.strip()}\nSoup of the day"


def test_revisits(spark):
    at = lambda hour: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
    record = lambda i, kind, url, hour, tag, extra=None: (i, kind, url, None if hour is None else at(hour), 200 if kind == "response" else 304, {"ETag": tag, **(extra or {})}, None)
    rows = [
        record(1, "response", "http://www.a.example/p/?b=2&a=1", 0, "v1", {"Content-Type": "text/html", "Expires": "old"}),
        record(2, "response", "http://a.example/p?a=1&b=2", 50, "v2"),
        record(3, "revisit", "https://a.example/p?a=1&b=2&utm_source=m#top", 49, 'W/v1', {"Expires": "new", "Content-Type": "none"}),
        record(4, "revisit", "http://a.example/p?a=1&b=2", 60, "v1"),
        record(5, "revisit", "http://a.example/p?a=1&b=2", 0, "v1"),
        record(6, "revisit", None, 5, "v1"),
        record(7, "revisit", "http://a.example/p?a=1&b=2", None, "v1"),
    ]
    schema = "record_id bigint, warc_type string, target_uri string, warc_date timestamp, status int, headers map<string,string>, payload_digest string"
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r.response_id, r.outcome) for i, r in got.items()} == {
        3: (1, "restored"), 4: (None, "changed"), 5: (None, "no earlier response"), 6: (None, "no earlier response"), 7: (None, "no earlier response"),
    }
    assert got[3].merged_headers == {"etag": "W/v1", "content-type": "text/html", "expires": "new"}


def test_a_large_group_of_half_similar_copies_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    base = [f"word{i}" for i in range(120)]
    texts = []
    for i in range(400):
        changed = draw.random(120) < draw.choice([0.01, 0.04, 0.08])
        texts.append(" ".join(f"new{i}x{k}" if c else w for k, (w, c) in enumerate(zip(base, changed))))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    component = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if 100 * len(x & sets[j]) >= 80 * len(x | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = near_texts.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2).collect()
    assert len(set(component)) > 10
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(component))


def test_common_elements_of_sets_are_counted_beyond_one_chunk():
    draw = np.random.default_rng(6)
    sets = [np.unique(draw.integers(0, 20_000, n).astype(np.uint64)) for n in (9000, 0, 5000, 1, 12_000)]
    expected = [[len(np.intersect1d(x, y)) for y in sets[2:]] for x in sets[:2]]
    assert near_texts.shared_counts(sets[:2], sets[2:]).tolist() == expected
