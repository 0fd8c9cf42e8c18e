import hashlib
import random
import re

from logis.llm import queries
from logis.llm.contamination import benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, items, window=10):
    """Every window of every item, looked up at every place of every document."""
    held = []
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        held += [(item, tuple(own[i : i + size])) for i in range(len(own) - size + 1) if size]
    rows = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, w in held:
            for i in range(len(own) - len(w) + 1):
                if tuple(own[i : i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found.add(item)
        rows.append((doc, len(own), len(hit), sorted(str(i) for i in found if i is not None)))
    return rows


def compare(spark, docs, items):
    docs_table = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = benchmark_passages(docs_table, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    order = lambda rows: sorted(rows, key=repr)
    assert order((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found) == order(by_hand(docs, items))
    for r in found:
        assert sum(p["end"] - p["start"] for p in r["passages"]) == r["n_hit"]
        assert all(a["end"] < b["start"] for a, b in zip(r["passages"], r["passages"][1:]))


def test_passages_equal_those_found_by_looking_everywhere(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["The", "été", "of", "7", "cat", "and"]) + draw.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(draw.choice([3, 9, 10, 11, 30]))) for i in range(12)]
    docs = []
    for i in range(40):
        parts = [text(draw.randrange(0, 40))]
        for _ in range(draw.randrange(3)):
            own = words(draw.choice(items)[1])
            start = draw.randrange(len(own))
            parts += [" ".join(own[start : start + draw.choice([5, 9, 10, 25])]).upper().replace("É", "é"), text(draw.randrange(5))]
        docs.append((i, " ".join(parts)))
    compare(spark, docs, items)


def test_nine_shared_words_are_no_passage_and_ten_are(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, "x " + " ".join(item.split()[:9]) + " y"), (2, "x " + " ".join(item.split()[1:]) + " y"), (3, item.upper())]
    compare(spark, docs, [(5, item)])


def test_odd_documents_and_items(spark):
    item = "a b c d e f g h i j k"
    docs = [(1, None), (2, ""), (3, "?!"), (4, item), (4, item), (5, (item + " ") * 5000), (6, "only"), (7, "a " * 50)]
    items = [(1, item), (1, item), (2, item), (None, item), (3, None), (4, ""), (5, "Only"), (6, "a " * 12)]
    compare(spark, docs, items)
    compare(spark, docs, [(1, None)])
    compare(spark, [], items)


def test_query_digests(spark, workdir):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, f"So {item}!", 0), (2, None, 0)], "doc_id bigint, text string, items int").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(10, item), (9, item)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, queries.benchmark_contamination(spark, workdir).collect())) == [
        (1, 11, 10, 2, digest("10,9"), True), (2, 0, 0, 0, digest(""), False)
    ]
