import random
import re
from collections import Counter

from logis.llm.spelling import spelling_variants

RUN = re.compile("[a-zÀ-ÿ]+")


def edits(word, letters):
    """Every other word that one edit of `word` gives."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters} | {a + c + b[1:] for a, b in cut if b for c in letters}
    return made - {word}


def by_hand(texts, min_length=7, min_count=2, ratio=10):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    counts = Counter(w for t in texts for w in RUN.findall(lower(t)) if len(w) >= min_length)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    letters, rows, forms = {c for w in counts for c in w}, {}, {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = len(near)
    def root(word):
        while forms[word]:
            word = forms[word]
        return word
    return {(w, counts[w], rows[w], forms[w], counts.get(forms[w]), root(w)) for w in counts}


def compare(spark, texts, **how):
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    rows = [tuple(r) for r in spelling_variants(table, **how).select("word", "n", "n_near", "form", "form_n", "root").collect()]
    assert len(rows) == len(set(rows))
    expected = by_hand(texts, **how)
    assert set(rows) == expected
    return expected


def test_variants_equal_those_of_trying_every_edit(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(60):
        words = []
        for _ in range(80):
            word = "".join(draw.choice("abé") for _ in range(draw.choice([3, 4, 4, 5])))
            words += [word] * draw.choice([1, 1, 2, 30])
        texts.append(draw.choice([" ", "-", "9"]).join(words))
    expected = compare(spark, texts, min_length=3, ratio=2)
    assert any(r[3] and r[5] != r[3] for r in expected)  # some forms have a form themselves


def test_repeated_letters_count_a_neighbour_once(spark):
    compare(spark, ["aaaaaaa aaaaaaaa " * 3 + "aaaaaaaaa aaabaaa " * 40])


def test_odd_texts(spark):
    long = "wonder" * 40
    compare(spark, [None, "", "short", "Straße", f"{long}s {long} " * 2 + f"{long[:100]}x{long[101:]} " * 30, "ÉTRANGER ÉTRANGER étranger étranger", "×÷" * 4 + " " + "×÷" * 4])
    compare(spark, [])
    compare(spark, [None])
