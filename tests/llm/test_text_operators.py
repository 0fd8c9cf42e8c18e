"""Operators on single texts against plain versions, with nulls, empty and repeated rows. All texts are made up."""

import hashlib
import math
import os
import re

import numpy as np
import pytest

import corpus_pipeline
from logis.llm import byte_bpe, mixing, personal_data, queries, recurrent_lm, repetition, toxicity

#: Made-up contact data; card numbers are the usual test numbers.
TEXTS = [
    (1, "Mail a.b@mail.example.com. or x@y@z.example.org, ip 10.0.0.256 and 10.0.0.255", "x"),
    (2, "card 4111 1111 1111 1111 call +1 (555) 010-9999 or +12 34", "x"),
    (3, None, "x"),
    (4, "", None),
    (5, "one", "x"),
    (5, "one", "x"),
    (6, "word " * 3000, "x"),
    (7, "é ü ß 中文 a" + "\t\n x", "x"),
]
SCHEMA = "doc_id bigint, text string, id string"


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(TEXTS, SCHEMA)


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), m.end(), k) for k, p, ok in kinds for m in re.finditer(p, text or "") if ok(m.group())]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_personal_data_equals_plain_search(spark, texts):
    rows = personal_data.personal_data(texts).collect()
    assert len(rows) == len(TEXTS)
    by_id = dict((i, t) for i, t, _ in TEXTS)
    for row in rows:
        assert [(s.start, s.end, s.kind) for s in row.found if s.kind in ("email", "ip", "card", "phone")] == plain_spans(by_id[row.doc_id])
    assert personal_data.personal_data(texts.limit(0)).count() == 0


def test_personal_data_random_mixtures():
    draw = np.random.default_rng(1)
    pieces = ["@", "+1", "1", "23", ".", " ", "-", "(", "a", "b.c", "x@y.z", "10.1.2.3", "4111111111111111", "é"]
    for _ in range(3000):
        text = "".join(draw.choice(pieces, 12))
        assert [s for s in personal_data.find_spans(text) if s[2] in ("email", "ip", "card", "phone")] == plain_spans(text), text


@pytest.mark.parametrize(
    "text,kind,part",
    [
        ("IBAN DE89 3704 0044 0532 0130 00 ok", "iban", "DE89 3704 0044 0532 0130 00"),
        ("account number: 1234 5678 90.", "account", "1234 5678 90"),
        ("see https://joe:pw@host.example/x", "login", "joe:pw"),
        ("at 12 Long Mill Road today", "address", "12 Long Mill Road"),
        ("au 5 rue de Rivoli", "address", "5 rue de Rivoli"),
    ],
)
def test_added_kinds(text, kind, part):
    assert part in [text[a:b] for a, b, k in personal_data.find_spans(text) if k == kind]


def test_redaction_joins_overlaps():
    assert personal_data.redact("to a@b.example now") == "to [EMAIL] now"
    assert personal_data.redact(None) is None and personal_data.redact("") == ""


def test_repetition_equals_plain_windows(spark):
    draw = np.random.default_rng(2)
    rows = [(i, " ".join(draw.choice(list("abcd"), n))) for i, n in enumerate([0, 1, 4, 5, 9, 30, 60, 200, 900])] + [(99, None)]
    got = {r.doc_id: r for r in repetition.repetition_quality(spark.createDataFrame(rows, "doc_id bigint, text string"), min_repeat=6).collect()}
    for i, text in rows:
        words = (text or "").split()
        inside = {k: set() for k in (5, 6)}
        longest = 0
        for n in range(4, len(words)):
            seen = {}
            for at in range(len(words) - n + 1):
                seen.setdefault(tuple(words[at : at + n]), []).append(at)
            twice = [at for places in seen.values() if len(places) > 1 for at in places]
            if not twice:
                break
            longest = n
            if n in inside:
                inside[n] = {at + k for at in twice for k in range(n)}
        assert (got[i].n_words, got[i].n_repeat_words, got[i].n_covered, got[i].longest_repeat) == (len(words), len(inside[5]), len(inside[6]), longest)


def test_toxicity_learns_words_beginnings_and_exceptions(spark):
    rows = [(i, f"some plain talk {i} about weather and trains", 0) for i in range(300)]
    rows += [(1000 + i, f"some talk {i} you are a garbage{'abc'[i % 3]} wretch", 1) for i in range(300)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    seen = spark.createDataFrame([(1, "you wretch"), (2, "you wr3tсh"), (3, "nice weather"), (4, None), (5, "")], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in toxicity.toxicity(seen, lexicon).collect()}
    assert score[1] > 0.5 and score[2] == score[1] and max(score[3], score[4], score[5]) < 0.5
    harmless = toxicity.Lexicon({"trash ": 5.0}, (-1.0, 1.0, 1.0, 1.0))
    assert harmless.score("a trash can") == harmless.score("a can") < harmless.score("a trash heap")
    empty = toxicity.fit_lexicon(spark.createDataFrame([], "doc_id bigint, text string, toxic int"))
    assert empty.score("anything") < 0.5 < empty.score("you stupid idiot")


@pytest.mark.parametrize("toxic", [0, 1, 3, 14])
def test_clean_documents_stay_with_few_or_no_labels(spark, workdir, toxic):
    rows = [(i, f"some plain talk {i} about weather and trains") for i in range(120)] + [(1000 + i, f"talk {i} you wretch") for i in range(14)]
    labels = [(1000 + i, 1) for i in range(toxic)] + [(i, 0) for i in range(100 if toxic else 0)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{workdir}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.without_toxic(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), workdir).collect()}
    assert kept >= set(range(120))
    if toxic == 14:
        assert kept == set(range(120))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_tokens_equal_the_library_and_decode_to_the_text(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    more = spark.createDataFrame([(20, "=" * 20000), (21, "x" * 501 + " it's  we'll\r\n\r\n 12345 <|endoftext|>   \U0001f600"), (22, "aaaaaaa bababab")], "doc_id bigint, text string")
    rows = byte_bpe.decode_texts(byte_bpe.encode_texts(texts.select("doc_id", "text").union(more), ranks), ranks).collect()
    by_id = {i: t for i, t, *_ in [*TEXTS, *map(tuple, more.collect())]}
    assert len(rows) == len(TEXTS) + 3
    for row in rows:
        want = library.encode_ordinary(by_id[row.doc_id] or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == want and row.n_tokens == len(want)
        assert bytes(row.decoded) == (by_id[row.doc_id] or "").encode()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_encoding_and_decoding_run_one_after_the_other(spark, texts, workdir):
    texts.select("doc_id", "text").write.parquet(f"{workdir}/documents.parquet")
    tokens = corpus_pipeline.token_ids(spark, texts, workdir)
    digests = queries.byte_bpe_tokens(spark, workdir)
    for table in (tokens, digests):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall("MapInArrow|ArrowEvalPython", plan)) == 1
    assert sorted((r.doc_id, r.n_bytes) for r in tokens.collect()) == sorted((i, len((t or "").encode())) for i, t, _ in TEXTS)
    assert sorted((r.doc_id, r.decoded_sha256) for r in digests.collect()) == sorted((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in TEXTS)


def test_mixing_meets_its_targets(spark):
    rows = [(i, f"the cat and the dog {i}", "en") for i in range(300)] + [(1000 + i, f"le chat et le chien {i}", "fr") for i in range(100)]
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", "en")], "doc_id bigint, text string, lang string")
    domains = mixing.learn_domains(docs, "text", "lang")
    weighed = mixing.with_posteriors(docs, domains).persist()
    assert all(abs(sum(r.posterior) - 1) < 1e-9 for r in weighed.collect())
    mixed = mixing.with_copies(weighed, mixing.fit_rates(weighed, domains, {"en": 0.5, "fr": 0.5})).collect()
    share = lambda d: sum(r.rate * r.n_tokens * r.posterior[d] for r in mixed) / sum(r.n_tokens for r in mixed)
    assert abs(share(0) - 0.5) < 0.01 and abs(share(1) - 0.5) < 0.01 and min(r.rate for r in mixed) >= 0
    kept = mixing.with_copies(weighed, mixing.fit_rates(weighed, domains, {"en": 0.5, "fr": 0.5}, keep_all=True), keep_all=True)
    assert kept.filter("copies < 1").count() == 0


def test_small_memberships_keep_their_share(spark):
    # One word that is 49 times as frequent in one domain as in the other: a membership of about 2 %.
    slots = [[-9.0] * mixing.SLOTS, [-9.0 - math.log(49)] * mixing.SLOTS]
    domains = mixing.Domains(("much", "little"), tuple(map(tuple, slots)))
    docs = spark.range(20_000).selectExpr("id as doc_id", "'word' as text", "'mine' as posterior")
    found = mixing.with_posteriors(docs, domains).selectExpr("avg(posterior[1])", "min(posterior[0] + posterior[1])", "max(posterior[1])").first()
    assert abs(found[0] - 0.02) < 0.002 and found[1] == 1 and found[2] == 0.05
    assert mixing.with_posteriors(docs.limit(0), domains).count() == 0


def test_language_model_counts_and_held_out_gain(spark):
    draw = np.random.default_rng(5)
    line = lambda k: " ".join(f"{'ab'[k % 2]}{n}" for n in draw.integers(0, 40, 60))
    docs = spark.createDataFrame([(k, line(k)) for k in range(4100)] + [(9000, None), (9001, "never seen")], "doc_id bigint, text string")
    training = docs.filter("doc_id < 4000")
    got = {r.doc_id: r for r in recurrent_lm.score_texts(docs, training).collect()}
    assert len(got) == 4102 and got[0].train_tokens == 4000 * 61 and got[9000].n_tokens == 1 and got[9001].n_known == 1
    held = [got[k] for k in range(4000, 4100)]
    # Two vocabularies that never mix: context is worth almost a factor of two a word.
    assert sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held) > 0.15
    nothing = recurrent_lm.score_texts(docs.limit(2), docs.limit(0)).collect()
    assert [r.score for r in nothing] == [None, None]


def test_language_model_learns_from_every_text(spark):
    # Each text has a word of its own, whose weights move only if the text is trained on.
    texts = spark.createDataFrame([(f"own{k} and some common words",) for k in range(900)], "text string")
    counts = recurrent_lm.collect_counts(recurrent_lm.count_words(texts))
    trained, fresh = recurrent_lm.train_network(texts, counts), recurrent_lm.Network(counts)
    moved = (trained.weights["input"] != fresh.weights["input"]).any(axis=1)
    assert moved[: counts.distinct].all() and counts.distinct == 905


def test_language_model_probabilities_sum_to_one():
    words = np.arange(1, 300, dtype=np.uint64)
    counts = recurrent_lm.Counts(words, np.full(299, 3), np.arange(299), 1000, 400)
    network = recurrent_lm.Network(counts)
    every = np.arange(recurrent_lm.WORDS + 1)
    h = np.tile(np.linspace(-1, 1, recurrent_lm.UNITS, dtype=np.float32), (len(every), 1))
    assert abs(np.exp(network.output(h, every)).sum() - 1) < 1e-4
