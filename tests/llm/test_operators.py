"""Operators against brute-force versions over made-up texts, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tripflow.llm import (
    byte_bpe, line_rules, personal_data, repeated_text, secrets, shingle_join, source_mix,
    token_counts, top_k, toxicity,
)
from tripflow.llm.personal_patterns import base_spans
from tripflow.llm.prefilter import recurring_keys

SCHEMA = "doc_id long, text string, source string, spans string"
DICE = random.Random(5)
WORDS = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(60)]


def prose(n: int) -> str:
    return " ".join(DICE.choices(WORDS, k=n))


def edited(text: str, at: int) -> str:
    words = text.split()
    words[at % len(words)] = "changed"
    return " ".join(words)


BASE = prose(90)
PASSAGE = prose(40)
# Made-up rows: copies, near copies, a shared passage, nulls, a repeated row, a clashing column.
ROWS = [
    (1, BASE, "a", "x"), (2, BASE, "a", "x"), (3, edited(BASE, 5), "b", None),
    (4, edited(edited(BASE, 50), 80), None, "x"), (5, f"{prose(30)} {PASSAGE} {prose(9)}", "a", "x"),
    (6, f"{PASSAGE} {prose(30)} {PASSAGE}", "b", "x"), (7, None, "c", "x"), (8, "", None, "x"),
    (9, "one two", "c", "x"), (10, "One  TWO", "c", "x"), (11, "z" * 3000, "a", "x"), (12, prose(800), "a", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def test_similar_sets_match_all_pairs(docs, none):
    sets = {r[0]: shingle_set(r[1]) for r in ROWS}
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_sets(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert shingle_join.similar_sets(none).count() == 0


def test_similar_sets_with_null_and_repeated_keys(spark):
    # The text without a key links two others; key 5 has two texts, and each has a copy of its own.
    words = [f"n{i}" for i in range(90)]
    middle, other, third = " ".join(words), " ".join(words[::-1]), " ".join(words[::2] + words[1::2])
    rows = [
        (1, edited(middle, 20)), (None, middle), (2, edited(middle, 60)),
        (5, other), (5, third), (6, edited(other, 40)), (7, edited(third, 40)),
    ]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["doc_id"], r["component_id"]) for r in shingle_join.similar_sets(texts).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 1), (None, 1), (2, 1), (5, 5), (5, 5), (6, 5), (7, 5)], key=str
    )


def test_sets_that_share_few_blocks_are_left_out(spark):
    # Sets 1 and 2 are alike. Set 3 shares one block with them, where two are needed, and set 4 has
    # two blocks, of which one is only its own.
    blocks = {1: [10, 11, 12], 2: [10, 11, 13], 3: [11, 14], 4: [15, 12]}
    rows = [(block, i, 2) for i, own in blocks.items() for block in own]
    members = spark.createDataFrame(rows, "block long, id long, least int")
    kept = {(r["id"], r["block"]) for r in shingle_join.in_company(members).collect()}
    assert kept == {(1, 10), (1, 11), (1, 12), (2, 10), (2, 11)}


@pytest.mark.parametrize("percent", [70, 80, 90])
def test_alike_sets_share_as_many_blocks_as_promised(percent):
    numbers = np.random.default_rng(3)
    for n in [1, 5, 9, 12, 40, 46, 130, 400, 441, 3000]:
        for _ in range(20):
            one = np.unique(numbers.integers(0, 2**64, n, np.uint64))
            changed = (100 - percent) * n // (100 + percent)
            new = numbers.integers(0, 2**64, changed, np.uint64)
            for other in (np.unique(np.append(one[changed:], new)), one[(100 - percent) * n // 100 :]):
                (a, least_a), (b, least_b) = (shingle_join.block_keys(s, percent) for s in (one, other))
                assert len(np.intersect1d(a, b)) >= max(least_a, least_b) >= 1


def test_recurring_keys_match_a_count(spark):
    keys = [[DICE.randrange(300) * 2**55 for _ in range(DICE.randrange(9))] for _ in range(60)] + [[2**64 - 2**20] * 3, []]
    rows = spark.createDataFrame([(",".join(map(str, k)),) for k in keys], "listed string").repartition(5)
    found = recurring_keys(
        rows, lambda lists: [np.array([int(k) for k in v.as_py().split(",") if k], np.uint64) for v in lists]
    )
    flat = [k for own in keys for k in own]
    assert sorted(r["key"] % 2**64 for r in found.collect()) == sorted(k for k in set(flat) if flat.count(k) > 1)


def test_repeats_match_a_set_of_all_strings(docs, none):
    seen, want = set(), {}
    for key, text, *_ in ROWS:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        want[key] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    found = repeated_text.remove_repeats(docs).select("doc_id", "repeats.*").collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == want
    assert repeated_text.remove_repeats(none).count() == 0


def test_secrets_match_plain_patterns():
    # Made-up credentials; none works anywhere.
    body = "aB3" * 10
    texts = [
        'PassWord = "abcdefgh1234" token:short token: abcdefghijkl=', "AKIA" + "B" * 14 + " AKIAAKIA1",
        "é 0123456789abcdef0 deadbeef", f"ghp_{body}{secrets.checksum(body)} ghp_{body}000000", "", "a" * 5000,
    ]
    for text in texts:
        want = [("assign", *m.span()) for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 12]
        want += [("access", *m.span()) for m in secrets.ACCESS.finditer(text) if len(m[0]) >= 18]
        want += [("hex", *m.span()) for m in secrets.HEX.finditer(text) if len(m[0]) >= 16]
        found = secrets.scan(text)
        assert sorted(s for s in found if s[0] in secrets.BASE_KINDS) == sorted(want)
    assert [s[0] for s in secrets.scan(texts[3])] == ["checksummed"]
    assert secrets.scan(None) == []


def test_secrets_are_redacted(spark):
    rows = spark.createDataFrame([("x token=abcdefghijkl0123456789abcdef y",), (None,)], "text string")
    found = secrets.find_secrets(rows).select(secrets.redacted(F.col("text"), F.col("secrets")))
    assert {r[0] for r in found.collect()} == {"x [secret] y", None}


def test_personal_data(spark, none):
    # Made-up contact data.
    text = "Mail a.b+c@mail.example.com, 10.0.0.255 or 10.0.0.256; card 4539 1488 0343 6467; +1 (269) 555-3296."
    kinds = [(k, text[a:b]) for k, a, b in base_spans(text)]
    assert kinds == [
        ("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"),
        ("phone", "+1 (269) 555-3296"),
    ]
    docs = spark.createDataFrame([(1, text), (2, None), (3, "9" * 100_000)], "doc_id long, text string")
    field = personal_data.ShapeField.train(*personal_data.labelled_runs(docs))
    found = {r["doc_id"]: r["personal"] for r in personal_data.find_personal_data(docs, field).collect()}
    assert {tuple(s) for s in found[1]} >= set(base_spans(text)) and found[2] == [] and found[3] == []
    untrained = personal_data.ShapeField.train(*personal_data.labelled_runs(none))
    assert personal_data.find_personal_data(none, untrained).count() == 0


def test_added_personal_data_keeps_apart_from_the_patterns():
    # Made-up numbers: a card, one written with dots, and one with a wrong check digit.
    text = "Cards 4539 1488 0343 6467, 4539.1488.0343.6467, 4539148803436468."

    class AllCards:
        def decode(self, runs):
            return [[personal_data.LABELS.index("B-card")] * len(run) for run in runs]

    found = personal_data.find_spans([text], AllCards())[0]
    assert [s for s in found if s[0] == "card"] == base_spans(text)
    assert [(k, text[a:b]) for k, a, b in found if k != "card"] == [("likely_card", "4539.1488.0343.6467")]


def test_mix_reaches_targets(docs, none):
    mixed = source_mix.mix_sources(docs, F.regexp_count("text", F.lit(r"\S+")), ["doc_id"])
    rows = mixed.collect()
    assert len(rows) == len(ROWS)
    by_source: dict = {}
    for r in rows:
        assert 0 <= r["mix"]["taken"] <= 2 * r["mix"]["size"]
        by_source.setdefault(r["source"], []).append(r["mix"])
    total = sum(m["size"] for r in by_source.values() for m in r)
    for part in by_source.values():
        assert abs(sum(m["taken"] for m in part) - part[0]["target"]) <= 1
        assert part[0]["target"] <= 2 * part[0]["source_size"] + 1e-6
    assert math.isclose(sum(p[0]["target"] for p in by_source.values()), 1.5 * total)
    assert source_mix.mix_sources(none, F.lit(1), ["doc_id"]).count() == 0


def test_top_k_matches_all_products(spark):
    table = np.random.default_rng(1).integers(-5, 5, (120, 6)) / 8
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(500, None), (501, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_k.top_k(vectors, F.col("vec_id") % 40 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(table * 1024).astype(int)
    want = []
    for q in (0, 40, 80):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(120) if i != q)[:10]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == want


def test_line_rules(spark, docs):
    # Text 6 says one passage twice, which is most of it.
    loop = " ".join(f"r{i}" for i in range(10))
    rows = [(1, f"{loop} {loop} x"), (2, f"{BASE}\nAll rights reserved.\n{BASE}"), (3, None), (4, "# a | b\n" * 30)]
    got = {r["doc_id"]: r["quality"] for r in line_rules.measure_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["n_repeat_words"] == 20 and got[1]["base_failed"]
    assert got[2]["n_dup_lines"] == 1 and "reserved" not in got[2]["cleaned"]
    assert (got[3]["n_words"], got[3]["kept"]) == (0, False)
    assert got[4]["n_symbols"] == 60 and not got[4]["kept"]
    assert {r["doc_id"] for r in line_rules.measure_lines(docs).filter("quality.kept").collect()} == {1, 2, 3, 4, 5, 12}


def test_a_long_line_may_mention_boilerplate(spark):
    page = " ".join(f"p{i}" for i in range(400))
    rows = [(1, f"First click here, {page}"), (2, f"{page}\nClick here to read more\nSee our privacy policy.")]
    found = line_rules.measure_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r["doc_id"]: r["quality"] for r in found}
    assert got[1]["kept"] and got[1]["cleaned"] == rows[0][1]
    assert got[2]["kept"] and got[2]["cleaned"] == page


def test_token_counts_match_a_plain_search():
    scores = {"▁ab": -1.0, "▁": -2.0, "a": -2.5, "b": -2.5, "abc": -3.0, "c": -1.5, "bc": -2.0}
    trie = token_counts.PieceTrie(scores)

    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        size = len(text[-1].encode())
        rest = best(text[:-1])
        options = [(rest[0] + size * trie.unknown, rest[1] - size)]
        for i in range(len(text)):
            if text[i:] in scores:
                rest = best(text[:i])
                options.append((rest[0] + scores[text[i:]], rest[1] - 1))
        return max(options)

    for word in ("abc", "abcabc", "cab", "aéb", "ab", "bbb"):
        assert trie.count(word) == -best("▁" + word)[1]


def test_toxicity_on_held_out_texts():
    # Made-up slurs mark the toxic texts.
    slurs = ["blarghead", "snotwit", "grumblefool"]
    rows = []
    for i in range(900):
        words = prose(40).split() + [f"n{DICE.randrange(10**6)}"]
        if i % 3 == 0:
            words[DICE.randrange(30)] = DICE.choice(slurs)
        rows.append((" ".join(words), int(i % 3 == 0)))
    DICE.shuffle(rows)
    model = toxicity.fit(rows[:600])
    right = sum((model.score(t) >= 0.3) == bool(y) for t, y in rows[600:])
    assert right >= 285
    assert 0 <= model.score(None) < 0.3
    assert 0 <= toxicity.fit([]).score("any text") < 0.3


def test_toxic_words_of_a_small_language_are_learned():
    # Made-up slurs: those of the small language are in 3 % of the toxic texts each. One ordinary
    # text that was labelled toxic has many copies.
    dice = random.Random(8)
    common, rare = ["blarghead", "snotwit"], ["zufflonk", "krimpadoo", "vostrigan"]
    plain = ["".join(dice.choices("abcdefgh", k=6)) for _ in range(60)]
    copied = ["".join(dice.choices("mnopqrst", k=8)) for _ in range(40)]
    rows = [(" ".join(copied), 1)] * 40
    for i in range(3000):
        words = dice.choices(plain, k=30)
        if i % 3 == 0:
            words[dice.randrange(30)] = dice.choice(rare if i % 11 == 0 else common)
        rows.append((" ".join(words), int(i % 3 == 0)))
    dice.shuffle(rows)
    model = toxicity.fit(rows)
    assert all(model.score(f"{plain[0]} {w} {plain[1]}") >= 0.3 for w in common + rare)
    assert model.score(f"{plain[0]} {copied[7]} {plain[1]}") < 0.3


def test_toxic_words_late_in_a_run_of_letters_count():
    # Made-up slurs; the last text has no spaces.
    dice = random.Random(9)
    plain = ["".join(dice.choices("abcdefgh", k=6)) for _ in range(60)]
    rows = [(" ".join(dice.choices(plain, k=30) + ["blarghead"] * (i % 3 == 0) + [plain[i % 60]]), int(i % 3 == 0))
            for i in range(900)]
    dice.shuffle(rows)
    model = toxicity.fit(rows)
    run = "".join(plain[:30])
    assert model.score(run) < 0.3
    assert all(model.score(run[:at] + "blarghead" + run[at:]) >= 0.3 for at in (10, 35, 57, 100, 180))
    assert [len(w) for w in toxicity.words_of("x" * 40 + " " + "y" * 41)] == [40, 40, 21]


def test_byte_bpe_round_trip(docs):
    with open(byte_bpe.default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding(
        "plain", pat_str=byte_bpe.PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    coded = byte_bpe.token_offsets(byte_bpe.decode_ids(byte_bpe.encode_text(docs))).collect()
    for row in coded:
        text = row["text"] or ""
        assert row["ids"] == plain.encode_ordinary(text)
        assert hashlib.sha256(row["decoded"]).digest() == hashlib.sha256(text.encode()).digest()
        assert len(row["offsets"]) == len(row["ids"]) and all(a < b for a, b in row["offsets"])


def test_pipeline_on_odd_rows(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    result = pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert result.count() > 0 and result.filter("ids IS NULL").count() == 0


def test_ip_parts_with_thousands_of_zeros():
    # Made-up addresses; Python refuses to read a number of so many digits.
    zeros = "0" * 5000
    text = f"{zeros}1.2.3.{zeros} and 1.2.3.{zeros}256"
    assert base_spans(text) == [("ip", 0, 10006)]


def test_of_repeated_ids_the_least_vector_asks(spark):
    rows = [(0, [2.0, 0.0]), (0, [1.0, 5.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])]
    for order in (rows, rows[::-1]):
        vectors = spark.createDataFrame(order, "vec_id long, embedding array<float>").repartition(3)
        got = top_k.top_k(vectors, F.col("vec_id") == 0, k=1, scale=1).collect()
        assert [tuple(r) for r in got] == [(0, 1, 2, 5)]
    assert top_k.top_k(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_samples_take_whole_texts_by_label(spark):
    """Repeated and null keys, both labels for one key, labels without a text, and long texts."""
    docs = spark.createDataFrame(
        [(i, f"text {i} " + "long " * (9000 if i == 3 else 1)) for i in range(40)]
        + [(5, "another text 5"), (None, "no key"), (41, None)], "doc_id long, text string",
    )
    labels = spark.createDataFrame(
        [(i, i % 2) for i in range(60)] + [(4, 1), (None, 1), (41, 1)], "doc_id long, toxic int"
    )
    taken = toxicity.labelled_sample(docs, labels, "toxic")
    expected = {i: int(i % 2 or i == 4) for i in range(40)}
    assert {int(re.search("[0-9]+", t)[0]): y for t, y in taken} == expected and len(taken) == 40
    assert max(len(t) for t, _ in taken) > 40_000 and ("another text 5", 1) in taken
    few = toxicity.labelled_sample(docs, labels, "toxic", rows=6)
    assert len(few) <= 12 and set(few) <= set(taken)
    assert toxicity.labelled_sample(docs.limit(0), labels, "toxic") == []
