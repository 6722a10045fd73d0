"""Manifest, page text and phrases against brute-force versions over made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tripflow.llm import manifest, page_text, phrases, queries

DICE = random.Random(11)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*fields) -> str:
    texts = [None if f is None else str(f) for f in fields]
    return sha(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def climb(nodes: list[tuple[str, list[int]]], proofs: dict[int, str]) -> str:
    """The root over (digest, members), adding each member's sibling digests to its proof."""
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                beside = "".join(n[0] for n in run if n is not node)
                for member in node[1]:
                    proofs[member] += beside
        nodes = [(sha(*[n[0] for n in run]), [m for n in run for m in n[1]]) for run in runs]
    return nodes[0][0]


# Made-up documents: a large source and small ones, nulls, empty texts, line breaks.
DOCS = [
    (i, DICE.choice(["a", "a", "a", "b", "ä", None]), DICE.choice(["en", None]), i * 3 if i % 5 else None,
     DICE.choice([None, "", "one\ntwo", f"text {i}", "é" * i]))
    for i in range(95)
] + [(500, "lone", "en", 1, "by itself")]
DOC_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_every_document_is_proven(spark, tmp_path, monkeypatch, levels):
    # Fewer levels make more blocks, so that proofs are handed down through several of them.
    monkeypatch.setattr(manifest.prove_rows, "__defaults__", ("leaf", "source", "doc_id", levels))
    spark.createDataFrame(DOCS, DOC_SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    proofs, heads = {d[0]: "" for d in DOCS}, []
    sources = sorted({d[1] for d in DOCS}, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {}
    for source in sources:
        members = sorted(d for d in DOCS if d[1] == source)
        subroots[source] = climb([(leaf_of(*d), [d[0]]) for d in members], proofs)
        heads.append((subroots[source], [d[0] for d in members]))
    root = climb(heads, proofs)

    got = {r["doc_id"]: r for r in queries.tamper_proofs(spark, str(tmp_path)).collect()}
    assert len(got) == len(DOCS)
    for d in DOCS:
        row = got[d[0]]
        changed = zlib.crc32(str(d[0]).encode()) % 2 == 0 and "\n" in (d[4] or "")
        assert (row["leaf"], row["subroot"], row["root"]) == (leaf_of(*d), subroots[d[1]], root)
        assert row["proof_sha256"] == sha(proofs[d[0]])
        assert row["verified"] == (not changed) == (row["folded_root"] == root)


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, source string, leaf string, tree string, root int"
    rows = [(1, "a", sha("x"), "t", 1), (1, "a", sha("x"), "t", 1), (1, "a", sha("y"), None, 2), (None, None, sha("z"), "t", 3)]
    def roots(order: list) -> set:
        return {r["root"] for r in manifest.prove_rows(spark.createDataFrame(order, schema)).collect()}
    assert len(roots(rows)) == 1 and roots(rows) == roots(rows[::-1])
    proven = manifest.prove_rows(spark.createDataFrame(rows, schema))
    assert proven.columns == ["doc_id", "source", "leaf", "tree", "subroot", "root", "proof"]
    assert proven.filter(manifest.fold(proven["leaf"], proven["proof"]) == proven["root"]).count() == 4
    assert manifest.prove_rows(spark.createDataFrame([], schema)).count() == 0


LONG = " ".join(["word"] * 30)
# Made-up pages in several layouts, with the text that a reader would call the article.
PAGES = {
    "named parts": (
        f"<html><head><title>x</title><script>if (a<b) '<p>no</p>'</script></head><body><header><a href=/>Site</a></header>"
        f"<nav><a href=/a>A</a></nav><article><h1>Big &amp; bold</h1><p>{LONG}<p>Short.<br>Next&nbsp;line</p>"
        f"<div class='ad'>Buy now {LONG}</div><p>a < b &lt;i&gt;</p></article><aside>{LONG}</aside>"
        f"<section class=comments><article><p>I agree. {LONG}</p></article></section><footer>&copy; {LONG}</footer>",
        f"Big & bold\n{LONG}\nShort. Next line\na < b <i>",
    ),
    "page within a form": (
        f"<body class='has-sidebar'><form id=f><div id='sidebar'><p>{LONG}</p></div><main><h2>Head</h2><p title='a>b'>{LONG}</p>"
        f"<form><label>Name</label><input><button>Send</button></form></main><!-- <p>{LONG}</p> --></form>"
        f"<div role=dialog>We use cookies {LONG}</div></body>",
        f"Head\n{LONG}",
    ),
    "no names": (
        f"<div><a href=/>Home</a> <a href=/b>News</a></div><h1>A title of some words</h1><p>{LONG}</p><p>{LONG}</p>"
        f"<p><a href=/c>More of this kind</a></p>",
        f"A title of some words\n{LONG}\n{LONG}",
    ),
    "null": (None, ""), "empty": ("", ""), "no text": ("<p> &nbsp; </p><script>x", ""),
    "left open": (f"<article><p>{LONG}</p><p class=\"x", LONG),
    "deep": ("<article><p>" + "<div>" * 20000 + "deep" + "<a " * 20000, "deep"),
}


def test_main_text_of_pages(spark):
    rows = [(name, html, "old") for name, (html, _) in PAGES.items()] + [("empty", "", "old")]
    pages = spark.createDataFrame(rows, "name string, html string, text string")
    got = page_text.extract_text(pages)
    assert got.columns == ["name", "html", "text"]
    for row in got.collect():
        assert row["text"] == PAGES[row["name"]][1], row["name"]
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_page_query_counts_characters(spark, tmp_path):
    spark.createDataFrame([(1, "u", "<article><p>é&#128512;</p></article>"), (2, None, None)],
                          "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {tuple(r) for r in queries.page_main_text(spark, str(tmp_path)).collect()}
    assert got == {(1, "u", "é\U0001f600", 2), (2, None, "", 0)}


def slow_phrases(rows: list, least: int, most: int) -> set:
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(run[i : i + size]) for i in range(len(run) - size + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            longer = [f[q] for q in f if len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and f[q] >= least]
            if len(p) < 2 or a < least or any(100 * x >= 50 * a for x in longer):
                continue
            cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-cut[0], -a, " ".join(p).encode(), f[p[: cut[1]]], f[p[cut[1] :]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1):
            out.add((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return out


def test_phrases_match_all_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SAMPLE", 1.0)
    monkeypatch.setattr(phrases, "BUSY", 0.01)
    vocabulary = ["The", "the", "of", "x", "é", "É", "a b", "\U0001f600", "z\x00"]
    rows = [
        (DICE.choice(["en", "en", "fr", None, "und"]),
         "".join(DICE.choice(vocabulary) + DICE.choice([" ", " ", "  ", "\t", ". ", "\n", ",", " of the "]) for _ in range(DICE.randrange(40))))
        for _ in range(150)
    ] + [(None, None), ("en", ""), ("xx", " ,. "), ("en", "same words again " * 40), ("en", "same words again " * 40)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, size int")
    for least, most in ((10, 2000), (3, 7)):
        got = phrases.find_phrases(docs, least_times=least, most=most)
        assert got.columns == ["group", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert {tuple(r) for r in got.collect()} == slow_phrases(rows, least, most)
    assert phrases.find_phrases(docs.limit(0)).count() == 0


def test_runs_end_before_unknown_words(monkeypatch):
    texts, groups = pa.array(["a b c a b c a b", "b c"]), pa.array(["g", "h"])
    rare = phrases.word_keys(pa.array(["c"]))[0]

    def counted(known) -> dict:
        rows = phrases.runs_of(groups, texts, 3, known).to_pylist()
        return {(r["node"], r["last"]): r["times"] for r in rows}

    plain = counted(lambda keys: keys == keys)
    assert plain == {
        ("g a b", "c"): 2, ("g b c", "a"): 2, ("g c a", "b"): 2, ("g a b", None): 1, ("g b", None): 1,
        ("h b c", None): 1, ("h c", None): 1,
    }
    assert counted(lambda keys: keys != rare) == {
        ("g a b", None): 3, ("g b", None): 3, ("g", None): 2, ("h b", None): 1, ("h", None): 1,
    }
    monkeypatch.setattr(phrases, "MOST_KEY", 1)  # numbers are given anew in every step
    assert counted(lambda keys: keys == keys) == plain
