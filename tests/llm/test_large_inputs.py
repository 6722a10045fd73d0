"""Jobs move and compare only what they have to."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tripflow import scratch
from tripflow.llm import byte_bpe, components, repeated_text, shingle_join


def test_anchors_are_spread_over_all_hashes():
    text = np.random.default_rng(1).integers(97, 123, 100_000, np.uint8).tobytes()
    hashes = np.concatenate([run[0] for run in repeated_text.anchor_runs(text)])
    eighths = np.bincount((hashes >> np.uint64(61)).astype(int), minlength=8) / len(hashes)
    assert eighths.min() > 0.09 and eighths.max() < 0.16


def test_documents_without_copies_are_not_moved(spark):
    # Made-up texts; the last five rows are a copy, a repeated row, two texts with one id, and no id.
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(204)]
    rows = [(i, texts[i]) for i in range(200)]
    rows += [(900, texts[7]), (8, texts[8]), (901, texts[201]), (901, texts[202]), (None, texts[203])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 203 and set(kept) == set(rows) - {(900, texts[7])}
    alone = [r[0] for r in kept if r[0] is not None and r[0] < 200 and r[0] != 8]
    assert alone == [i for i in range(200) if i != 8]


def test_ascii_texts_have_the_same_pre_tokens():
    signs = [chr(i) for i in range(128)]
    for text in (f"it{a}{b}s {a}" for a in signs for b in signs):
        assert byte_bpe.pre_tokens(text) == byte_bpe.PRE_TOKEN.findall(text)


def test_changed_copies_of_one_text_meet_few_others(spark):
    # Made-up copies of one text, each with three words changed; the last one is a changed copy of the first.
    draw, words = random.Random(1), [f"w{i}" for i in range(150)]
    copies = [list(words) for _ in range(300)]
    for i, copy in enumerate(copies):
        for place in draw.sample(range(150), 3):
            copy[place] = f"c{i}"
    copies.append([*copies[0][:75], "new", *copies[0][76:]])
    leading, rows = shingle_join.shingles(" ".join(words)).view(np.int64), []
    for i, copy in enumerate(copies):
        own = shingle_join.shingles(" ".join(copy)).view(np.int64)
        more, less = np.setdiff1d(own, leading), np.setdiff1d(leading, own)
        linked = 190 * (len(more) + len(less)) <= 10 * (len(own) + len(leading))
        rows.append((i, -1, len(own), len(leading), more.tolist(), less.tolist(), bool(linked)))
    led = spark.createDataFrame(
        rows, "id long, leader long, n int, leading_n int, more array<long>, less array<long>, linked boolean"
    )
    pairs = {tuple(r) for r in shingle_join.likely_pairs(led, spark.createDataFrame([], "node long, root long"), 90).collect()}
    assert (0, 300) in pairs and len(pairs) < len(rows)


def test_an_encoder_forgets_pieces_that_never_come_again():
    encoder = byte_bpe.Encoder(byte_bpe.default_ranks())
    # Made-up numbers, of which no two are equal.
    numbers = range(10**6, 10**6 + 330_000)
    texts = [" ".join(map(str, numbers[i : i + 1000])) for i in range(0, len(numbers), 1000)]
    assert len(list(encoder.encode_all(texts))) == len(texts)
    assert len(encoder.known) < 300_000


def test_finished_steps_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffle_files()
    links = spark.range(50).selectExpr("id AS a", "id + 1 AS b").repartition(3)
    roots = components.connected_components(links)
    until = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert {tuple(r) for r in roots.collect()} == {(i, 0) for i in range(51)}


def test_a_passing_table_goes_with_its_block(spark):
    rows = spark.range(20).selectExpr("id % 3 AS a", "id AS b").repartition(4, "a")
    with pytest.raises(KeyError), scratch.passing_table(rows) as table:
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        assert sorted(table.collect()) == sorted(rows.collect())
        raise KeyError
    assert os.path.isdir(os.path.dirname(folder)) and not os.path.exists(folder)


def test_decoding_many_rows_at_once():
    tokens = byte_bpe.token_array(byte_bpe.default_ranks())
    texts = [f"{i} größer" for i in range(600)] + [""]
    ids = [np.frombuffer(i, "<u4").tolist() for i in byte_bpe.encoder(byte_bpe.default_ranks()).encode_all(texts)]
    rows = pa.array([[1, 2], *ids, None], pa.list_(pa.int32())).slice(1)
    assert byte_bpe.decoded(rows, tokens).to_pylist() == [*(t.encode() for t in texts), b""]
    with pytest.raises(ValueError, match="no token"):
        byte_bpe.decoded(pa.array([[50_256]], pa.list_(pa.int32())), pa.concat_arrays([tokens, pa.nulls(1, pa.binary())]))
