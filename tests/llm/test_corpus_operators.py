"""Corpus operators on small made-up rows, compared with plain Python or read back."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postreel.llm.chat_format import format_conversations, parse
from postreel.llm.decontaminate import find_benchmark_passages
from postreel.llm.near_documents import group_near_copies
from postreel.llm.near_vectors import group_vectors
from postreel.llm.pack_lengths import best_buckets, pack_documents
from postreel.llm.private_terms import find_private_spans, sanitise
from postreel.llm.quality_rules import score_quality
from postreel.llm.repeated_passages import remove_repeated_passages
from postreel.llm.shard_tree import add_shard, even_tree, place_documents

DOCS = "doc_id bigint, text string, bucket string"
WORDS = [f"word{i}" for i in range(60)]


@pytest.fixture
def docs(spark):
    """Made up: a text, an exact copy, a near copy, odd rows, and a column named like an internal one."""
    text = " ".join(WORDS)
    return spark.createDataFrame([
        (1, text, "x"), (2, text, "x"), (3, text.replace("word30", "other"), None), (4, None, "x"), (5, "", "x"),
        (None, "no id here", "x"), (6, "two words", "x"), (6, "two words", "x")], DOCS)


def test_near_copies(docs):
    rows = {r.doc_id: r.class_id for r in group_near_copies(docs).collect()}
    assert rows == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, None: None}
    counted = {r.doc_id: r.class_id for r in group_near_copies(docs, counted=True).collect()}
    assert counted == rows
    assert group_near_copies(docs.limit(0)).count() == 0


def test_repeated_passages(docs):
    rows = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert rows[1].n_removed == 0 and rows[2].n_removed == 60 and rows[2].text == ""
    assert rows[3].text == "other" and rows[4].n_words == 0 and rows[None].text == "no id here"


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[10:30]).upper()), (2, "TWO, words!"), (None, "x"), (3, None)],
                                  "item_id bigint, text string")
    rows = {r.doc_id: r for r in find_benchmark_passages(docs, items, block_bytes=200).collect()}
    assert (rows[1].n_hit, rows[1]["items"], rows[1].contaminated) == (20, ["1"], True)
    assert (rows[6].n_hit, rows[6]["items"]) == (2, ["2"]) and not rows[4].contaminated


def test_buckets_are_optimal():
    counts = {1: 5, 2: 1, 7: 3, 8: 4, 20: 1}
    assert best_buckets(counts, 3) == [2, 8, 20] and best_buckets({}, 3) == []


def test_packed_pieces_join_to_the_text(docs):
    rows = pack_documents(docs, max_tokens=25, n_buckets=2, batch_tokens=50).collect()
    pieces = sorted((r.piece, r.text) for r in rows if r.doc_id == 1)
    assert " ".join(text for _, text in pieces) == " ".join(WORDS)
    assert all(r.n_tokens <= r.bucket for r in rows if r.bucket) and {4, 5} == {r.doc_id for r in rows if not r.bucket}


def test_new_shard_takes_rows_only_into_itself(spark, docs):
    ids = add_shard(add_shard(spark.range(2000), "id", even_tree(24), "shard"), "id", even_tree(25), "grown")
    assert ids.where("shard <> grown and grown <> 24").count() == 0 and ids.where("grown = 24").count() > 20
    placed = place_documents(docs, even_tree(3))
    slots = placed.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("top"), F.countDistinct("slot").alias("d"))
    assert slots.where("n <> top + 1 or n <> d").count() == 0


def test_conversations_read_back(spark):
    # Made-up turns with markup and escapes inside the text.
    turns = [(1, 0, "user", "a </turn> b"), (1, 1, "assistant", "\\l <turn x>\n"), (1, 2, None, None), (2, 0, "a>b", "ok")]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    rows = format_conversations(table).withColumn("turns", parse(F.col("formatted"))).collect()
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in rows}
    assert found == {1: [("user", "a </turn> b"), ("assistant", "\\l <turn x>\n"), ("", "")], 2: [("a>b", "ok")]}


def test_private_data(spark):
    # Made-up addresses and numbers.
    text = "Ask ann@mail.example.com or +44 20 7946 0000, card 4111 1111 1111 1111, host 10.0.0.300."
    table = spark.createDataFrame([(1, text, "x"), (2, None, "x")], DOCS)
    found = find_private_spans(table)
    rows = {r.doc_id: [s.kind for s in r.base] for r in found.collect()}
    assert rows == {1: ["email", "phone", "card"], 2: []}
    assert {r.text for r in sanitise(found).collect()} == {"Ask [email] or [phone], card [card], host 10.0.0.300.", ""}


def test_disclosing_terms_are_counted_in_distinct_texts(spark):
    # Made-up addresses. One text of "falconer" is copied often; "common" surrounds an address in one long text only.
    far = " and so on" * 20
    texts = [f"{w} falconer ann@mail.example.com" for w in ("ask", "tell")] + ["call falconer ann@mail.example.com"] * 20
    texts += [" ".join(f"common {i} bob@mail.example.com{far}" for i in range(9))] + [f"common {i}" for i in range(8)]
    texts += [f"{i} harbour {'' if i < 3 else far} eve@mail.example.com" for i in range(9)]
    found = find_private_spans(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS))
    terms = {s.value for r in found.collect() for s in r.spans if s.kind == "term"}
    assert {"falconer", "harbour"} <= terms and "common" not in terms


def test_vectors(spark):
    random = np.random.default_rng(1).standard_normal((40, 12))
    random[20:30] = random[:10] + 0.05 * random[20:30]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(random)] + [(90, None), (91, [0.0] * 12), (92, [float("nan")] * 12)]
    unit = random / np.linalg.norm(random, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r for r in group_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(40)] == list(linked) and found[20].component_id == 0
    assert all(found[i].kept and found[i].n_links == 0 for i in (90, 91, 92))


def test_quality_on_held_out_labels(spark):
    # Made-up texts: good ones are plain sentences, poor ones are full of symbols.
    rows = [(i, "plain words in a row. " * (3 + i % 5) if i % 3 else "### && %% !! " * (3 + i % 4), "x") for i in range(300)]
    labels = spark.createDataFrame([(i, int(bool(i % 3))) for i in range(300)], "doc_id bigint, quality int")
    scored = score_quality(spark.createDataFrame(rows, DOCS), labels)
    right = scored.join(labels, "doc_id").where("held_out and predicted = quality").count()
    assert right == scored.where("held_out").count() > 30
    assert score_quality(spark.createDataFrame(rows[:3], DOCS), labels.limit(0)).where("score = 0.5").count() == 3
