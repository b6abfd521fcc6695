"""Spelling variants, turn repair and best-fit packing, against brute force on made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postreel.llm.fit_sequences import (
    DOT, NORM, cut_documents, fit_documents, join_sequences, load_tokenizer, pack_pieces, plan_sequences)
from postreel.llm.repair_turns import cheapest_edits, repair_conversations, summarise_repairs
from postreel.llm.spelling_variants import group_spellings, guiding_grams, near_words, words_of

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(n, seed=3):
    draw = random.Random(seed)
    base = ["".join(draw.choice("abéno") for _ in range(draw.randrange(6, 12))) for _ in range(n)]
    for word in base[:]:
        at = draw.randrange(len(word))
        base.append(word[:at] + draw.choice(["", "a", "ob", word[at] * 2]) + word[at + 1:])
    return sorted({w for w in base if len(w) >= 6})


@pytest.mark.parametrize("share", [1 / 5000, 1 / 20, 1.0])
def test_near_words_are_complete_whatever_grams_are_frequent(spark, share):
    words = made_up_words(300)
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")
    got = {(r.a, r.b) for r in near_words(table, share=share).collect()}
    assert got == {(a, b) for a, b in itertools.combinations(words, 2) if one_edit_apart(a, b)}
    assert len(got) > 100


def test_one_edit_leaves_a_guiding_gram():
    frequent = {"ab": 9, "abc": 8, "bc": 5}
    assert 0 < len(guiding_grams("abcabc", frequent)) <= 5
    assert len(guiding_grams("aaaaaa", {})) == 5  # one gram everywhere: all its places count


def test_forms_and_roots(spark):
    # Made-up slips: lettter -> letter, leter is near letter only, and a tie between two forms.
    counts = {"letter!": 0, "letters": 700, "lettersx": 130, "lettersxy": 20, "garden": 4, "window": 50, "windaw": 50, "windiw": 10}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in
           group_spellings(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {"letters": (None, "letters", 700, 1, None), "lettersx": ("letters", "letters", 130, 2, 700),
                   "lettersxy": ("lettersx", "letters", 20, 1, 130), "window": (None, "window", 50, 2, None),
                   "windaw": (None, "windaw", 50, 2, None), "windiw": ("windaw", "windaw", 10, 2, 50)}
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Él ABÀ-cdİx"), (2, None), (3, "")], "doc_id int, text string")
    assert [tuple(r) for r in words_of(docs).collect()] == [(1, "Él"), (1, "abÀ"), (1, "cd"), (1, "x")]


def cheapest_by_trying(codes, most=4):
    """The least (cost, audit) over all edits with up to ``most`` insertions."""
    found = []

    def go(at, roles, cost, audit, inserted):
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        if at < len(codes):
            role, fault = codes[at]
            go(at + 1, roles, cost + 2, audit + "D", inserted)
            if fault not in "bd":
                more = 5 * (fault == "t")
                go(at + 1, roles + role, cost + more, audit + "K", inserted)
                for new in "ua":
                    go(at + 1, roles + new, cost + more + 1, audit + "R", inserted)
        if inserted < most:
            for new in "ua":
                go(at, roles + new, cost + 5, audit + "I", inserted + 1)

    go(0, "", 0, "", 0)
    return min(found)


def test_edits_are_the_cheapest():
    draw = random.Random(4)
    for _ in range(150):
        codes = [draw.choice("ssuuaa?") + draw.choice("....tbd") for _ in range(draw.randrange(5))]
        assert cheapest_edits("".join(codes))[:2] == cheapest_by_trying(codes, 2), codes


def test_repaired_turns(spark):
    # Made-up conversations: a repeat and a wrong role; a missing answer; nothing sound; nulls.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "Hello!"),
             (2, 0, "user", "One?"), (2, 1, "assistant", "Two."), (2, 2, "user", "Three?"), (3, 0, "user", " "),
             (None, None, None, None), (None, 5, "tool", "Ok.")]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id int, turn int, role string, text string, audit string")
    repaired, report = repair_conversations(table)
    texts = {}
    for r in repaired.orderBy("number").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {1: ["system:Be kind.", "user:Hi.", "assistant:Hello!"], 2: ["user:One?", "assistant:Two."]}
    rows = {r.conv_id: r for r in report.collect()}
    assert (rows[1].audit, rows[1].cost, rows[1].gaps, rows[1].duplicate, rows[1].illegal) == ("KKDR", 3, 2, 1, 2)
    assert (rows[2].audit, rows[3].blank, rows[None].audit) == ("KKD", 1, "DD")
    ids = spark.createDataFrame([(1,), (9,)], "conv_id int")
    summary = {r.conv_id: r for r in summarise_repairs(repaired, report, ids).collect()}
    assert set(summary) == {1, 9} and summary[9].cost == 0 and summary[9].repaired_sha256.startswith("e3b0c442")


def test_ids_are_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    whole.encode_special_tokens = True
    for text in ["", "It's  fine.\n\n Ça va?", "<|endoftext|> a", "　x\x1c y\x85", "x" * 3000, "٣ ²½ 𝒳𝟘"]:
        ids = load_tokenizer(TOKENIZER).encode_to_numpy(text, disallowed_special=()).tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("rule", [NORM, DOT])
def test_plans_keep_every_capacity_and_every_piece(rule):
    draw = random.Random(6)
    for _ in range(100):
        counts = {draw.randint(1, 64): draw.randint(1, 30) for _ in range(draw.randint(0, 20))}
        capacity = (64, draw.choice([2, 5, 64]), draw.choice([64 ** 2, 4200]))
        placed = Counter()
        for group in plan_sequences(counts, capacity, rule):
            sizes = [(n, 1, n * n) for n, each in group.content for _ in range(each)]
            assert group.count > 0 and all(sum(s[d] for s in sizes) <= capacity[d] for d in range(3))
            placed.update({n: each * group.count for n, each in group.content})
        assert placed == counts
    with pytest.raises(ValueError, match="exceeds"):
        plan_sequences({65: 1}, (64, 64, 64 ** 2), rule)


def test_sequences_hold_every_document_whole(spark):
    texts = [None, "", "one two three " * 40, "a b", "a b"] + [f"word {i} " * (i % 9) for i in range(60)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, length int")
    packed = fit_documents(docs, TOKENIZER, max_tokens=32).cache()
    tokens = packed.agg(F.sum("length")).first()[0]
    sequences = {r.sequence_id: r for r in join_sequences(packed).collect()}
    assert len(sequences) <= -(-tokens // 32) + 1 and all(len(s.ids) <= 32 for s in sequences.values())
    read = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        part = sequences[r.sequence_id].ids[r.offset:r.offset + r.length]
        assert part == r.ids and r.start == len(read.get(r.doc_id, []))
        read.setdefault(r.doc_id, []).extend(part)
    encode = load_tokenizer(TOKENIZER).encode_ordinary
    assert read == {i: encode(t or "") + [0] for i, t in enumerate(texts)}
    few = pack_pieces(cut_documents(docs, TOKENIZER, 32), 32, max_documents=2)
    assert few.groupBy("sequence_id").count().where("count > 2").count() == 0
    assert fit_documents(docs.limit(0), TOKENIZER).count() == 0
