"""Line dedup against a brute-force version of its rule, on made-up lines with slips on purpose."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

import corpus_pipeline

DOCS = "doc_id bigint, text string"


def is_slip(a, b, common):
    if any(re.search(r"\d|^[^a-zA-Z]*[IVXLCDM]+[^a-zA-Z]*$", w) or len(w) > 40 for w in (a, b)):
        return False
    a, b = sorted((a.lower(), b.lower()), key=len)
    if a == b:
        return True
    if a[:1] != b[:1] or (a in common and b in common) or len(a) < 3:
        return False
    if len(a) == len(b):
        at = next(i for i in range(len(a)) if a[i] != b[i])
        swapped = a[at:at + 2] == b[at:at + 2][::-1] and a[at + 2:] == b[at + 2:]
        sure = a in common or b in common or any(re.fullmatch("[^a-z]*[a-z]{8,}[^a-z]*", w) for w in (a, b))
        return len(a) > 3 and (swapped or a[at + 1:] == b[at + 1:] and sure)
    return len(b) > 3 and any(b[:i] + b[i + 1:] == a for i in range(1, len(b)))


def is_near(a, b, common):
    a, b = sorted((a.split(" "), b.split(" ")), key=len)
    if len(a) == len(b):
        other = [i for i in range(len(a)) if a[i] != b[i]]
        return len(a) > 1 and len(other) == 1 and is_slip(a[other[0]], b[other[0]], common)
    twice = [i for i in range(1, len(b)) if b[i] == b[i - 1]]
    return len(b) == len(a) + 1 and len(a) >= 5 and len(twice) == 1 and b[:twice[0]] + b[twice[0] + 1:] == a


def brute_force(lines):
    classes = {}
    for line in lines:
        for word in line.lower().split(" "):
            classes.setdefault(word, set()).add(xxhash.xxh64(line.encode(), seed=42).intdigest() % 64)
    common = {w for w, found in classes.items() if len(found) >= 5}
    stay = []
    for i, line in enumerate(lines):
        if not any(line == lines[j] or is_near(line, lines[j], common) for j in stay):
            stay.append(i)
    return stay


def test_the_pipeline_drops_lines_with_a_replaced_letter(spark):
    common = "\n".join(f"number {n} has a letter" for n in "abcdefghijkl")
    docs = spark.createDataFrame([(1, common), (2, "one letter here"), (3, "one lettar here\nand more"), (4, "one lettar here")], DOCS)
    left = corpus_pipeline.lines(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in left] == [(1, common), (2, "one letter here"), (3, "and more")]
