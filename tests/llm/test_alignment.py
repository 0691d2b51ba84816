"""Tokenizer alignment against a version that goes through all tokens of a text."""

import collections
import hashlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bramble.llm import alignment, tables

TEXTS = ["▁ odd", "", None, "a  b\n\n c \t d ", " <|endoftext|> <s> </s>", "  ", "\x00\x1c x\x1f y", "日本語 テスト 😀😀",
         "==== == ==== =", "don't 'll x's", "an an an", "an an an", "don't  stop " * 3000]


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.load_tokenizers()


@pytest.fixture(scope="module")
def byte_level():
    import os
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], alignment.BYTE_FILE))
    found.encode_special_tokens = True
    return found


def placed(ids, table):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(table[i]), i))
        at += len(table[i])
    return out


def plain_alignment(text, aligner, byte_level):
    """Tokens of both kinds, the spelled groups and the linked id pairs."""
    whole = (" " + (text or "")).encode()
    a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.b.encode(text) if text else []
    if any(b"".join(table[i] for i in ids) != whole for ids, table in ((a, aligner.a_bytes), (b, aligner.b_bytes))):
        return 0, 0, [], []
    a, b = placed(a, aligner.a_bytes), placed(b, aligner.b_bytes)
    near, links = 0, []
    for start, end, i in a:
        while b[near][1] <= start:
            near += 1
        at = near
        while at < len(b) and b[at][0] < end:
            links.append((i, b[at][2]))
            at += 1
    cuts = {end for _, end, _ in a} & {end for _, end, _ in b}
    groups, open_ = [], ([], [])
    for end, kind, i in sorted([(end, 0, i) for _, end, i in a] + [(end, 1, i) for _, end, i in b]):
        open_[kind].append(str(i))
        if end in cuts and kind:
            groups.append("|".join(map(",".join, open_)))
            open_ = ([], [])
    return len(a), len(b), groups, links


def test_alignment_equals_a_walk_over_all_tokens(spark, sf0001, tokenizers, byte_level):
    odd = spark.createDataFrame([(-1 - i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_links int")
    table = odd.unionByName(tables.read(spark, sf0001, "documents").select("doc_id", "text", F.lit(2).alias("n_links")))
    texts = {r["doc_id"]: r["text"] for r in table.collect()}
    result = alignment.align_texts(table, tokenizers)
    assert sorted(result.columns) == sorted(["doc_id", *alignment.RESULTS])
    got = {r["doc_id"]: r for r in result.collect()}
    assert got.keys() == texts.keys()

    plain = {i: plain_alignment(t, tokenizers.aligner, byte_level) for i, t in texts.items()}
    counts = collections.Counter(pair for *_, links in plain.values() for pair in links)
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, (n_a, n_b, groups, links) in plain.items():
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (n_a, n_b, len(groups), len(links)), texts[i]
        assert r["count_sum"] == sum(counts[p] for p in links)
        assert r["n_best"] == sum(counts[p] == most[p[1]] for p in links)
        assert r["groups_sha256"] == (hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "")


def test_small_steps_give_the_same_alignment(tokenizers, monkeypatch, spark):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    whole = alignment.align_texts(table, tokenizers).orderBy("doc_id").collect()
    monkeypatch.setattr(alignment, "STEP_BYTES", 10)
    assert alignment.align_texts(table.repartition(5), tokenizers).orderBy("doc_id").collect() == whole


def test_empty_table(spark, empty, tokenizers):
    assert alignment.align_texts(empty, tokenizers).count() == 0
