"""The corpus tools on small made-up tables, against brute force and exact libraries."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from thermolog.llm import (
    chat_format, exact_dedup, fingerprints, licenses, near_dedup, quality_votes, source_mix,
    token_counts, toxicity, word_bpe)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice("The quick brown fox, jumps over lazy dogs Élan über 12 don't".split()) +
                    r.choice(["", "", "s", "ing", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows made up for the tests: NULLs, repeats, near copies, one very long text."""
    base = prose(1, 200)
    texts = [None, "", " \n\t", "One", "ONE", base, base.upper(), base + " tail", "x " + base,
             "word " * 9_000, "ÀB àB", "ÀB ÀB", "<|endoftext|> a <|startoftext|>b", *(prose(i, 40) for i in range(9, 30))]
    rows = [(i, t, None, ("a", "b", None)[i % 3], 0, "clash") for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs):
    rows = docs.collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(lowered(r.text), []).append(r.doc_id)
    got = exact_dedup.mark_duplicates(docs).collect()
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, got)) == want
    assert exact_dedup.drop_duplicates(docs).count() == len(groups)


def test_perfect_hash_gives_each_digest_its_own_slot():
    words = np.random.default_rng(0).integers(0, 2 ** 63, (3000, 4)).astype(np.uint64)
    sizes, bits = exact_dedup.build_levels(words)
    assert sorted(exact_dedup.find_slots(words, sizes, bits)) == list(range(3000))


def test_near_duplicates(docs):
    rows = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    sets = {}
    for i, t in rows.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(t))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_dedup.group_near_duplicates(docs).filter("doc_id is not null").collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), group[i], i == group[i]) for i in sets}


def test_word_pieces_match_the_tokenizer(docs):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.WORD_BPE_FILE))
    t.no_truncation()
    t.no_padding()
    for r in word_bpe.decode_documents(word_bpe.encode_documents(docs)).collect():
        ids = t.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == t.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", [
    prose(3, 900), "a" * 3000 + " b" * 300, " " * 2500 + "x", "ab<|endoftext|>" * 200, "\n \n" * 700, "é'll " * 500])
@pytest.mark.parametrize("chunk, overlap", [(200, 60), (331, 97)])
def test_spliced_counts_equal_whole_counts(text, chunk, overlap):
    t = token_counts.byte_bpe(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.BYTE_BPE_FILE))
    whole = len(t.encode(text, add_special_tokens=False).ids)
    assert token_counts.count_long(t, text, chunk, overlap) == whole


def test_chats_read_back(spark):
    # Made-up turns that hold the format's own control strings.
    turns = [(1, 0, "user", "<s>a<sep>\\<\\s>"), (1, 1, "user", None), (1, 2, "assistant", "[/INST]</s>\n"),
             (1, 70, "assistant", "z"), (2, None, None, "x"), (2, 5, "ro\nle%0A<s>", "")]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chats.select("*", chat_format.read_turns(chats.formatted).alias("turns")).collect()}
    for conv in (1, 2):
        assert [tuple(t) for t in got[conv].turns] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    back = {r.conv_id: r for r in chat_format.read_back(chats).collect()}
    assert back[1].loss_sha256 == hashlib.sha256(b"[/INST]</s>\nz").hexdigest()
    assert got[1].formatted.count("<s>") == 2


def test_mix_takes_each_budget_to_the_word(docs):
    got = source_mix.mix_shares(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").toPandas()
    for _, g in source_mix.mix_shares(docs).toPandas().groupby("target"):
        assert abs(g.taken.sum() - g.target.iloc[0]) <= 2
    assert (got.taken <= 2 * got["size"]).all()
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed.collect())
    assert words == source_mix.mix_shares(docs).agg({"taken": "sum"}).first()[0]


def test_fingerprints_estimate_weighted_similarity():
    s = fingerprints.Sampler()
    a, b = "a b c d e f g h " * 2, "a b c d e f g h"
    found = [fingerprints.agreement(s.signature(" ".join(f"{w}{i}" for w in a.split())).hex(),
                                    s.signature(" ".join(f"{w}{i}" for w in b.split())).hex()) for i in range(60)]
    assert abs(np.mean(found) - 0.5) < 0.05
    assert s.signature("") == b"" and s.signature(a) == fingerprints.Sampler().signature(a)


def test_licenses(spark):
    rows = [(1, "text\nReleased under the MIT License."), (2, None), (3, "nothing to see here at all"),
            (4, "Licensed under the Apache License, Version 2.0.\nAll rights reserved.")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].license for i in (1, 2, 3)] == ["MIT", None, None]
    assert got[4].licenses == ["All rights reserved", "Apache"]


@pytest.mark.parametrize("score, label", [(toxicity.score_corpus, "toxic"), (quality_votes.score_corpus, "quality")])
def test_held_out_texts_of_both_labels_are_told_apart(spark, data_root, score, label):
    folder = str(data_root / "sf0.1")
    got = score(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert got.score.between(0, 1).all()
    right = (got.predicted == got[label]).groupby(got[label]).mean()
    assert right[0] >= 0.95 and right[1] >= 0.8, right.to_dict()


def test_an_insult_counts_wherever_it_stands_in_a_long_word():
    # A made-up word without spaces, with the insult moved along it.
    measurer = toxicity.Measurer([])
    found = {tuple(measurer.measure("-" * i + "idiot" + "-" * (195 - i))) for i in range(1, 190)}
    assert len(found) == 1 and found.pop()[2] == 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (exact_dedup.mark_duplicates(none), near_dedup.group_near_duplicates(none),
                   source_mix.mix_shares(none), source_mix.mix_documents(none), token_counts.count_tokens(none),
                   word_bpe.token_digests(none), licenses.scan_licenses(none),
                   toxicity.score_toxicity(none, labels), quality_votes.score_quality(none, labels)):
        assert result.count() == 0
    assert toxicity.score_toxicity(docs, labels).count() == docs.count()
