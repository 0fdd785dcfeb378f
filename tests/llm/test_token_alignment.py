"""Token groups of two tokenizers against a plain version, and the cut of their merge."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from thermolog.llm import token_alignment
from thermolog.llm.word_bpe import byte_characters

# Texts made up for the test, some of which a tokenizer changes.
TEXTS = [None, "", " ", "a", "The quick brown fox.", "  two  spaces\n\n\tand a tab ", "naïve Straße 東京 ☃ 🦊", "</s><|endoftext|> [INST]",
         "x" * 700, "ﬁn ① é", "▁ already", "The quick brown fox.", "word " * 3000, "\x00\x01 \r\n", "don't 12345 <0x41>"]


def groups_of(text):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    code = {c: i for i, c in enumerate(byte_characters())}
    side_a = [(i, bytes(code[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
    side_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
              for i in b.encode(text or "")]
    raw = f" {text}".encode()
    if not text or any(b"".join(t for _, t in side) != raw for side in (side_a, side_b)):
        return [], [], []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (side_a, side_b)]
    groups, last = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for (i, _), e in zip(side, es) if last < e <= end] for side, es in zip((side_a, side_b), ends)])
        last = end
    return side_a, side_b, groups


@pytest.fixture(scope="module")
def expected():
    found = [groups_of(t) for t in TEXTS]
    count = Counter((a[-1], b[-1]) for _, _, groups in found for a, b in groups)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    rows = set()
    for i, (side_a, side_b, groups) in enumerate(found):
        links = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        rows.add((i, len(side_a), len(side_b), len(groups), len(groups), sum(count[x] == most[x[1]] for x in links),
                  sum(count[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return rows


@pytest.mark.parametrize("most_pairs", [0, 10 ** 6])
def test_alignment_equals_a_plain_version(spark, expected, most_pairs):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a long").repartition(3)
    got = token_alignment.align_documents(docs, most_pairs=most_pairs)
    assert {tuple(r) for r in got.collect()} == expected
    assert token_alignment.align_documents(docs.limit(0), most_pairs=most_pairs).count() == 0


@pytest.mark.parametrize("step", [1, 2, 7, 1000])
def test_every_piece_size_finds_the_same_ends(step):
    r = np.random.default_rng(step)
    a, b = (np.unique(r.integers(0, 400, n)) for n in (150, 90))
    i, j = token_alignment.common_ends(a, b, step)
    assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def test_byte_level_ids_equal_the_tokenizer_for_all_kinds_of_characters():
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    whole.encode_special_tokens = True
    fast = token_alignment.Aligner(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").a
    texts = [f"a{chr(c)}b {chr(c)} 1{chr(c)}\n" for c in [*range(0xD800), *range(0xE000, 0x11000), *range(0x1F000, 0x1FB00)]]
    found = whole.encode_batch_fast(texts, add_special_tokens=False)
    assert [t for t, e in zip(texts, found) if fast.encode_ordinary(t) != e.ids] == []
