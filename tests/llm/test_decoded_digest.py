"""The pipeline's last stage decodes what it encodes."""

from __future__ import annotations

import hashlib

import pandas as pd

import corpus_pipeline
from thermolog.llm import word_bpe


def test_encoding_stage_decodes(spark):
    docs = spark.createDataFrame([(1, "A few plain words.", "en", "a")], "doc_id long, text string, lang string, source string")
    row = corpus_pipeline.encode(spark, docs, "").first()
    decoded = word_bpe.decode_documents(word_bpe.encode_documents(docs)).first().decoded
    assert "plain" in decoded and row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_a_large_batch_is_handed_on_in_parts():
    encoder = word_bpe.WordBpe(word_bpe.tokenizer_file(word_bpe.WORD_BPE_FILE))
    texts = pd.Series([f"Plain words, number {i}." for i in range(2 * word_bpe.ROWS_AT_ONCE + 1)])
    parts = list(word_bpe.in_parts(encoder, texts))
    assert [len(p) for p in parts] == [word_bpe.ROWS_AT_ONCE, word_bpe.ROWS_AT_ONCE, 1]
    assert [i for p in parts for i in p["token_ids"]] == list(encoder.encode(texts))
