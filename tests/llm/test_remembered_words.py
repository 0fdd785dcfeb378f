"""Words that come again are not encoded again.

The words are made up for the test.
"""

from __future__ import annotations

from thermolog.llm import word_bpe


def test_a_large_vocabulary_of_words_is_encoded_once(monkeypatch):
    encoder = word_bpe.WordBpe(word_bpe.tokenizer_file(word_bpe.WORD_BPE_FILE))
    text = " ".join(f"{i:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(150_000))
    first = list(encoder.encode([text]))
    asked, encode = [], encoder.encode_pieces
    monkeypatch.setattr(encoder, "encode_pieces", lambda pieces: asked.extend(pieces := list(pieces)) or encode(pieces))
    assert list(encoder.encode([text])) == first
    assert not asked


def test_the_greedy_match_takes_the_longest_token():
    encoder = word_bpe.WordBpe(word_bpe.tokenizer_file(word_bpe.WORD_BPE_FILE))
    for word in ("unbelievablenesses", "a", "xqzj", "internationalisierungen", "zzzzzzzzzzzz"):
        at, wanted = 0, []
        while at < len(word):
            ends = range(len(word), at, -1)
            end = next(e for e in ends if word[at:e] + encoder.end * (e == len(word)) in encoder.vocab)
            wanted.append(encoder.vocab[word[at:end] + encoder.end * (end == len(word))])
            at = end
        assert encoder.longest_match(word) == wanted
