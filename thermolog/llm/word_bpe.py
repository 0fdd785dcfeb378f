"""Encoding and decoding text with a byte-pair vocabulary that marks word ends.

Each distinct word is encoded by speculation: a greedy longest match proposes
tokens, and one vectorised test over all adjacent token pairs tells whether
byte-pair merging would have kept every proposed border.  Only words with a
failing border are merged exactly.

Why the test is enough: merges happen in order of rank, and from left to right
within a rank.  A border between two tokens survives unless, at some moment, the
symbols that touch it form a merge that is due before the next merge inside
either token.  Undoing both tokens' merges from the last to the first visits
every such moment.  If every token merges into itself and every border survives,
the proposal is the result of merging.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermolog.llm.corpus import documents, text_or_empty, tokenizer_file

WORD_BPE_FILE = "word_bpe_49k.json"
#: Distinct pieces remembered by each Python worker, and the longest of them.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 48
#: Words of up to so many characters are merged by plain search for the next pair.
SHORT_WORD = 48
#: Stands for a pair that never merges.
NEVER = (1 << 62, -1)
#: Characters whose pieces are encoded together.
BLOCK_CHARS = 500_000
#: Rows whose ids and decoded texts are handed on together; a batch of Spark's can have many more.
ROWS_AT_ONCE = 500
WHITE = re.compile("[\t-\r \x85\xa0  -     　]+")
#: str.split() also splits at these, which are not white space for the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


def texts_by_id(vocab: dict[str, int], special: dict[str, int]) -> list[str]:
    """The text of each token, special ones included."""
    texts = [""] * (max([*vocab.values(), *special.values()]) + 1)
    for text, i in [*vocab.items(), *special.items()]:
        texts[i] = text
    return texts


def token_texts(path: str) -> list[str]:
    """The text of each token of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    return texts_by_id(spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]})


def decoded(packed: bytes, texts: list[str]) -> str:
    """Tokens joined by spaces, as a tokenizer without a decoder gives them."""
    return " ".join(map(texts.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class WordBpe:
    """Encoder for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.end = spec["model"]["end_of_word_suffix"] or ""
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile(f"({'|'.join(map(re.escape, self.special))})").split
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.to_characters = dict(enumerate(byte_characters()))
        self.text = texts_by_id(self.vocab, self.special)
        # Tokens that end a word, without the mark of the end.
        self.final = {text.removesuffix(self.end): i for text, i in self.vocab.items() if text.endswith(self.end)}
        self.longest = max(map(len, self.final))
        # The lengths, longest first, of the other tokens that fit each start of up to three characters.
        lengths: dict[str, set[int]] = {}
        for text in self.vocab:
            if not (self.end and text.endswith(self.end)):
                for n in (1, 2, 3):
                    lengths.setdefault(text[:n], set()).add(len(text))
        self.lengths = {start: sorted(found | {n for n in (1, 2) if start[:n] in self.vocab}, reverse=True)
                        for start, found in lengths.items()}
        self._read_merges(spec["model"]["merges"], len(self.text))
        self.known: dict[str, bytes] = {}

    def _read_merges(self, merges: list, size: int) -> None:
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left, right, whole = (np.array([self.vocab[t] for t in column], np.int64) for column in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self.merge = {(a, b): (rank, w) for rank, (a, b, w) in enumerate(zip(
            left.tolist(), right.tolist(), whole.tolist()))}
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.rank_of = np.full(size, -1, np.int64)  # -1: a single byte
        self.left_of, self.right_of = np.zeros((2, size), np.int64)
        for of, part in ((self.rank_of, np.arange(len(keys))), (self.left_of, left),
                         (self.right_of, right)):
            of[whole[::-1]] = part[::-1]  # the first merge that makes a token counts
        merged = np.flatnonzero(self.rank_of >= 0)
        alone = np.ones(size, bool)
        alone[merged] = self.border_survives(self.left_of[merged], self.right_of[merged],
                                             self.rank_of[merged])
        for t in merged[np.argsort(self.rank_of[merged])]:
            alone[t] &= alone[self.left_of[t]] & alone[self.right_of[t]]
        self.merges_to_itself = alone

    def border_survives(self, a: np.ndarray, b: np.ndarray,
                        due: np.ndarray | None = None) -> np.ndarray:
        """For each pair of adjacent tokens, whether merging keeps their border.

        ``due`` is the rank from which a merge across the border comes too late.
        """
        survives = np.ones(len(a), bool)
        due = np.full(len(a), len(self.keys), np.int64) if due is None else due.copy()
        at, a, b = np.arange(len(a)), a.copy(), b.copy()
        while len(at):
            key = a << 32 | b
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            crossed = (self.keys[found] == key) & (self.ranks[found] < due)
            survives[at[crossed]] = False
            rank_a, rank_b = self.rank_of[a], self.rank_of[b]
            go_on = ~crossed & (np.maximum(rank_a, rank_b) >= 0)
            # Of equal ranks the right one merged later.  A merge of that rank
            # across the border lies left of it, so it still comes first.
            undo_b = rank_b >= rank_a
            due = np.where(undo_b, rank_b + 1, rank_a)[go_on]
            a, b = (np.where(undo_b, a, self.right_of[a])[go_on],
                    np.where(undo_b, self.left_of[b], b)[go_on])
            at = at[go_on]
        return survives

    def longest_match(self, word: str) -> list[int]:
        """Greedy tokens of a word given in byte characters."""
        vocab, final, lengths, n, at, out = self.vocab, self.final, self.lengths, len(word), 0, []
        while at < n:
            if n - at <= self.longest and (token := final.get(word[at:])) is not None:
                out.append(token)
                break
            start = word[at:at + 3]
            while start not in lengths:
                start = start[:-1]
            for length in lengths[start]:
                if at + length < n and (token := vocab.get(word[at:at + length])) is not None:
                    break
            out.append(token)
            at += length
        return out

    def merged(self, word: str) -> list[int]:
        """Exact byte-pair merging; long words use a queue of due merges."""
        ids = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]
        n = len(ids)
        if n <= SHORT_WORD:
            return self._merged_short(ids)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        due = [(*m, i, i + 1) for i in range(n - 1) if (m := self.merge.get((ids[i], ids[i + 1])))]
        due = [(rank, i, whole, ids[i], ids[j]) for rank, whole, i, j in due]
        heapq.heapify(due)
        while due:
            _, i, whole, a, b = heapq.heappop(due)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = whole, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for x, y in ((before[i], i), (i, k)):
                if x >= 0 and y < n and (m := self.merge.get((ids[x], ids[y]))):
                    heapq.heappush(due, (m[0], x, m[1], ids[x], ids[y]))
        return [t for t in ids if t >= 0]

    def _merged_short(self, ids: list[int]) -> list[int]:
        merge = self.merge.get
        due = [merge(pair, NEVER) for pair in zip(ids, ids[1:])]
        while due and (first := min(due)) is not NEVER:
            i = due.index(first)
            ids[i:i + 2] = [first[1]]
            del due[i]
            if i:
                due[i - 1] = merge((ids[i - 1], ids[i]), NEVER)
            if i < len(due):
                due[i] = merge((ids[i], ids[i + 1]), NEVER)
        return ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of words given in byte characters."""
        tokens = [self.longest_match(w) for w in words]
        flat = np.fromiter((t for ts in tokens for t in ts), np.int64)
        word_of = np.repeat(np.arange(len(words)), np.fromiter(map(len, tokens), np.int64, len(words)))
        failing = [word_of[~self.merges_to_itself[flat]]]
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, pair_of = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        survives = self.border_survives(pairs >> 32, pairs & 0xFFFFFFFF)
        failing.append(word_of[inside[~survives[pair_of]]])
        for i in np.unique(np.concatenate(failing)).tolist():
            tokens[i] = self.merged(words[i])
        return tokens

    def _words(self, piece: str) -> list[str | int]:
        """The words of a piece without white space, in byte characters; the ids
        of special tokens."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower()]
        out: list[str | int] = []
        for part in self.special_split(piece) if "<|" in piece else [piece]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                part = part.lower() if part.isascii() else self.normalize(part)
                out += [w if w.isascii() else w.encode().decode("latin-1").translate(
                    self.to_characters) for w in self.split(part)]
        return out

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of each piece."""
        split = {p: self._words(p) for p in pieces}
        words = list({w for ws in split.values() for w in ws if isinstance(w, str)})
        packed: dict[str | int, bytes] = {i: i.to_bytes(4, "little") for i in self.special.values()}
        if words:
            tokens, at = self.encode_words(words), 0
            flat = np.fromiter(chain.from_iterable(tokens), "<u4").tobytes()
            for word, ids in zip(words, tokens):
                packed[word] = flat[at:(at := at + 4 * len(ids))]
        return {p: packed[ws[0]] if len(ws) == 1 else b"".join(map(packed.__getitem__, ws)) for p, ws in split.items()}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, packed as little-endian unsigned 32-bit integers."""
        block: list[list[str]] = []
        chars = 0
        for text in texts:
            block.append(WHITE.split(text) if SEPARATORS.search(text) else text.split())
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> Iterator[bytes]:
        known = self.known
        new = self.encode_pieces({p for pieces in block for p in pieces if p not in known})
        if len(known) + len(new) > REMEMBERED:
            # What this block used stays; rarer pieces are encoded again when met.
            known = {p: known[p] for pieces in block for p in pieces if p in known}
        known |= new
        for pieces in block:
            yield b"".join(map(known.__getitem__, pieces))
        self.known = known if len(known) <= REMEMBERED else {}
        for p in [p for p in new if len(p) > LONGEST_REMEMBERED]:
            self.known.pop(p, None)


def encode_documents(docs: DataFrame, tokenizer: str | None = None,
                     column: str = "text") -> DataFrame:
    """Add ``token_ids``, packed little-endian unsigned 32-bit integers, and ``n_tokens``.

    NULL and empty text give no tokens.  Texts are encoded whole; a word of any
    length is merged in near-linear time.  Columns of these names are replaced.
    """
    path = tokenizer or tokenizer_file(WORD_BPE_FILE)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = WordBpe(path)
        for texts in batches:
            yield pd.Series(list(encoder.encode(texts)), dtype=object)

    return docs.withColumn("token_ids", encode(text_or_empty(column))).withColumn(
        "n_tokens", (F.length("token_ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; NULL ids give empty text."""
    path = tokenizer or tokenizer_file(WORD_BPE_FILE)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = token_texts(path)
        for packed in batches:
            yield pd.Series([decoded(p, texts) for p in packed], dtype=object)

    return encoded.withColumn("decoded", decode(F.coalesce("token_ids", F.lit(b""))))


def in_parts(encoder: WordBpe, texts: pd.Series) -> Iterator[pd.DataFrame]:
    """``token_ids`` and ``decoded`` of the texts, at most ROWS_AT_ONCE rows at a time."""
    for at in range(0, len(texts), ROWS_AT_ONCE):
        ids = list(encoder.encode(texts.iloc[at:at + ROWS_AT_ONCE]))
        yield pd.DataFrame({"token_ids": ids, "decoded": [decoded(p, encoder.text) for p in ids]}, dtype=object)


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded``, the text that the ids give again.

    One Python step does both, so that each task holds a single encoder, which is freed
    with the task.  Texts are read and results handed on in small parts, so that a task never
    holds those of a whole batch as Python objects.
    """
    path = tokenizer or tokenizer_file(WORD_BPE_FILE)

    @F.arrow_udf("token_ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordBpe(path)
        for texts in batches:
            for at in range(0, len(texts), ROWS_AT_ONCE):
                for part in in_parts(encoder, texts.slice(at, ROWS_AT_ONCE).to_pandas()):
                    yield pa.StructArray.from_arrays(
                        [pa.array(part["token_ids"], pa.binary()), pa.array(part["decoded"], pa.string())], part.columns)

    return docs.withColumn("_both", both(text_or_empty())).withColumns({
        "token_ids": F.col("_both.token_ids"), "decoded": F.col("_both.decoded"),
        "n_tokens": (F.length("_both.token_ids") / 4).cast("long")}).drop("_both")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document: the number of tokens and digests of its ids and decoded text."""
    return encode_and_decode(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document of the corpus; return the digests."""
    return token_digests(documents(spark, tables_dir))
