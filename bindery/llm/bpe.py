"""Byte-pair encoding as a streaming transducer, and its inverse.

Whether two neighbouring symbols end up in one token depends on what follows them, but
only up to a distance that the merge list fixes.  The encoder computes that distance
(``sufficient_lookahead``) once.  It then reads a word in windows, and emits a token as
soon as the text read past it is at least that long, so no later text can change it.
Memory stays constant however long a word is.  Decoding turns ids into text with a small
state machine that keeps incomplete characters until their last byte arrives.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_parquet, slices

#: Distinct words whose ids a Python worker remembers.
WORDS_KEPT = 1 << 19
# The characters that Unicode calls white space; str.split() also cuts at \x1c-\x1f.
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[^{_BLANK}]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How far, in symbols, unread text can reach back into the tokens before it.

    Two continuations of a text first differ at its end.  A merge ``(left, right)`` moves
    that difference back by the length of ``left`` when it happens for only one of them,
    and ``right`` then begins with the left part of the merge that moved it last.  Merges
    apply in list order, so one pass over the list finds the longest such chain.
    """
    first_part: dict[str, str] = {}
    reach: dict[str, int] = {}
    for left, right in merges:
        chain_end, token = 0, right
        while token is not None:
            chain_end = max(chain_end, reach.get(token, 0))
            token = first_part.get(token)
        reach[left] = max(reach.get(left, 0), len(left) + chain_end)
        first_part.setdefault(left + right, left)
    return max(reach.values(), default=0)


class BpeEncoder:
    """Encodes whole texts as the ``tokenizers`` library does for a word-ending BPE file.

    Handles files whose normaliser is NFC, blanks to one space and lower case, whose split
    pattern drops blanks, and whose last symbol of a word carries an ending mark.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} is not a lower-casing BPE tokenizer")
        self.vocab: dict[str, int] = model["vocab"]
        self.ending: str = model["end_of_word_suffix"] or ""
        merges = [tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.longest = max(len(a + b) for a, b in merges)
        self.window = 2 * (self.lookahead + self.longest) + 64
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merge list to ``symbols``: earliest merge first, left to right."""
        get, none = self.ranks.get, len(self.ranks)
        order = [get(pair, none) for pair in zip(symbols, symbols[1:])]
        while order and (first := min(order)) < none:
            i = order.index(first)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del order[i]
            if i:
                order[i - 1] = get((symbols[i - 1], symbols[i]), none)
            if i < len(order):
                order[i] = get((symbols[i], symbols[i + 1]), none)
        return symbols

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, emitted once no later symbol can change them."""
        window = self.window
        held: list[str] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) == window:
                # The newest symbol may still turn out to end the word, so it counts as unread.
                stable, done = window - 1 - self.lookahead, 0
                for token in self.merge(held[:-1]):
                    if done + len(token) > stable:
                        break
                    yield token
                    done += len(token)
                held = held[done:]
        yield from self.merge(held)

    def _word(self, word: str) -> tuple[int, ...]:
        pieces = self.pattern.findall(word)
        if pieces == [word]:
            symbols = [self.symbols[b] for b in word.encode()]
            symbols[-1] += self.ending
            tokens = self.merge(symbols) if len(symbols) < self.window else self.stream(symbols)
            ids = [self.vocab[t] for t in tokens]
        else:
            ids = [i for piece in pieces for i in self.known.get(piece) or self._word(piece)]
        if len(word) <= 64:
            if len(self.known) >= WORDS_KEPT:
                self.known.clear()
            self.known[word] = tuple(ids)
        return tuple(ids)

    def _plain(self, text: str) -> list[int]:
        # Lower case is taken letter by letter, so a final sigma keeps its usual form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = _WORD.findall(text) if _SEPARATORS.search(text) else text.split()
        known, word = self.known.get, self._word
        return list(chain.from_iterable([known(w) or word(w) for w in words]))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; special tokens written in the text count as themselves."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._plain(text)
        return list(chain.from_iterable(
            [self.special[part]] if part in self.special else self._plain(part)
            for part in self.special_pattern.split(text)))


class BpeDecoder:
    """Turns ids back into text piece by piece, as the ``tokenizers`` library does.

    A byte-level decoder joins the bytes of all tokens and reads them as UTF-8; a file
    without a decoder joins the tokens by one space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kind = (spec["decoder"] or {"type": None})["type"]
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"unknown decoder {kind}")
        tokens = {i: t for t, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.bytes_kind = kind is not None
        if self.bytes_kind:
            value = {s: b for b, s in enumerate(byte_symbols())}
            tokens = {i: bytes(value[c] for c in t) if all(c in value for c in t) else t.encode()
                      for i, t in tokens.items()}
        self.tokens = tokens

    def stream(self, parts: Iterable[list[int]]) -> Iterator[str]:
        """The text of successive lists of ids, without waiting for the last one."""
        token, waiting, between = self.tokens.__getitem__, codecs.getincrementaldecoder("utf-8")("replace"), ""
        for ids in parts:
            if self.bytes_kind:
                yield waiting.decode(b"".join(map(token, ids)))
            elif ids:
                yield between + " ".join(map(token, ids))
                between = " "
        yield waiting.decode(b"", True)

    def decode(self, ids: list[int]) -> str:
        return "".join(self.stream([ids]))


def _round_trip(path: str):
    fields = pa.struct([("token_ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @F.arrow_udf("token_ids array<int>, decoded string")
    def code(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = BpeEncoder(path), BpeDecoder(path)
        for column in columns:
            parts = []
            for part in slices(column):
                ids = [encoder.encode(t or "") for t in part.to_pylist()]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(ids, pa.list_(pa.int32())), pa.array(map(decoder.decode, ids), pa.string())],
                    fields=list(fields)))
            yield pa.concat_arrays(parts) if parts else pa.array([], fields)
    return code


def encode_and_decode(docs: DataFrame, tokenizer: str,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``id, token_ids, decoded`` for every row of ``docs``.

    ``tokenizer`` is a tokenizer file present on every machine.  A NULL or blank text has
    no ids and decodes to the empty text; repeated rows and ids each get their own result
    row; an empty table gives an empty result.  ``decoded`` is made from the ids alone.
    """
    return (docs.select(F.col(id_column), _round_trip(tokenizer)(text_column).alias("_coded"))
            .select(id_column, "_coded.token_ids", "_coded.decoded"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    coded = encode_and_decode(read_parquet(spark, base, "documents"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
