"""Byte-pair encoding and decoding as streaming transducers.

Encoding merges the neighbouring pair that stands first in the merge list,
again and again, within each word. Whether two symbols merge depends on what
follows them only as far as an earlier merge can take away the right one,
which in turn depends on still earlier merges to its right. The longest such
chain is the merge list's lookahead: tokens that end that far before the last
symbol read can't change any more. Words of any length are thus encoded
through a window of bounded size, and tokens leave it once they are stable.

Decoding feeds the tokens' bytes to an incremental UTF-8 decoder, which holds
back the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopaie.executors import shared_value, ship
from chronopaie.llm import text

#: Words whose tokens are remembered by each Python worker, at most.
REMEMBERED = 300_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Merges:
    """A merge list over integer symbols, first merge first."""

    def __init__(self, merges: Iterable[tuple[int, int, int]], lengths: dict[int, int] | None = None):
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        lengths = dict(lengths or {})
        parts: dict[int, int] = {}
        reach: dict[int, int] = {}
        self.lookahead = 1
        for left, right, made in merges:
            self.ranks.setdefault((left, right), len(self.made))
            self.made.append(made)
            size = lengths.get(right, 1)
            # pieces at the right edge of the right symbol, any of which an earlier merge may take away
            edge, further = right, 0
            while edge is not None:
                further = max(further, reach.get(edge, 0))
                edge = parts.get(edge)
            reach[left] = max(reach.get(left, 0), size + further)
            self.lookahead = max(self.lookahead, lengths.get(left, 1) + size + further)
            lengths[made] = lengths.get(left, 1) + size
            parts.setdefault(made, right)
        self.lengths = lengths

    def merged(self, symbols: list[int]) -> list[int]:
        """Tokens of a whole sequence of symbols."""
        rank, none = self.ranks.get, len(self.made)
        tokens = list(symbols)
        ranks = [rank(pair, none) for pair in zip(tokens, tokens[1:], strict=False)]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            tokens[at:at + 2] = [self.made[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((tokens[at - 1], tokens[at]), none)
            if at < len(ranks):
                ranks[at] = rank((tokens[at], tokens[at + 1]), none)
        return tokens

    def stable_tokens(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of a stream of symbols, each once no later symbol can change it."""
        window: list[int] = []
        size = 3 * self.lookahead + 64
        for symbol in symbols:
            window.append(symbol)
            if len(window) == size:
                end = 0
                for token in self.merged(window):
                    if end + self.lengths.get(token, 1) > size - self.lookahead:
                        break
                    end += self.lengths.get(token, 1)
                    yield token
                window = window[end:]
        yield from self.merged(window)


class WordTokenizer:
    """The parts of a tokenizer file for lower-cased words with marked ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            given = json.load(file)
        model = given["model"]
        steps = [x["type"] for x in (given["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} isn't a BPE vocabulary of lower-cased words with marked ends")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"]
        self.merges: list = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.pattern: str = given["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = {x["content"]: x["id"] for x in given["added_tokens"]}


class Encoder:
    """Token ids of texts, remembering the tokens of frequent words."""

    def __init__(self, tokenizer: WordTokenizer):
        ids, end = tokenizer.vocabulary, tokenizer.word_end
        symbols = byte_symbols()
        self.inner = [ids[s] for s in symbols]
        self.final = [ids[s + end] for s in symbols]
        self.merges = Merges((ids[a], ids[b], ids[a + b]) for a, b in tokenizer.merges)
        self.pattern = regex.compile(tokenizer.pattern)
        self.special = tokenizer.special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        data = word.encode()
        inner = self.inner
        symbols = (*(inner[b] for b in data[:-1]), self.final[data[-1]])
        if len(symbols) <= self.merges.lookahead:
            return np.array(self.merges.merged(symbols), np.int32).tobytes()
        return np.fromiter(self.merges.stable_tokens(symbols), np.int32).tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece without white space, as 32-bit integers."""
        tokens = b"".join([self.known_words.get(w) or self._remember(self.known_words, w, self._word(w))
                           for w in self.pattern.findall(piece)])
        return self._remember(self.known, piece, tokens)

    @staticmethod
    def _remember(known: dict[str, bytes], key: str, tokens: bytes) -> bytes:
        if len(key) <= 64:
            if len(known) >= REMEMBERED:
                known.clear()
            known[key] = tokens
        return tokens

    def _plain(self, part: str) -> bytes:
        if not part.isascii():
            part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3")
        part = part.lower()
        # str.split also cuts at four control characters that aren't white space in a tokenizer's sense
        pieces = regex.split(r"\s+", part) if _SEPARATORS.search(part) else part.split()
        known, new = self.known.get, self._piece
        return b"".join([known(p) or new(p) for p in pieces])

    def encode(self, value: str | None) -> bytes:
        """Ids of a text as 32-bit integers; a null text has none."""
        if not value:
            return b""
        if self.split_special is None or not any(s in value for s in self.special):
            return self._plain(value)
        return b"".join(np.int32(self.special[part]).tobytes() if part in self.special else self._plain(part)
                        for part in self.split_special.split(value))


_SEPARATORS = regex.compile("[\x1c-\x1f]")


class Decoder:
    """Turns token ids into text piece by piece.

    The tokenizer files read here name no decoder of their own, so the text
    of a token sequence is its vocabulary entries with a blank between them;
    with ``plain``, it is the words themselves, a blank after each.
    """

    def __init__(self, tokenizer: WordTokenizer, plain: bool = False):
        entries = {i: s for s, i in {**tokenizer.vocabulary, **tokenizer.special}.items()}
        self.between = b"" if plain else b" "
        if plain:
            value = {s: bytes([b]) for b, s in enumerate(byte_symbols())}
            ends = tokenizer.word_end
            entries = {i: s if s in tokenizer.special else s.removesuffix(ends) for i, s in entries.items()}
            closing = {i for s, i in tokenizer.vocabulary.items() if s.endswith(ends)}
            self.bytes = [b"".join(value.get(c, b"") for c in entries.get(i, "")) + b" " * (i in closing)
                          for i in range(max(entries) + 1)]
        else:
            self.bytes = [entries.get(i, "").encode() for i in range(max(entries) + 1)]
        self.reset()

    def reset(self) -> None:
        self.begun = False
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        """Text that the ids complete."""
        lead = self.between if self.begun else b""
        data = self.between.join([self.bytes[i] for i in ids])
        self.begun = self.begun or bool(data)
        return self.characters.decode(lead + data if data else b"")

    def finish(self) -> str:
        """What is left of an unfinished character; the next ids begin a new text."""
        rest = self.characters.decode(b"", True)
        self.reset()
        return rest


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: WordTokenizer) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer)
    for batch in batches:
        for run in text.runs(batch.column(1)):
            own = batch.slice(run.first, run.last - run.first)
            ids = [encoder.encode(value) for value in own.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            yield pa.RecordBatch.from_arrays(
                [own.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                         pa.array(np.frombuffer(b"".join(ids), np.int32)))],
                names=["id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer: WordTokenizer, plain: bool) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(tokenizer, plain)
    for whole in batches:
        for at in range(0, len(whole), 256):
            batch = whole.slice(at, 256)
            texts = []
            for ids in batch.column(1):
                values = ids.values.to_numpy() if ids.is_valid else []
                parts = [decoder.feed(values[i:i + 65536].tolist()) for i in range(0, len(values), 65536)]
                texts.append("".join(parts) + decoder.finish())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["id", "ids", "decoded"])


def encode(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of each whole text, as ``ids``.

    Special tokens that stand in a text become their ids; none are added. Null
    and empty texts have no ids. Returns a row per input row, with its id.
    """
    ship(text, __name__)
    tokenizer = shared_value(documents.sparkSession, WordTokenizer(tokenizer_file))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _encoded(batches, tokenizer()), f"id {kind}, ids ARRAY<INT>"
                           ).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokenizer_file: str, id_column: str = "doc_id", *, plain: bool = False) -> DataFrame:
    """The text of each row's ``ids``, as ``decoded`` beside them; null or no ids give an empty text."""
    ship(text, __name__)
    tokenizer = shared_value(encoded.sparkSession, WordTokenizer(tokenizer_file))
    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _decoded(batches, tokenizer(), plain),
                           f"id {kind}, ids ARRAY<INT>, decoded STRING").withColumnRenamed("id", id_column)
