"""Byte-pair encoding and decoding as a stream with bounded lookahead.

Text is normalised and split into pieces that merges never cross.
The lookahead is the length of the longest entry the merge list can build. A
piece within it is merged at once. Longer pieces are read letter by letter. Two
neighbouring tokens agree if the merge list, applied to their joint text, gives
them back. The encoding of every prefix ends in one entry that agrees with the
encoding before it, so each position needs one link back. No entry is longer than the lookahead, hence only the last ``lookahead`` positions
can still be continued. Tokens on which the links of all those positions agree
can no longer change and are emitted, which keeps memory constant however long
a piece is. Decoding pushes token bytes through an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tillroll.llm.common import documents, in_slices, tokenizer_file

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
PIECES = regex.compile(r"\p{L}+|\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\p{White_Space}\p{L}\p{N}]+")
#: Encoded pieces per generation, and token pairs, remembered per Python worker.
REMEMBERED = 200_000
#: Pieces, letters or tokens handled at a time, which bounds memory on very long texts and pieces.
AT_ONCE = 2_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else the next letter from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class Remembered(dict):
    """Results of a function of one text, of which the ones used lately are kept.

    Two generations of at most ``REMEMBERED`` entries bound memory: when the
    younger is full it replaces the older, and entries found there move up.
    """

    def __init__(self, function: Callable[[str], str]):
        super().__init__()
        self.function = function
        self.older: dict[str, str] = {}

    def __missing__(self, text: str) -> str:
        found = self.older.get(text) or self.function(text)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[text] = found
        return found


class Codec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.ids: dict[str, int] = stored["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(stored["model"]["merges"])}
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.letters = byte_letters()
        self.bytes = {letter: byte for byte, letter in enumerate(self.letters)}
        self.names = {number: token for token, number in (self.ids | self.special).items()}
        self.named = {str(number): token for number, token in self.names.items()}
        self.lookahead = max(len(token.removesuffix(WORD_END)) for token in self.ids)
        self.agreeing: dict[tuple[str, str], bool] = {}
        self.pieces = Remembered(self.encode_piece)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the earliest merge of the list, leftmost first, until none applies."""
        symbols, none = list(symbols), len(self.ranks)
        pairs = [self.ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
        while pairs and (best := min(pairs)) < none:
            at = pairs.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = self.ranks.get((symbols[at - 1], symbols[at]), none)
            if at < len(pairs):
                pairs[at] = self.ranks.get((symbols[at], symbols[at + 1]), none)
        return symbols

    def agree(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are when their text is encoded together."""
        if (left, right) not in self.agreeing:
            if len(self.agreeing) >= REMEMBERED:
                self.agreeing.clear()
            ending = WORD_END if right.endswith(WORD_END) else ""
            letters = [*left, *right.removesuffix(WORD_END)]
            letters[-1] += ending
            self.agreeing[left, right] = self.merge(letters) == [left, right]
        return self.agreeing[left, right]

    def stream(self, letters: Iterable[str]) -> Iterator[str]:
        """Tokens of one piece, each emitted as soon as later letters cannot change it."""
        links: dict[int, tuple[str, int]] = {}
        window, emitted, size = "", 0, 0
        source = iter(letters)
        letter = next(source, None)
        while letter is not None:
            following = next(source, None)
            size += 1
            window = (window + letter)[-self.lookahead:]
            for length in range(1, min(len(window), size - emitted) + 1):
                token = window[-length:] + ("" if following else WORD_END)
                before = size - length
                if token in self.ids and (before == emitted == 0 or before == emitted and self.agree(links[before][0], token)
                                          or before in links and before > emitted and self.agree(links[before][0], token)):
                    links[size] = token, before
                    break
            if size - emitted >= 4 * self.lookahead and following:
                shared = set(self._path(links, size, emitted))
                for end in range(size - self.lookahead + 1, size):
                    if end in links:
                        shared &= set(self._path(links, end, emitted))
                stable = max(shared, default=emitted)
                yield from (links[end][0] for end in reversed(self._path(links, stable, emitted)))
                emitted = stable
                links = {end: link for end, link in links.items() if end >= emitted}
            letter = following
        yield from (links[end][0] for end in reversed(self._path(links, size, emitted)))

    @staticmethod
    def _path(links: dict[int, tuple[str, int]], end: int, emitted: int) -> list[int]:
        path = []
        while end > emitted:
            path.append(end)
            end = links[end][1]
        return path

    def encode_piece(self, piece: str) -> str:
        """Ids of a piece, as decimal numbers joined by spaces."""
        letters = [self.letters[byte] for byte in piece.encode()]
        if len(letters) > self.lookahead:
            return " ".join(str(self.ids[token]) for token in self.stream(letters))
        letters[-1] += WORD_END
        return " ".join([str(self.ids[token]) for token in self.merge(letters)])

    def encode(self, text: str | None) -> Iterator[str]:
        """Ids of a text as decimal numbers joined by spaces, some at a time.

        Special tokens written out in the text count as themselves.
        """
        for part in self.specials.split(text or "") if self.specials else [text or ""]:
            if part in self.special:
                yield str(self.special[part])
                continue
            # capital sigma has one lower case here, wherever it stands in a word
            found = PIECES.finditer(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            while pieces := [match[0] for match in islice(found, AT_ONCE)]:
                if max(map(len, pieces)) <= AT_ONCE:
                    yield " ".join(map(self.pieces.__getitem__, pieces))
                    continue
                for piece in pieces:
                    tokens = self.stream(self.letters[byte] for i in range(0, len(piece), AT_ONCE) for byte in piece[i:i + AT_ONCE].encode())
                    while some := [str(self.ids[token]) for token in islice(tokens, AT_ONCE)]:
                        yield " ".join(some)

    def decode_joined(self, ids: Iterable[str]) -> Iterator[str]:
        """Text of a stream of ids, given as ``encode`` gives them, with a space between tokens.

        This is the text of vocabularies whose file names no decoder.
        """
        space = ""
        for some in ids:
            yield space + " ".join(map(self.named.__getitem__, some.split(" ")))
            space = " "

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text of a stream of ids, piece by piece; a space follows each word."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for number in ids:
            token = self.names[number]
            if number in self.special.values():
                yield decoder.decode(b"", final=True) + token
                continue
            text = decoder.decode(bytes(self.bytes[letter] for letter in token.removesuffix(WORD_END)))
            yield text + " " if token.endswith(WORD_END) else text
        yield decoder.decode(b"", final=True)


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """The codec of a vocabulary file, read once per process."""
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def digests(own: Codec, text: str | None) -> tuple[int, str, str]:
    """Number of tokens of a text, and SHA-256 of its ids and of the text decoded from them."""
    sent, got, size = sha256(), sha256(), 0

    def passing() -> Iterator[str]:
        nonlocal size
        for ids in own.encode(text):
            sent.update((" " + ids if size else ids).encode())
            size += ids.count(" ") + 1
            yield ids

    for part in own.decode_joined(passing()):
        got.update(part.encode())
    return size, sent.hexdigest(), got.hexdigest()


def encode_digests(docs: DataFrame, path: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document. A null text is empty."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(path)
        for batch in batches:
            frame = pd.DataFrame([digests(own, text) for text in batch["text"]], columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            frame.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield frame

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenize(docs: DataFrame, path: str) -> DataFrame:
    """Every row with ``token_ids`` in place of its ``text``; a null text has none."""
    others = [field for field in docs.schema if field.name != "text"]
    names = [field.name for field in others]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in in_slices(batches):
            ids = [np.array(" ".join(own.encode(text)).split(), dtype=np.int32) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(ids, pa.list_(pa.int32()))], names=[*names, "token_ids"])

    return docs.mapInArrow(encode, StructType([*others, StructField("token_ids", ArrayType(IntegerType()))]))


def encoded_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Byte-pair encoding of every stored document; ``folder`` holds the vocabulary, by default TOKENIZER_DIR."""
    return encode_digests(documents(spark, root), tokenizer_file(VOCABULARY, folder))
