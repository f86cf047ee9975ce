"""BPE encoding and decoding of whole texts with a public tokenizer file.

A long text is cut into pieces that are encoded in parallel and joined again in pairs, up a tree.  Around
each join a window of text is encoded anew and grows until it agrees with both sides on two neighbouring
tokens.  A sequence of BPE tokens is the encoding of its text when all neighbours are, so the joined tokens
are exactly those of the whole text.  Texts of common length are encoded in one go.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Longer texts are cut into pieces of this many characters.
PIECE_CHARS = 1 << 16
FIRST_WINDOW = 64
_KNOWN_WORDS = 150_000
_TEXTS_AT_ONCE = 256


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache(maxsize=2)
def load_tokenizer(description: bytes) -> Tokenizer:
    """The tokenizer of a JSON description, without truncation and padding; kept by each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    tokenizer = Tokenizer.from_buffer(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether white space only separates words, so that each word has the same tokens in any text."""
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    special = any(" " in t.content or "\n" in t.content or t.lstrip or t.rstrip or t.single_word
                  for t in tokenizer.get_added_tokens_decoder().values())
    return not special and not encode(" \n ") and encode("one\n two") == encode("one") + encode("two")


# Latin letters up to here have one form under NFC normalisation and lower-case letter by letter.
_LAST_LATIN = "\u024f"
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# How byte-level models write bytes as characters: printable ones as themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def latin_stem(word: str) -> tuple[str, str] | None:
    """A word of Latin letters as the model sees it, and the punctuation behind it; None for other words."""
    stem = word.rstrip(_PUNCTUATION)
    lower = stem.lower()
    if not (stem.isalpha() and lower.isalpha() and max(stem) <= _LAST_LATIN):
        return None
    if not lower.isascii():
        lower = lower.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
    return lower, word[len(stem) :]


class WordTokens(dict):
    """Token ids of words as bytes, for tokenizers that split at spaces; forgotten when they grow too many.

    Most rare words are Latin letters with punctuation behind them.  Where ``stems`` holds for the tokenizer,
    its model encodes the letters directly, which gives the same ids in a fraction of the time.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        letters = [chr(c) for c in range(ord(_LAST_LATIN) + 1) if latin_stem(chr(c))]
        samples = ["".join(letters[i : i + 5]) + tail for i in range(0, len(letters), 3) for tail in ("", ".", "!!", "(#")]
        self.stems = all(self._by_stem(w) == self._whole([w])[0] for w in [*letters, *samples] if latin_stem(w))

    def _whole(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(words, add_special_tokens=False)
        return [np.array(f.ids, np.int32).tobytes() for f in found]

    def _by_stem(self, word: str) -> bytes | None:
        parts = latin_stem(word)
        if parts is None:
            return None
        stem, tail = parts
        if tail and tail not in self:
            self[tail] = self._whole([tail])[0]
        ids = np.array([token.id for token in self.model.tokenize(stem)], np.int32).tobytes()
        return ids + self[tail] if tail else ids

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self) > _KNOWN_WORDS:
            self.clear()
            self[""] = b""
        new = set().union(*split).difference(self)
        if self.stems:
            self.update({word: ids for word in new if (ids := self._by_stem(word)) is not None})
        rest = [word for word in new if word not in self]
        self.update(zip(rest, self._whole(rest), strict=True))
        return [b"".join(map(self.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_tokens(description: bytes) -> WordTokens | None:
    """Remembered words of a tokenizer that splits at spaces; they outlive a task in its Python worker."""
    tokenizer = load_tokenizer(description)
    return WordTokens(tokenizer) if splits_at_spaces(tokenizer) else None


@dataclass
class Encoded:
    """A text with its tokens: rows of id, first and last character."""

    text: str
    tokens: np.ndarray

    @classmethod
    def of(cls, text: str, tokenizer: Tokenizer) -> Encoded:
        found = tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(found.offsets, np.int64).reshape(-1, 2)
        return cls(text, np.column_stack([np.array(found.ids, np.int64), spans]))


def _agreement(tokens: np.ndarray, window: np.ndarray, last: bool) -> tuple[int, int] | None:
    """Places in both sequences of the first or last pair of neighbouring tokens that they share."""
    pairs = {(*a, *b): i for i, (a, b) in enumerate(zip(tokens[:-1].tolist(), tokens[1:].tolist(), strict=True))}
    own = [(*a, *b) for a, b in zip(window[:-1].tolist(), window[1:].tolist(), strict=True)]
    for place in reversed(range(len(own))) if last else range(len(own)):
        if own[place] in pairs:
            return pairs[own[place]], place
    return None


def join_encoded(left: Encoded, right: Encoded, tokenizer: Tokenizer) -> Encoded:
    """The encoding of both texts in a row."""
    text, cut, size = left.text + right.text, len(left.text), FIRST_WINDOW
    after = right.tokens + np.array([0, cut, cut])
    while True:
        start, end = max(0, cut - size), min(len(text), cut + size)
        window = Encoded.of(text[start:end], tokenizer).tokens + np.array([0, start, start])
        near = left.tokens[np.searchsorted(left.tokens[:, 1], start) :]
        far = after[: np.searchsorted(after[:, 2], end, side="right")]
        before = (-1, -1) if start == 0 else _agreement(near, window, last=False)
        behind = (len(far) - 1, len(window) - 1) if end == len(text) else _agreement(far, window, last=True)
        if before and behind and before[1] <= behind[1]:
            kept = 0 if start == 0 else len(left.tokens) - len(near) + before[0] + 1
            return Encoded(text, np.concatenate([left.tokens[:kept], window[before[1] + 1 : behind[1] + 1], after[behind[0] + 1 :]]))
        size *= 4


def join_all(pieces: list[Encoded], tokenizer: Tokenizer) -> Encoded:
    """Neighbours are joined in pairs until one encoding is left."""
    while len(pieces) > 1:
        pairs = [join_encoded(a, b, tokenizer) for a, b in zip(pieces[::2], pieces[1::2], strict=False)]
        pieces = pairs + pieces[len(pairs) * 2 :]
    return pieces[0]


def _encode_whole(rows: DataFrame, description: Broadcast) -> DataFrame:
    """``_row, ids`` for ``_row, _text``, encoding each text in one go."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, words = load_tokenizer(description.value), word_tokens(description.value)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                texts = [text or "" for text in part.column("_text").to_pylist()]
                if words is not None:
                    ids = words.encode(texts)
                else:
                    found = tokenizer.encode_batch(texts, add_special_tokens=False)
                    ids = [np.array(e.ids, np.int32).tobytes() for e in found]
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends), values)
                yield pa.RecordBatch.from_arrays([part.column("_row"), lists], ["_row", "ids"])

    schema = rows.select("_row", F.array().cast("array<int>").alias("ids")).schema
    return rows.select("_row", "_text").mapInArrow(encode, schema)


def _encode_long(texts: DataFrame, description: Broadcast, piece_chars: int) -> DataFrame:
    """``_text_id, ids`` for distinct long texts: pieces are encoded where they land, then joined per text."""

    @F.pandas_udf("array<int>")
    def encode_piece(pieces: pd.Series) -> pd.Series:
        tokenizer = load_tokenizer(description.value)
        return pd.Series([Encoded.of(piece, tokenizer).tokens.astype(np.int32).ravel() for piece in pieces])

    def join_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
        tokenizer = load_tokenizer(description.value)
        pieces = pieces.sort_values("number")
        encoded = [
            Encoded(text, np.asarray(tokens, np.int64).reshape(-1, 3))
            for text, tokens in zip(pieces["piece"], pieces["tokens"], strict=True)
        ]
        ids = join_all(encoded, tokenizer).tokens[:, 0].astype(np.int32)
        return pd.DataFrame({"_text_id": [pieces["_text_id"].iloc[0]], "ids": [ids]})

    count = F.ceil(F.length("_text") / F.lit(piece_chars)).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.struct(i.alias("number"), F.substring("_text", i * piece_chars + 1, F.lit(piece_chars)).alias("piece")),
    )
    rows = texts.select("_text_id", F.explode(pieces).alias("p")).select("_text_id", "p.*")
    rows = rows.repartition("_text_id", "number").withColumn("tokens", encode_piece("piece"))
    return rows.groupBy("_text_id").applyInPandas(join_pieces, "_text_id string, ids array<int>")


def encode_texts(
    rows: DataFrame, text_column: str = "text", tokenizer_file: str | None = None, piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """``rows`` with ``ids`` (array of int) in place of the text column.

    The ids are those that the tokenizer gives for the whole text without adding special tokens.  Null and
    empty texts have no ids.  Repeated rows are kept.  Another column named ``ids`` is replaced.
    """
    spark = rows.sparkSession
    with open(tokenizer_file or default_tokenizer(), "rb") as file:
        description = spark.sparkContext.broadcast(file.read())
    carried = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rows.columns if c not in (text_column, "ids")])
    texts = rows.select(carried.alias("_row"), F.col(text_column).alias("_text"))
    is_long = F.coalesce(F.length("_text"), F.lit(0)) > piece_chars
    short = _encode_whole(texts.filter(~is_long), description)
    long = texts.filter(is_long).withColumn("_text_id", F.sha2("_text", 256))
    encoded = _encode_long(long.select("_text_id", "_text").dropDuplicates(["_text_id"]), description, piece_chars)
    return short.union(long.select("_row", "_text_id").join(encoded, "_text_id").select("_row", "ids")).select("_row.*", "ids").drop("_")


def decode_ids(rows: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``rows`` with ``text``, decoded from ``ids`` with special tokens kept; null ids give an empty text."""
    with open(tokenizer_file or default_tokenizer(), "rb") as file:
        description = rows.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        tokenizer, texts = load_tokenizer(description.value), []
        for start in range(0, len(ids), _TEXTS_AT_ONCE):
            part = [[] if i is None else i.tolist() for i in ids.iloc[start : start + _TEXTS_AT_ONCE]]
            texts += tokenizer.decode_batch(part, skip_special_tokens=False)
        return pd.Series(texts, dtype=object)

    return rows.withColumn("text", decode("ids"))


def token_digests(rows: DataFrame) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    return decode_ids(encode_texts(rows)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return token_digests(read_table(spark, data_dir, "documents").select("doc_id", "text"))
