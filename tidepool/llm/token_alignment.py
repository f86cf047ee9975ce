"""Alignment of the tokens that two tokenizers make of one text.

The first tokenizer is byte-level BPE of the tokenizers library, the second a sentencepiece model.  Both give the
span of the text behind each token.  Spans are coarse: tokens that end inside a character share its span, so their
ends are counted in decoded bytes.  Where tokens of both end together, the text is cut into groups, and the two tokens
are linked.  Links are counted over the whole corpus, which tells the usual partner of a token from chance ones.

Neither tokenizer has a token that goes from a word into the space behind it, so each word with the space before it
is aligned on its own, and common words only once per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidepool.llm.storage import written
from tidepool.sources.tables import read_table

BYTE_LEVEL_FILE, SENTENCEPIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Linked pairs whose counts every task holds; all others are looked up by a join, which does not change the result.
FREQUENT_PAIRS = 1_000_000
_KNOWN_WORDS = 300_000
_TEXTS_AT_ONCE = 256
# Characters of a text that are split into words at once.
_PART_CHARS = 1 << 20

# White space in Unicode, as the byte-level tokenizer sees it.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = frozenset(re.findall(f"[{_WHITE}]", "".join(map(chr, range(0x3001)))))
_SPACES_IN_A_ROW = re.compile(f"[{_WHITE}] ")
_WORD_START = re.compile(f"(?<=[^{_WHITE}]) ")
# How byte-level models write bytes as characters: printable ones as themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def words_of(text: str) -> list[str]:
    """The text cut at every space behind a word, without those spaces."""
    if not _SPACES_IN_A_ROW.search(text) and text[:1] != " ":
        return text.split(" ")
    return _WORD_START.split(text)


def _numbers(count: int) -> np.ndarray:
    """Each number below ``count`` as text in one row of bytes, with zeros behind it and room for a mark."""
    digits = np.array([str(i) for i in range(count)], "S")
    return np.pad(digits.view(np.uint8).reshape(count, -1), ((0, 0), (0, 1)))


class Tokens:
    """Token ids of a text and the byte behind each.

    Spans are offsets in characters; ``starts`` tells the byte where each character starts.  A token ends with its
    span, unless the span has another length than the bytes that the token stands for: then the token ends inside a
    character, or holds a space that the text has not, and decoded bytes count.
    """

    def __init__(self, ids: list[int], spans: list[tuple[int, int]], starts: np.ndarray, sizes: np.ndarray):
        self.ids = np.array(ids, np.int64)
        spans = starts[np.array(spans, np.int64).reshape(-1, 2)]
        size = sizes[self.ids]
        self.ends = np.where(spans[:, 1] - spans[:, 0] == size, spans[:, 1], np.cumsum(size))


class AlignedWords(dict):
    """Per word: tokens of both sides, groups as text, and links as bytes; None where a tokenizer changes the word."""

    def __init__(self, byte_level: Tokenizer, sentencepiece: SentencePieceProcessor):
        super().__init__()
        self.left, self.right = byte_level, sentencepiece
        names = map(byte_level.id_to_token, range(byte_level.get_vocab_size()))
        pieces = map(sentencepiece.id_to_piece, range(sentencepiece.get_piece_size()))
        self.left_bytes = [bytes(_BYTES[c] for c in name if c in _BYTES) for name in names]
        self.right_bytes = [
            bytes([int(piece[3:5], 16)]) if sentencepiece.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.left_sizes, self.right_sizes = (np.array(list(map(len, table))) for table in (self.left_bytes, self.right_bytes))
        self.numbers = _numbers(max(len(self.left_bytes), len(self.right_bytes)))

    def add(self, words: list[str]) -> None:
        if len(self) > _KNOWN_WORDS:
            self.clear()
        new = [word for word in set(words) if word not in self]
        # White space at the end of a word would run into the next one.
        self._align([word for word in new if word and word[-1] not in _SPACES])
        for word in new:
            if word not in self:
                self._align([word])

    def _align(self, words: list[str]) -> None:
        """Encode the words as one text and cut its groups and links at their ends."""
        if not words:
            return
        text = " " + " ".join(words)
        data = text.encode()
        starts = np.arange(len(text) + 1)
        if len(data) > len(text):
            starts = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
        left, right = self.left.encode(text, add_special_tokens=False), self.right.encode(text[1:], return_type="offset_mapping")
        a, b = left.ids, right["ids"]
        spans = right["offsets"]
        if text == " ":  # sentencepiece has no token for a space that stands alone
            b, spans = [self.right.piece_to_id("▁")], [(0, 0)]
        if b"".join(map(self.left_bytes.__getitem__, a)) != data or b"".join(map(self.right_bytes.__getitem__, b)) != data:
            if len(words) == 1:
                self[words[0]] = None
            else:
                self._align(words[: len(words) // 2])
                self._align(words[len(words) // 2 :])
            return
        a, b = Tokens(a, left.offsets, starts, self.left_sizes), Tokens(b, spans, starts[1:], self.right_sizes)

        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a.ends), np.searchsorted(cuts, b.ends)
        a_last, b_last = cuts[a_group] == a.ends, cuts[b_group] == b.ends
        links = (a.ids[a_last] << 32 | b.ids[b_last]).tobytes()
        # Groups stand one behind the other, each with the tokens of both sides.
        rows = np.empty((len(a.ids) + len(b.ids), self.numbers.shape[1]), np.uint8)
        for side, places, mark, last in (
            (a, np.arange(len(a.ids)) + np.searchsorted(b_group, a_group), "|", a_last),
            (b, np.arange(len(b.ids)) + np.searchsorted(a_group, b_group, side="right"), ";", b_last),
        ):
            rows[places] = self.numbers[side.ids]
            rows[places, -1] = np.where(last, ord(mark), ord(","))
        written = rows != 0
        groups = rows[written].tobytes()

        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        n_a, n_b, n = (np.searchsorted(x, ends, side="right") for x in (a.ends, b.ends, cuts))
        letters = np.cumsum(written.sum(axis=1))[n_a + n_b - 1]
        before = (0, 0, 0, 0)
        for word, *now in zip(words, n_a.tolist(), n_b.tolist(), n.tolist(), letters.tolist(), strict=True):
            self[word] = (
                now[0] - before[0], now[1] - before[1], now[2] - before[2], groups[before[3] : now[3] - 1], links[8 * before[2] : 8 * now[2]]
            )
            before = now

    def align(self, text: str) -> tuple[int, int, int, str, bytes]:
        """Tokens of both sides, groups, digest of the groups, and links; zeros where a tokenizer changes the text."""
        found: list[tuple] = []
        start = 0
        while start < len(text):
            cut = _WORD_START.search(text, start + _PART_CHARS)
            end = cut.start() if cut else len(text)
            words = words_of(text[start:end])
            self.add(words)
            found += map(self.__getitem__, words)
            start = end + 1
            if cut and start == len(text):  # the space at the end is a word without letters
                self.add([""])
                found.append(self[""])
        if not found or None in found:
            return 0, 0, 0, "", b""
        a, b, n, groups, links = zip(*found, strict=True)
        return sum(a), sum(b), sum(n), sha256(b";".join(groups)).hexdigest(), b"".join(links)


@lru_cache(maxsize=1)
def aligned_words(byte_level: bytes, sentencepiece: bytes) -> AlignedWords:
    """The words of two tokenizer files; they outlive a task in its Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    left = Tokenizer.from_buffer(byte_level)
    left.no_truncation()
    left.no_padding()
    left.encode_special_tokens = True
    return AlignedWords(left, SentencePieceProcessor(model_proto=sentencepiece))


def aligned_texts(documents: DataFrame, byte_level_file: str, sentencepiece_file: str, text_column: str = "text") -> DataFrame:
    """``row, n_a, n_b, n_groups, groups_sha256, links``: the tokens of each text; ``row`` holds all other columns."""
    files = []
    for path in (byte_level_file, sentencepiece_file):
        with open(path, "rb") as file:
            files.append(file.read())
    models = documents.sparkSession.sparkContext.broadcast(files)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligned_words(*models.value)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(start, _TEXTS_AT_ONCE)
                texts = [text or "" for text in part.column("text").to_pylist()]
                *numbers, digests, links = zip(*map(words.align, texts), strict=True)
                ends = pa.array(np.cumsum([0, *(len(link) // 8 for link in links)], dtype=np.int32))
                values = pa.array(np.frombuffer(b"".join(links), np.int64))
                columns = [part.column("row"), *(pa.array(n, pa.int64()) for n in numbers), pa.array(digests), pa.ListArray.from_arrays(ends, values)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    carried = [F.col(f"`{c}`") for c in documents.columns if c != text_column]
    texts = documents.select(F.struct(F.lit(0).alias("_"), *carried).alias("row"), F.col(f"`{text_column}`").alias("text"))
    number = F.lit(None).cast("long")
    schema = texts.select(
        "row", number.alias("n_a"), number.alias("n_b"), number.alias("n_groups"), F.lit(None).cast("string").alias("groups_sha256"),
        F.lit(None).cast("array<long>").alias("links"),
    ).schema
    return texts.mapInArrow(align, schema)


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair, n, best``: how many links hold a pair, and whether its second token has no more frequent partner."""
    counts = written(links.groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "token-pairs")
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    # One row per token of the second vocabulary.
    most = counts.groupBy(second.alias("token")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), second == F.col("token")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(
    documents: DataFrame, byte_level_file: str, sentencepiece_file: str, text_column: str = "text", frequent_pairs: int = FREQUENT_PAIRS
) -> DataFrame:
    """``documents`` without the text, but with what both tokenizers make of it.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups and ``n_links`` the links between tokens that end
    together.  ``n_best`` counts links whose pair is the most frequent one of its second token in the corpus, ties
    included, and ``count_sum`` adds up how often the pairs of all links occur.  ``groups_sha256`` is the digest of
    the token ids by group.  The first tokenizer reads the text behind a space, as the second adds one.  Special
    tokens inside texts are plain text.  Nulls, empty texts and texts that a tokenizer does not keep byte for byte
    have no tokens: zeros and an empty digest.  Repeated rows are aligned alike, and all count.  Very long texts are
    split in parts at spaces.  Columns named like a result are replaced.
    """
    results = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    documents = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c not in results])
    aligned = aligned_texts(documents, byte_level_file, sentencepiece_file, text_column)
    aligned = written(aligned.withColumn("number", F.monotonically_increasing_id()), "aligned-tokens")
    links = aligned.select("number", F.explode("links").alias("pair"))
    counts = written(pair_counts(links), "token-pair-counts")
    frequent = counts
    rare = counts.count() > frequent_pairs
    if rare:
        frequent = written(counts.orderBy(F.desc("n"), "pair").limit(frequent_pairs), "frequent-token-pairs")
    frequent = F.broadcast(frequent)
    known = links.join(frequent, "pair")
    if rare:
        known = known.unionByName(links.join(frequent, "pair", "left_anti").join(counts, "pair"))
    sums = known.groupBy("number").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    found = aligned.withColumn("n_links", F.size("links").cast("long")).drop("links").join(sums, "number", "left")
    return found.select(
        "row.*", *[F.coalesce(c, F.lit(0)).alias(c) if c in ("n_best", "count_sum") else c for c in results]
    ).drop("_")


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of every document under both tokenizers."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return align_tokens(documents, os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, SENTENCEPIECE_FILE))
