"""Token alignment against encoding whole texts and comparing all token ends."""

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidepool.llm import token_alignment
from tidepool.llm.token_alignment import align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (token_alignment.BYTE_LEVEL_FILE, token_alignment.SENTENCEPIECE_FILE)]
TEXTS = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a\nb", "a \n b", "a\n\n  b\t", "Tide pools aren't tidy!", "naïve café — œuvre",
    "茶を飲む。 海の 生き物", "🦀🦀 crab🦀 \U0001f9ff x", "ẞtraße İstanbul", "<|endoftext|> <s> </s> <unk> <0x0A>", "half▁way", "▁", "ﬁne ½ ①",
    "a\x1cb !\x1c? \x85 x\x85 y", "non breaking   x　 y", "CR\r\nLF;\r\n  end", "é ́", "\x00 \x01x", "1234567 12,345.67 3.14", "don't 'll 's",
    "tide " * 3000, "x" * 3000, "Ends with spaces   ",
]


def whole_texts(texts):
    """What both tokenizers make of each text as a whole."""
    left, right = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    left.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    rows, counts = [], Counter()
    for text in texts:
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in left.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        links = [(x, y) for x, p in zip(a, a_ends) for y, q in zip(b, b_ends) if p == q] if len(text) < 2000 else [
            (a[a_ends.index(e)], b[b_ends.index(e)]) for e in sorted(set(a_ends) & set(b_ends))
        ]
        groups, start = [], 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            inside = lambda ids, ends: ",".join(str(i) for i, e in zip(ids, ends) if start < e <= cut)
            groups.append(f"{inside(a, a_ends)}|{inside(b, b_ends)}")
            start = cut
        rows.append((a, b, groups, links))
        counts.update(links)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for a, b, groups, links in rows
    ]


@pytest.mark.parametrize("frequent_pairs", [token_alignment.FREQUENT_PAIRS, 20])
def test_equals_whole_texts(spark, frequent_pairs):
    texts = TEXTS + TEXTS[10:14]
    # The columns "links" and "n_a" are named like columns of the calculation.
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, links string, n_a string")
    found = align_tokens(table, *FILES, frequent_pairs=frequent_pairs).orderBy("doc_id").collect()
    assert [r.links for r in found] == ["x"] * len(texts)
    for text, row, want in zip(texts, found, whole_texts(texts), strict=True):
        assert tuple(row[2:]) == want, text


def test_long_texts_are_cut_at_spaces(monkeypatch):
    monkeypatch.setattr(token_alignment, "_PART_CHARS", 5)
    models = [open(path, "rb").read() for path in FILES]
    words = token_alignment.aligned_words(*models)
    for text in filter(None, TEXTS):
        parts = words.align(text)
        monkeypatch.setattr(token_alignment, "_PART_CHARS", 1 << 20)
        assert words.align(text) == parts, text
        monkeypatch.setattr(token_alignment, "_PART_CHARS", 5)


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
