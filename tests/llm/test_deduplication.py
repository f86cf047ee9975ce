"""Near-duplicate groups and line removal against brute-force versions."""

import random

import xxhash
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.line_dedup import remove_repeated_lines
from tidepool.llm.simhash import near_duplicate_groups, near_links, text_fingerprint


def groups_of(nodes, linked):
    """Smallest member reachable from each node, by repeated passes over all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_counts_bits_of_all_shingles():
    def slow(text):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ["", " \n", "one", "One two", "a b c d a b c É é", "x " * 70_000]:
        assert text_fingerprint(text) == slow(text)
    assert text_fingerprint(None) == 0


def test_links_connect_the_same_groups_with_and_without_crowded_keys(spark):
    random.seed(5)
    values = set()
    for _ in range(12):
        value = random.getrandbits(64)
        for _ in range(9):
            values.add(value)
            for _ in range(random.choice([1, 2, 2, 3])):
                value ^= 1 << random.randrange(64)
    want = groups_of([signed(v) for v in values], lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    table = spark.createDataFrame([(v,) for v in want], "fp long")
    for key_size in (1000, 1):
        found = {r.node: r.root for r in connected_components(near_links(table, pairwise_key_size=key_size)).collect()}
        assert {v: found.get(v, v) for v in want} == want


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(100, 100 + i) for i in range(1, 60)]
    odd = [(7, 7), (None, 3), (3, None), (0, 1)]
    links = spark.createDataFrame(chain + hub + odd, "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 60)}}
    assert connected_components(links.limit(0)).count() == 0


def test_copies_empty_texts_and_repeated_rows_share_groups(documents):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(5, text), (3, text.upper()), (3, text.upper()), (9, None), (8, " "), (None, ""), (1, "something else entirely")]
    found = near_duplicate_groups(documents(rows)).collect()
    assert sorted((r.id or -1, r.component_id) for r in found) == [(-1, 8), (1, 1), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert near_duplicate_groups(documents([])).count() == 0


def brute_force_lines(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = text.split("\n")
        covered = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if any(line.strip() for line in window):
                if window in seen:
                    covered |= {i, i + 1, i + 2}
                seen.add(window)
        out[doc] = "\n".join(line for i, line in enumerate(lines) if i not in covered)
    return out


def test_later_windows_of_lines_are_removed(documents):
    random.seed(3)
    rows = [(i, "\n".join(random.choice("abcde ") for _ in range(random.randrange(40)))) for i in range(60)]
    found = remove_repeated_lines(documents(rows))
    assert {r.doc_id: r.text for r in found.collect()} == brute_force_lines(rows)
    assert found.columns == ["doc_id", "text", "kept", "n_lines", "n_removed"]


def test_passages_inside_paragraphs_are_removed(documents):
    passage = "The ferry leaves at seven in the morning, calls at both islands, and is back by noon. Tickets are sold on board."
    rows = [
        (1, f"We asked at the harbour {passage} That was all"),
        (2, f"A note from the inn: {passage} See you there, yes, no, so."),
        (3, "Well, yes, no, so. A short phrase, yes, no, so."),
    ]
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents(rows)).collect()}
    assert found == {**dict(rows), 2: "A note from the inn: The ferry leaves at seven in the morning, See you there, yes, no, so."}


def test_repeated_lists_and_passages_of_other_scripts_are_removed(documents):
    tags = ", ".join(f"tag{i}" for i in range(60)) + ", "
    chinese = "渡轮早上七点出发，途经两个岛屿，中午之前返回。船票在船上出售，儿童可以免费乘坐。"
    rows = [(1, f"Seen here, {tags}and more"), (2, f"Other words, {tags}but not these"), (3, f"我们问过。{chinese}就是这样"), (4, f"旅馆的便条：{chinese}再见")]
    found = {r.doc_id: r for r in remove_repeated_lines(documents(rows)).collect()}
    assert {i: r.text for i, r in found.items()} == {**dict(rows), 2: "Other words, but not these", 4: "旅馆的便条：再见"}
    assert (found[2].n_lines, found[2].n_removed, found[4].n_lines, found[4].n_removed) == (62, 60, 7, 5)


def test_line_removal_keeps_odd_rows(documents):
    rows = [(None, "a\nb\nc\nz"), (2, "a\nb\nc"), (2, "a\nb\nc"), (3, None), (4, ""), (5, "\n\n\n\n"), (6, "a\nb")]
    found = remove_repeated_lines(documents(rows)).select("doc_id", "text").collect()
    key = lambda r: (r[0] or -1, r[1] or "")
    want = [(None, "a\nb\nc\nz"), (2, ""), (2, ""), (3, None), (4, ""), (5, "\n\n\n\n"), (6, "a\nb")]
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)
    assert remove_repeated_lines(documents([])).count() == 0
