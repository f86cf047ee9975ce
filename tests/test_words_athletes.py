import re
from collections import Counter, defaultdict

import pytest

from helpers import load_rows, rows_of
from tidepool.plans import athletes as A
from tidepool.plans import words as W

WS = re.compile(r"[\t\n\x0b\x0c\r\x1c-\x1f\x85   -     　 ]+")


@pytest.fixture(scope="module")
def lines(odd_dir):
    seen = {}
    for r in load_rows(odd_dir, "text_lines"):
        seen.setdefault((r["file_name"], r["line_no"]), r["line"])
    return sorted(seen.items())


def toks(line):
    return [t for t in WS.split(line) if t]


def test_tokens_and_counts(spark, odd_dir, lines):
    counts = Counter(t for _, line in lines for t in toks(line))
    top = rows_of(W.word_top_k(spark, odd_dir))
    exp = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    assert [(r["word"], r["count"]) for r in top] == exp
    assert [r["rank"] for r in top] == list(range(1, len(exp) + 1))


def test_unicode_spaces(spark):
    from pyspark.sql import functions as F

    from tidepool.functions.text import tokens

    # made-up line mixing tabs, no-break, em and ideographic spaces and separators
    text = " a\tb c d　e\x0bf\x1fg  h, H "
    got = spark.createDataFrame([(text,)], "line string").select(tokens(F.col("line")).alias("t")).first()["t"]
    assert got == ["a", "b", "c", "d", "e", "f", "g", "h,", "H"]


@pytest.mark.parametrize("block", [4096, 3])
def test_running_counts_and_changes(spark, odd_dir, lines, block):
    seen = Counter()
    exp, changes = {}, []
    for (f, n), line in lines:
        for pos, t in enumerate(toks(line)):
            seen[t] += 1
            exp[(f, n, pos)] = (t, seen[t])
            if seen[t] == 1:
                changes.append((f, n, pos, "INSERT", t, 1))
            else:
                changes += [(f, n, pos, "DELETE", t, seen[t] - 1), (f, n, pos, "INSERT", t, seen[t])]
    got = {(r["file_name"], r["line_no"], r["pos"]): (r["word"], r["count"]) for r in rows_of(W.word_running_counts(spark, odd_dir, block=block))}
    assert got == exp
    log = W.word_changes(W.read_lines(spark, odd_dir), block)
    assert sorted(tuple(r) for r in log.collect()) == sorted(changes)


def test_generated_counts(spark, odd_dir):
    rows = rows_of(W.generated_word_counts(spark, odd_dir, seed=3))
    assert sum(r["count"] for r in rows) == len(load_rows(odd_dir, "text_lines"))
    assert {r["word"] for r in rows} <= set(W.STREAM_WORDS)
    again = rows_of(W.generated_word_counts(spark, odd_dir, seed=3))
    assert sorted(map(str, rows)) == sorted(map(str, again))


@pytest.fixture(scope="module")
def roster(odd_dir):
    return load_rows(odd_dir, "athlete_roster")


def test_country_counts_and_delete(spark, odd_dir, roster):
    rows, ids = Counter(), defaultdict(set)
    for r in roster:
        rows[r["countryOfOriginCode"]] += 1
        if r["competitorId"] is not None:
            ids[r["countryOfOriginCode"]].add(r["competitorId"])
    got = {r["countryOfOriginCode"]: (r["rows"], r["athletes"]) for r in rows_of(A.athletes_country_counts(spark, odd_dir))}
    assert got == {k: (v, len(ids[k])) for k, v in rows.items()}
    kept = rows_of(A.athletes_delete_country(spark, odd_dir))
    assert len(kept) == sum(1 for r in roster if r["countryOfOriginCode"] != "FR")
    assert all(r["countryOfOriginCode"] != "FR" for r in kept)
    assert len(rows_of(A.athletes_first_rows(spark, odd_dir))) == min(10, len(roster))


def test_branch_merge_and_conflict(spark, odd_dir, roster, tmp_path):
    from pyspark.sql import functions as F

    from tidepool.tables.catalog import Catalog, MergeConflict

    n = len(roster)
    f = sum(1 for r in roster if r["countryOfOriginCode"] == "FR")
    got = rows_of(A.athletes_branch_delete_merge(spark, odd_dir))[0]
    assert (got["total_main"], got["total_branch"], got["total_main_before_merge"], got["total_main_after_merge"]) == (n, n - f, n, n - f)
    cat = Catalog(spark, str(tmp_path / "wh"))
    A.load_table(cat, A.roster(spark, odd_dir))
    assert not A.load_table(cat, A.roster(spark, odd_dir).limit(1))
    cat.create_branch("b", [A.TABLE])
    cat.delete_where(A.TABLE, F.col("gender") == "F", branch="b")
    cat.delete_where(A.TABLE, F.col("gender") == "M")
    with pytest.raises(MergeConflict):
        cat.merge_branch("b", [A.TABLE])


def test_partition_rewrite_keeps_values(spark, odd_dir, roster):
    exp = Counter((r["countryOfOriginCode"], None if r["firstName"] is None else r["firstName"][:1]) for r in roster)
    got = {(r["countryOfOriginCode"], r["name_prefix"]): r["rows"] for r in rows_of(A.athletes_partition_rewrite(spark, odd_dir))}
    assert got == dict(exp)
