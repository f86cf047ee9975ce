"""All stages of the corpus pipeline over small tables.  All texts are made up for the tests."""

import random
from hashlib import sha256

from tokenizers import Tokenizer

import corpus_pipeline
from tidepool.llm.bpe import default_tokenizer

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
QUESTION = "A baker sells 12 loaves on Monday and twice as many on every later day of the week; how many loaves is that in total?"


def prose(seed, words=120):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghijklmnop", k=chance.randint(3, 8))) for _ in range(words))


def write(spark, folder, **rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    passage = ".\n".join(prose(f"passage {i}", 25) for i in range(4))
    long = "\n".join(prose(f"line {i}", 6) for i in range(5000))
    texts = {
        1: prose(1), 2: prose(1), 3: f"{prose(3)}.\n{passage}", 4: f"{prose(4)}.\n{passage}", 5: f"{prose(5)} {QUESTION} {prose(6)}",
        6: "too short", 7: None, 8: "", 9: "again and again " * 60, 10: long,
    }
    folder = write(spark, tmp_path, documents=[(i, t, "en", "web", len(t or "")) for i, t in texts.items()], benchmark=[(1, QUESTION), (2, None)])
    kept = {}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns or number == 4
    assert set(kept["quality rules"]) == {1, 2, 3, 4, 5, 10}
    shortened = kept["line dedup"]
    assert passage in shortened[3].text and passage not in shortened[4].text and shortened[4].text.startswith(prose(4))
    assert shortened[10].text == long and shortened[4].n_chars == len(shortened[4].text)
    assert set(kept["simhash near-dedup"]) == {1, 3, 4, 5, 10}
    assert set(kept["benchmark decontamination"]) == set(kept["bpe encoding"]) == {1, 3, 4, 10}
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = tokenizer.encode(prose(1), add_special_tokens=False).ids
    assert kept["bpe encoding"][1].decoded_sha256 == sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path)).count() == 0
