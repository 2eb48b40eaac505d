"""Pipeline stages on documents whose ids are missing or repeated; all texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string"


def words(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(['river', 'stone', 'lamp', 'paper'])}{rng.randrange(900)}" for _ in range(80))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, words(1)), (None, words(2)), (5, words(2)), (3, words(2)), (7, words(3)), (7, words(3)), (7, words(4)), (None, words(5)), (None, words(5))]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, words(1)), (3, words(2)), (7, words(3)), (7, words(4)), (None, words(5))], key=str)


def test_only_leaking_rows_go_whatever_their_id(spark, tmp_path):
    item = "Which river runs past the old stone market and under seven green lamps?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{words(1)} {item}"), (None, words(2)), (4, f"{item} {words(3)}"), (4, words(4))]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, DOCS), str(tmp_path))
    assert {tuple(r) for r in kept.collect()} == {(None, words(2)), (4, words(4))}


LINE = "A line of more than forty characters that many documents share."
CORPUS = "doc_id long, text string, lang string, source string, n_chars long, n_lines long"


def corpus_rows() -> list[tuple]:
    """Two languages, a shared line, copies, a missing and a blank text, and a text that holds a benchmark item."""
    english = [f"the river and the stone are in the house of the lamp {words(i)}\n{LINE}" for i in range(8)]
    french = [f"la pierre et la lampe sont dans la maison avec une {words(50 + i)}" for i in range(6)]
    texts = [(t, "en") for t in english] + [(t, "fr") for t in french] + [(french[0], "fr")] * 2
    texts += [(None, None), (" \n ", "en"), (f"the answer is {ITEM} {words(99)}", None)]
    return [(i, t, lang, "s", len(t or ""), 77) for i, (t, lang) in enumerate(texts)]


ITEM = "Which river runs past the old stone market and under seven green lamps?"


def write_corpus(spark, folder, rows):
    spark.createDataFrame(rows, CORPUS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rows = corpus_rows()
    write_corpus(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == [c.split()[0] for c in CORPUS.split(", ")] and {r.n_lines for r in docs.collect()} == {77}
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["language ID"]) == {r[0] for r in rows if r[1] and r[1].strip()}
    assert [i for i, t in kept["line dedup"].items() if LINE in t] == [7]
    assert set(kept["line dedup"]) - set(kept["near duplicates"]) == {14, 15}
    assert set(kept["near duplicates"]) - set(kept["benchmark decontamination"]) == {18}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept["benchmark decontamination"])


def test_an_empty_corpus_packs_to_nothing(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
