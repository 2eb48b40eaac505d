"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waitlens.llm import decontamination, html_text, language, licenses, line_dedup, packing, quality, simhash, top_k, warc
from waitlens.llm.components import connected_components
from waitlens.llm.perfect_hash import PerfectHash

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, bucket string, n_lines int, score string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone lamp the of and window market sings green paper cold seven".split()) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Missing and empty texts, a repeated row, a very long text, copies, and columns whose names operators use."""
    long_line = "A line of more than forty characters that many documents share."
    texts = [None, "", "   ", "\n", "a", long_line, words(1, 30_000), "é ß 漢字 ̀ <|endoftext|>  x   y \t\n z ", "1234 --- !!"]
    texts += [f"{words(i, 40)}\n {long_line.upper()}\t\n{words(i + 50, 9)}" for i in range(6)] + [words(3, 60)] * 4 + [words(3, 59) + " end"]
    rows = [(i, t, "b", 1, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, words(4, 50), None, None, None)], DOCS).repartition(3).cache()


def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_places_every_token_once(spark, odd_docs):
    placed = packing.pack_documents(odd_docs, VOCABULARY, capacity=64, keep_ids=True).toPandas()
    coder, expected = Tokenizer.from_file(VOCABULARY), defaultdict(int)
    for r in odd_docs.collect():
        expected[(r.doc_id, tuple(coder.encode(r.text or "", add_special_tokens=False).ids + [2]))] += 1
    got = defaultdict(list)
    for r in placed.dropna(subset="doc_id").sort_values(["doc_id", "start"]).itertuples():
        got[r.doc_id] += list(r.ids)
    for (doc_id, ids), n in expected.items():
        if doc_id is not None and n == 1:
            assert got[doc_id] == list(ids)
    ordered = placed.sort_values(["sequence_id", "offset"])
    ends = (ordered.offset + ordered.length).to_numpy()
    assert all((ordered.offset.to_numpy()[1:] == ends[:-1]) | (ordered.offset.to_numpy()[1:] == 0)) and ends.max() <= 64
    assert placed.sequence_id.nunique() <= placed.length.sum() / 64 * 1.1 + 1
    full = packing.sequences(packing.pack_documents(odd_docs, VOCABULARY, 64, keep_ids=True)).select(F.sum(F.size("ids"))).first()[0]
    assert full == placed.length.sum()
    assert packing.pack_documents(no_docs(spark), VOCABULARY).count() == 0


def test_long_white_space_is_tokenized(spark):
    texts = ["a" + " " * 1_100_000 + "b", "\n" * 1_100_000]
    got = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY)
    coder = Tokenizer.from_file(VOCABULARY)
    expected = {i: len(coder.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert {r.doc_id: r.n for r in got.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()} == expected


def test_a_row_landed_many_times_fills_no_bucket(spark):
    line = "A line of more than forty characters that is landed again and again."
    docs = spark.range(3_000).selectExpr("5L as doc_id", f"'{line}' as text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    got = line_dedup.drop_repeated_lines(docs, bucket_chars=20_000).withColumn("part", F.spark_partition_id())
    largest = got.groupBy("part").count().agg(F.max("count")).first()[0]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert largest < 1_500
    assert got.where(F.col("text") == line).count() == 3_000


def test_line_dedup_matches_brute_force(spark, odd_docs):
    rows = odd_docs.where("doc_id is not null").distinct()
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower().decode()
    holders = defaultdict(set)
    for r in rows.collect():
        for line in (r.text or "").split("\n"):
            holders[key(line)].add(r.doc_id)
    stays = lambda line, d: len(key(line)) < 40 or len(holders[key(line)]) < 5 or d == max(holders[key(line)])
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(rows, bucket_chars=5_000).collect()}
    assert sum(r.n_dropped for r in got.values()) == 6
    for r in rows.collect():
        lines = (r.text or "").split("\n")
        assert (got[r.doc_id].text or "") == "\n".join(line for line in lines if stays(line, r.doc_id))
        assert (got[r.doc_id].n_lines, got[r.doc_id].bucket) == (len(lines), "b")
    assert line_dedup.drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert line_dedup.drop_repeated_lines(no_docs(spark)).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    keys[0, :100] = 7  # equal first halves
    assert sorted(PerfectHash(*keys).number(*keys)) == list(range(5000))


def test_near_duplicates_match_brute_force(spark, odd_docs):
    rng = random.Random(2)
    base = words(9, 200).split()
    near = [(100 + i, " ".join(w if rng.random() > 0.01 else "changed" for w in base)) for i in range(60)]
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").distinct().union(spark.createDataFrame(near, "doc_id long, text string"))
    got = simhash.near_duplicates(docs, 4, 4).toPandas()
    prints = np.array([int(x, 16) for x in got.fingerprint], dtype=np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints) <= 4
    ids, before = got.doc_id.to_numpy(), None
    while before is None or (ids != before).any():
        before, ids = ids, np.array([ids[row].min() for row in close])
    assert (ids == got.component_id).all()
    assert simhash.near_duplicates(no_docs(spark)).count() == 0


def test_large_fingerprint_groups_are_dealt_in_blocks(spark):
    rng = np.random.default_rng(3)
    prints = sorted({int(5 ^ (1 << int(a)) ^ (1 << int(b))) for a, b in rng.integers(0, 62, (300, 2))})
    fps = spark.createDataFrame([(p,) for p in prints], "fp long")
    assert connected_components(simhash.fingerprint_links(fps, 4, most_per_key=20)).count() == len(prints) - 1


def test_languages(spark, odd_docs):
    english, french = "the cat and the dog of that house with this", "le chat et les chiens de cette maison avec une"
    docs = spark.createDataFrame([(i, t, lang, 1) for i in range(20) for t, lang in ((english, "en"), (french, "fr"))], "doc_id long, text string, lang string, score int")
    model = language.train_language_model(docs)
    asked = spark.createDataFrame([(1, "THE DOGS!"), (2, "maisons"), (3, None), (4, "12 ²"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify_languages(asked, model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "fr", "und", "und", "und"]
    assert language.identify_languages(odd_docs, language.train_language_model(docs.limit(0))).where("lang_pred <> 'und'").isEmpty()
    assert language.keep_identified(docs.union(asked.selectExpr("doc_id", "text", "'xx'", "1")), model).count() == 42


def test_a_language_is_learned_from_one_short_text(spark):
    english = ["the cat and the dog", "the house of the cat", "a dog and a house", "this is that", "of this and of that"]
    rows = [(i, t, "en") for i, t in enumerate(english)] + [(9, "jag älskar skogen mycket", "sv"), (10, "något utan språk", None)]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["en", "sv"]
    assert [model.predict(t)[0] for t in ("skogen älskar jag", "älskade skog", "the dogs")] == ["sv", "sv", "en"]


def test_n_grams_are_counted_in_words_the_model_leaves_out(spark):
    common = " ".join(f"{a}{b} {a}{b}" for a in "abcdefgh" for b in "abcdefgh")
    rows = [(1, common + " zyzzqy", "xx"), (2, common, "yy")]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_words=64)
    assert "zyzzqy" not in model.words.rows and model.predict("zyzzqi")[0] == "xx"


def test_quality_vote_on_held_out_texts(spark, odd_docs):
    noisy = lambda i: "### ".join(words(i, 60).upper().split())
    docs = spark.createDataFrame([(i, words(i, 60) if i % 2 else noisy(i)) for i in range(80)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as label")
    vote = quality.train_quality_vote(docs, labels.where("doc_id < 40"))
    assert quality.score_quality(docs, vote).where("predicted <> doc_id % 2").isEmpty()
    assert quality.score_quality(odd_docs, vote).where("score between 0 and 1").count() == odd_docs.count()
    assert quality.score_quality(docs, quality.train_quality_vote(docs, labels.limit(0))).where("score <> 0.5").isEmpty()


def test_quality_in_the_wording_alone(spark):
    """Texts of the same form, in two scripts, whose words are all that tells them apart; made up for the test."""
    topics = {
        1: ("river stone lamp water green paper", "река вода лампа книга школа весна"),
        0: ("money prize click offer cheap bonus", "приз бонус ставка казино акция успех"),
    }

    def text(i):
        rng = random.Random(i)
        shape = "bcdfg"[i % 5]  # words common to both kinds
        return " ".join(rng.choice(topics[i // 2 % 2][i % 2].split()) if rng.random() < 0.5 else shape * rng.randrange(1, 6) for _ in range(60))

    docs = spark.createDataFrame([(i, text(i), i // 2 % 2) for i in range(240)], "doc_id long, text string, label int")
    vote = quality.train_quality_vote(docs, docs.where("doc_id < 160").select("doc_id", "label"))
    got = quality.score_quality(docs, vote, threshold=0.5).join(docs, "doc_id").where("doc_id >= 160")
    assert got.where("predicted = label").count() >= 78


def test_repeats_after_a_varied_beginning_are_seen():
    varied = [f"w{i}" for i in range(6000)]
    looping = varied[:1000] + varied[:50] * 100
    share = lambda words: float(quality.features(" ".join(words))[-2])
    assert share(looping) > 0.1 and share(varied) == share(varied[:1000]) == 0


def test_license_phrases_and_notices(spark, odd_docs):
    rows = [
        (1, "Released under the MIT License. mit  license", "mit", "mit", 2, 3, 5),
        (2, "CC BY-NC 4.0", "cc-by", "cc-by,cc-by-nc", 1, 0, 0),
        (3, "mit the license", "", "", 0, None, None),
        (4, "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software and its associated documentation files", "", "mit", 0, None, None),
    ]
    docs = spark.createDataFrame([r[:2] for r in rows] * 2, "doc_id long, text string")
    got = {tuple(r)[0]: r for r in licenses.find_licenses(docs).collect()}
    for doc_id, _, base, every, n, first, last in rows:
        r = got[doc_id]
        assert (r.base_labels, r.labels, r.n_base, r.first_word, r.last_word) == (base, every, n, first, last)
    assert licenses.find_licenses(odd_docs).count() == odd_docs.count()


def test_whole_notices_from_a_table(spark):
    notice = words(11, 200)  # made up for the test, as are its changed copies
    parts = notice.split()
    texts = [
        f"intro {notice.upper()} outro",
        " ".join(w for i, w in enumerate(parts) if i % 40),
        " ".join(parts[:60]),
        " ".join(reversed(parts)),
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    notices = spark.createDataFrame([(notice, "house", 1)] * 2 + [("word", "one", 2), (None, "none", 3), ("two words", None, 4)], "text string, label string, pairs int")
    got = {r.doc_id: (r.labels, r.n_base) for r in licenses.find_licenses(docs, notices).collect()}
    assert got == {0: ("house", 0), 1: ("house", 0), 2: ("", 0), 3: ("", 0), 4: ("", 0)}
    assert licenses.find_licenses(docs.limit(0), notices).isEmpty()


def test_license_phrases_match_a_plain_search(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    expected = []
    for doc_id, text in docs.collect():
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(own)) if own[i : i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        expected.append((doc_id, len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    got = licenses.find_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in got)
    assert any(e[2] for e in expected)


def test_benchmark_items_with_edits_are_found(spark, odd_docs):
    item = "Which river runs past the old stone market and under seven green lamps?"
    texts = [f"{words(1, 20)}\n{item}\n{words(2, 20)}", f"x {item.replace('old', 'odd').replace('seven', 'sevn')} y", item.lower().replace(" ", "\n"), words(5, 300), item[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = decontamination.benchmark_matches(docs, items).toPandas().set_index("doc_id")
    assert got.distance.to_dict() == {0: 0, 1: 2, 2: 0}
    assert texts[0].encode()[got.start[0] : got.start[0] + got.length[0]].decode() == item
    assert decontamination.benchmark_matches(odd_docs, items).isEmpty()


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["So: what is  DNA?", "So:\nWhat is DNA? An acid.", "somewhat is dna?", "What is RNA?", "我问什么是水呢", "vingt étés", "étéx été."]
    texts += ["Now: how do fishes breeth?", "Show do fishes breath?"]  # made up, with one letter changed and one word run together
    items = [(1, "What is DNA?"), (2, "什么是水"), (3, " été "), (4, None), (5, "  "), (6, "How do fishes breath?")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in got) == [(1, 1, 0), (4, 2, 0), (6, 3, 0), (7, 6, 1)]
    assert {r.doc_id: r.start for r in got}[6] == len("étéx ".encode())


def test_archives_round_trip(spark):
    same = "<p>" + "repeated page " * 100
    pages = [(1, "http://a/ä b", same), (2, None, same), (3, "http://c", same), (4, "http://d", None), (5, "http://e", "\r\n\r\nWARC/1.1\r\n é"), (6, "http://f", "\r\n\r\nWARC/1.1\r\n é")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2))
    got = {r.page_id: r for r in warc.payload_facts(warc.read_records(index)).collect()}
    for page_id, _, html in pages:
        payload, revisit = (html or "").encode(), page_id in (1, 2)
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[page_id].record_type, got[page_id].refers_to) == (("revisit", 3) if revisit else ("response", None))
    assert warc.read_records(index.where("page_id = 5")).first().payload.decode() == pages[4][2]


def test_main_text_leaves_the_surroundings_out():
    article = "<h1>Title &amp; more</h1><p>First long paragraph, with\n  <b>bold</b> words.<p>Second one; it also has some text.</p><ul><li>A point<li>Another</ul>"
    page = f"<html><head><title>t</title></head><body><header>Site</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies, as everyone does.</div><script>var a='</p>';</script><article>{article}</article><div id=comments><p>Great post, thanks a lot!</p></div><form>Search</form><footer>&copy; us</footer>"
    expected = ["Title & more", "First long paragraph, with bold words.", "Second one; it also has some text.", "A point", "Another"]
    assert html_text.main_text(page) == "\n\n".join(expected)
    assert [html_text.main_text(x) for x in (None, "", "plain  text", "<", "<p>a<b", "<script>x")] == ["", "", "plain text", "<", "a<b", ""]


def test_main_text_survives_names_that_only_contain_a_listed_word():
    first, second = "A first long paragraph, with some words in it.", "The second one; it has a few more words, too."
    article = f"<p>{first}</p><p>{second}</p>"
    comments = "<div class='comments-area'><p>Great post, thanks!</p></div>"
    for start, end in (("<div class='layout no-sidebar'>", "</div>"), ("<article class='post category-social'>", "</article>"), ("<main id=skip>", "</main>"), ("<div class=widget>", "</div>")):
        assert html_text.main_text(f"<body>{start}{article}{end}{comments}</body>") == f"{first}\n\n{second}"


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(400, 6)).round(1))] + [(400 + i, [1.0] * 6) for i in range(50)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 6), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (904, [1.0]), (920, [2.0]), (940, [-1.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    found = top_k.top_k_inner_products(df, F.col("vec_id") % 20 == 0, n_pivots=8, block=7, annulus_rows=16, growth=4, first_part=30)
    got = sorted(map(tuple, found.where("query_id < 900").collect()))
    rows = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    expected = []
    for q in range(0, 450, 20):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((np.arange(450), -scores)) if i != q][:5]
        expected += [(q, k, i, scores[i]) for k, i in enumerate(best, 1)]
    assert got == expected
    others = [tuple(r) for r in found.where("query_id > 900").orderBy("query_id", "rank").collect()]
    assert others == [(920, 1, 904, 131072), (920, 2, 940, -131072), (940, 1, 904, -65536), (940, 2, 920, -131072)]
    assert top_k.top_k_inner_products(df.limit(0), F.lit(True)).isEmpty()
