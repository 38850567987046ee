import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from lodgeflow.llm import source_mix, word_cache
from lodgeflow.llm.byte_level import WordEncoder
from lodgeflow.llm.hash_ring import shard_rows
from lodgeflow.llm.perfect_hash import PerfectHash
from lodgeflow.llm.source_mix import mix_sources, mixed_documents, words_taken
from lodgeflow.llm.token_counts import PrefixCounter, add_token_counts, chars_within
from lodgeflow.llm.token_store import byte_level_encoder, read_token_store, write_token_store
from lodgeflow.llm.url_filter import judge_urls

PARTS = ["a", "b ", " ", "  ", "\n", "\t", "é", "\u00a0", "▁", "1", "'s", "</s>", "<|endoftext|>", "tion", "ing", "\U0001D49C", "漢", "\r\n", "."]


def odd_texts(seed, n, most=10):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, most))) for _ in range(n)]


def test_prefix_counts_equal_the_library(tokenizer_dir):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as f:
        counter = PrefixCounter(f.read())
    count = lambda t: len(counter.model.encode(t))
    for i, text in enumerate(odd_texts(1, 500)):
        table = counter.tables([text])[0]
        assert table[1].tolist() == [count(text[:k]) for k in table[0]] and table[0][-1] == len(text)
        assert counter.fitting(text, i % 8, table) == max(k for k in range(len(text) + 1) if count(text[:k]) <= i % 8)


def test_token_counts_of_odd_rows(odd_documents, no_documents, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    rows = add_token_counts(odd_documents, model).collect()
    assert all(r.n_tokens == len(library.encode(r.text or "")) and r.over_limit == (r.n_tokens > 4096) for r in rows)
    assert add_token_counts(no_documents, model).count() == 0


def test_stored_tables_answer_other_limits(spark, tokenizer_dir):
    docs = spark.createDataFrame([(t,) for t in odd_texts(4, 60, most=40)] + [("",), (None,)], "text string")
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    for limit in (0, 7):
        for r in add_token_counts(docs, model).withColumn("cut", chars_within(limit)).collect():
            fits = [k for k in r.prefix_chars if len(library.encode((r.text or "")[:k])) <= limit]
            assert r.cut == max(fits)


def test_token_counts_survive_a_full_word_cache(spark, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(word_cache, "MOST_WORDS", 3)
    docs = spark.createDataFrame([(i, f"word{i} " * 30) for i in range(20)], "doc_id int, text string").coalesce(1)
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    assert all(r.n_tokens == len(library.encode(r.text)) for r in add_token_counts(docs, model, limit=10).collect())


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000))
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))
    assert len(PerfectHash.of(keys[:0]).slots(keys)) == len(keys)


def test_runs_of_mixed_white_space_keep_their_tokens(tokenizer_dir):
    library, rng = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json"), random.Random(6)
    texts = ["a\u00a0b\u00a0c \u00a0 \u00a0 d", " a", "a ", "\n", "a\tb c\nd"]
    texts += ["".join(rng.choices(["a", "b", "1", ".", " ", " \u00a0", "\u00a0", "\t", "\n", "\x1f", "\u3000"], k=12)) for _ in range(2000)]
    got = byte_level_encoder(library, 2, np.dtype("<u2"))(texts)
    assert [np.frombuffer(ids, "<u2").tolist() for ids in got] == [[*library.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_stored_ids_come_back(spark, odd_documents, no_documents, tokenizer_dir, tmp_path):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd_texts(2, 300))] + [(None, "no key")], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").unionByName(more)
    write_token_store(docs, f"{tmp_path}/store", file, shards=3)
    keys = docs.select("doc_id").union(spark.range(5000, 5050).toDF("doc_id"))
    rows = read_token_store(spark, f"{tmp_path}/store", keys).orderBy("start").collect()
    library, at = Tokenizer.from_file(file), 0
    expected = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert len(rows) == len(expected)
    for (key, text), row in zip(expected, rows, strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (key, at, ids)
        at += len(ids)
    write_token_store(no_documents, f"{tmp_path}/empty", file)
    assert read_token_store(spark, f"{tmp_path}/empty", keys).count() == 0


def test_shards_are_even_and_few_rows_move(spark, odd_documents, no_documents):
    rows = spark.range(5003).toDF("doc_id")
    before, after = ({r.doc_id: (r.shard, r.slot) for r in shard_rows(rows, n).collect()} for n in (16, 17))
    counts = np.bincount([s for s, _ in before.values()])
    assert counts.max() - counts.min() <= 1 and len(before) == 5003
    assert all(sorted(slot for s, slot in before.values() if s == shard) == list(range(n)) for shard, n in enumerate(counts))
    assert np.mean([before[i][0] != after[i][0] for i in before]) < 0.2
    assert shard_rows(odd_documents.withColumn("doc_id", F.lit(None).cast("long")), 5).groupBy("shard").count().count() == 5
    assert shard_rows(no_documents, 5).count() == 0


def test_mix_meets_targets(spark, odd_documents, no_documents):
    docs = spark.createDataFrame([(i, "w x y z " * (50 + i % 7), "abc"[min(i % 9, 2)]) for i in range(600)] + [(600 + i, None, None) for i in range(3)],
                                 "doc_id long, text string, source string")
    rows = words_taken(mix_sources(docs)).collect()
    sizes = {r.source_size: r.target for r in rows}
    assert len(rows) == 603 and abs(sum(sizes.values()) - sum(sizes)) < 1
    for size, target in sizes.items():
        taken = sum(r.taken for r in rows if r.source_size == size)
        assert abs(taken - target) <= 64 and target <= 3 * size
    assert all(r.taken <= 3 * r["size"] for r in rows)
    text = mixed_documents(docs, mix_sources(docs))
    assert text.columns == docs.columns and text.agg(F.sum(F.size(F.split(F.trim("text"), " +")))).first()[0] == sum(r.taken for r in rows)
    assert words_taken(mix_sources(odd_documents)).count() == 12
    assert mixed_documents(no_documents, mix_sources(no_documents)).count() == 0


def test_shards_hold_the_words_drawn_for_them(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_SLOTS", 40)
    docs = spark.createDataFrame([(i, "w x y z " * 100, "ab"[i % 4 > 0]) for i in range(120)], "doc_id long, text string, source string")
    mix = mix_sources(docs).cache()
    drawn = {(r.source, r.shard): r.n for r in mix.filter("pass is not null").join(docs.select("doc_id", "source"), "doc_id")
             .groupBy("source", "shard").agg(F.sum("words").alias("n")).collect()}
    written = mixed_documents(docs, mix, shard="part").groupBy("source", "part").agg(
        F.sum(F.size(F.split(F.trim("text"), " +"))).alias("n")).collect()
    assert {(r.source, r.part): r.n for r in written} == drawn and len({part for _, part in drawn}) > 10
    shards = {r.doc_id: r.shards for r in words_taken(mix).collect()}
    assert set().union(*shards.values()) == {part for _, part in drawn}


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("b.org", "/x", "block")], "host string, path string, verdict string")
    urls = ["http://B.org/x?y", "http://a.b.org/xy", "http://b.org/y", "http://cb.org/x", "org/x", None, "", "http://b.org?/x", "s://q://b.org/x"]
    rows = judge_urls(spark.createDataFrame([(u, "own") for u in urls], "url string, rule string"), rules).collect()
    assert [r.rule for r in rows] == ["b.org/x", "b.org/x", "org/", "org/", None, None, None, None, None]
    assert [r.verdict for r in rows] == ["block"] * 2 + ["allow"] * 7
    assert [(r.host, r.path) for r in rows[-2:]] == [("b.org", ""), ("q:", "//b.org/x")]
    assert judge_urls(spark.createDataFrame([], "url string"), rules.limit(0)).count() == 0


def test_every_url_of_many_is_judged_exactly(spark):
    listed = [(f"h{i}.net", "/", "block" if i % 3 else "allow") for i in range(300)]
    pages = spark.createDataFrame([(i, f"http://h{i}.net/p") for i in range(4000)], "page_id int, url string")
    rows = judge_urls(pages, spark.createDataFrame(listed, "host string, path string, verdict string")).collect()
    assert all(r.rule == (f"h{r.page_id}.net/" if r.page_id < 300 else None) for r in rows)
    assert all((r.verdict == "block") == (r.page_id < 300 and r.page_id % 3 > 0) for r in rows)


@pytest.mark.parametrize("rows", ["odd_documents", "no_documents"])
def test_stages_pass_odd_rows_on(spark, request, data_root, rows):
    docs = request.getfixturevalue(rows).repartition(2)
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, f"{data_root}/sf0.001")
        assert name == "token store" or after.columns == docs.columns
        assert rows == "odd_documents" or after.count() == 0


def test_language_stage_rejects_other_languages(spark, data_root):
    # Made-up texts; "xx" stands for a language that the training set isn't meant to have.
    texts = {"en": "the cat and the dog went there", "xx": "ukko akka kukko pukki takka"}
    docs = spark.createDataFrame([(i, " ".join(random.Random(i).choices(texts[lang].split(), k=30)), lang, "a")
                                  for i, lang in enumerate(["en", "xx"] * 40)] + [(90, "1 2", "en", "a"), (91, None, None, None)],
                                 "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_wanted_languages(spark, docs, f"{data_root}/sf0.001")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(0, 80, 2))


def test_documents_without_id_or_language_stay_and_copies_go(spark, data_root):
    # Made-up rows: null and repeated ids, no language labels, and one text without letters.
    word = lambda i, j: "".join(chr(97 + (i * 7919 + j * 104729) // 26 ** k % 26) for k in range(4))
    text = [" ".join(word(i, j) for j in range(200)) for i in range(5)]
    rows = [(None, text[0]), (None, text[1]), (3, text[2]), (3, text[2]), (3, text[3]), (4, text[4]), (None, text[4]), (5, "12 !")]
    docs = spark.createDataFrame([(i, t, None, "a") for i, t in rows], "doc_id long, text string, lang string, source string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
    kept = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert kept == sorted([(0, text[0]), (0, text[1]), (3, text[2]), (3, text[3]), (4, text[4])])


def test_pipeline_removes_copies_and_stores_the_rest(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert rows and all(0 <= r.ids_crc32 < 1 << 32 and r.n_tokens > 0 for r in rows)
    assert zlib.crc32(b"") == 0 and max(r.start + r.n_tokens for r in rows) == sum(r.n_tokens for r in rows)


def test_words_of_every_letter_keep_their_tokens(tokenizer_dir):
    encoder = WordEncoder(Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json"), "H")
    words = ["", "a.", "a'", "ab,", "Ġ", *(f"x{chr(c)}{'.' * (c % 2)}" for c in range(0x20, 0x3000)), *map(chr, range(0x20, 0x600))]
    assert encoder.words(words) == encoder.whole([" " + w for w in words])


def test_words_are_encoded_once_wherever_lines_break(tokenizer_dir):
    library, encoded = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json"), []

    class Recorded:
        model = library.model

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **options)

    texts = [f"a b{m}\nc{n} d{m}\n\né{n}\nf 1{n}\n" for m in (".", "!!", "***") for n in ("", ",", "...")]
    got = byte_level_encoder(Recorded(), 2, np.dtype("<u2"))(texts)
    assert [np.frombuffer(ids, "<u2").tolist() for ids in got] == [[*library.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert not [t for t in encoded if re.search(r"\S\n\S", t)] and encoded.count("\n") == 1


def test_recent_words_stay_and_others_go():
    asked = []
    kept = word_cache.RecentWords(lambda word: asked.append(word) or word.upper(), 6)
    for i in range(20):
        assert kept["often"] == "OFTEN" and kept[f"w{i}"] == f"W{i}"
        assert len(kept) + len(kept.older) <= 6
    assert asked.count("often") == 1 and kept["w0"] == "W0" and asked.count("w0") == 2
    assert kept["x" * 1000] == "X" * 1000 and "x" * 1000 not in kept
