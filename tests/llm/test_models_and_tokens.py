"""Classifiers on held-out rows, token ids against the libraries, neighbours against brute force.

All texts, insults included, are made up for the tests.
"""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import language, pieces, token_lengths, token_store, tokens, toxicity

ODD_TEXTS = ["It's  Größe,\tNAÏVE-ish.\n\n12345 x", "", None, "   ", "a b́ <|endoftext|>", "x" * 3_000,
             "日本語 😀", "▁ _ ▁▁a", "no. 7,no?", "same", "same"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(k * 5 % 11, t, "extra") for k, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, ids string").repartition(3)


def text_of(odd):
    return {r["doc_id"]: r["text"] for r in odd.collect()}


def test_factorization_machine_learns_pairs():
    # An insult (1) alone is harmless and so is a group (2); only both together are toxic.
    pick = random.Random(1)
    rows = [({pick.randrange(10, 60) for _ in range(5)}, *(pick.random() < 0.5 for _ in range(2))) for _ in range(2_000)]
    terms = [np.array(sorted(r | ({1} if a else set()) | ({2} if b else set()))) for r, a, b in rows]
    labels = np.array([float(a and b) for _, a, b in rows])
    model = toxicity.fit(terms[:1_500], labels[:1_500])
    text = np.repeat(np.arange(500), [len(x) for x in terms[1_500:]])
    scores = model.scores(text, model.slot[np.concatenate(terms[1_500:])], 500)
    assert ((scores > 0.5) == (labels[1_500:] == 1)).mean() > 0.97


def test_toxicity_on_documents(spark):
    pick = random.Random(2)
    clean = ["tree", "river", "paper", "window", "green", "walk", "seven", "music"]
    rows = [(k, " ".join(pick.choices(clean, k=20) + (["grumbling", "snork"] if k % 4 == 0 else []))) for k in range(600)]
    documents = spark.createDataFrame(rows + [(900, None), (901, ""), (None, "snork")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(900, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(
        documents, toxicity.fit_on_labels(documents, labels)).collect()}
    assert all((scores[k] >= 0.7) == (k % 4 == 0) for k in range(600)) and max(scores[900], scores[901]) < 0.7
    no_labels = toxicity.fit_on_labels(documents, labels.limit(0))
    assert toxicity.toxicity_scores(documents, no_labels).agg(F.max("score")).first()[0] < 0.01


def test_language_of_held_out_and_odd_texts(spark, odd):
    sounds = {"aa": ["kolo", "mira", "tesa", "lopi"], "bb": ["strug", "welch", "pfing", "drumt"]}
    pick = random.Random(3)
    rows = [(k, lang, "".join(pick.choices(sounds[lang], k=2)) + " " + " ".join(pick.choices(sounds[lang], k=9)))
            for k, lang in enumerate(["aa", "bb"] * 300)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit_on_documents(documents)
    got = {r["doc_id"]: r for r in language.languages(documents, model).collect()}
    assert all(got[k]["lang_pred"] == lang for k, lang, _ in rows)
    others = language.languages(odd, model)
    assert {(r["doc_id"], r["lang_pred"]) for r in others.collect() if r["lang_pred"] == "und"} == {
        (k, "und") for k, t in text_of(odd).items() if not any(c.isalpha() for c in t or "")}
    assert not any(r["accepted"] for r in others.collect() if (text_of(odd)[r["doc_id"]] or "").startswith("日"))
    assert language.languages(odd, language.fit([], [])).filter("lang_pred <> 'und' or score > 0").count() == 0


def test_shards_give_back_the_library_ids(spark, odd, workdir):
    from tokenizers import Tokenizer

    path = tokens.vocabulary_path(None, "word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    token_store.write_token_shards(odd, os.path.join(workdir, "shards"), path, 1)
    got = sorted(token_store.read_token_shards(spark, os.path.join(workdir, "shards")).collect())
    start = 0
    for (doc_id, text), row in zip(sorted(text_of(odd).items()), got, strict=True):
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"], row["ids"]) == (doc_id, start, ids)
        start += len(ids)
    lengths = np.array([len(r["ids"]) - 1 for r in got])
    totals = token_lengths.totals_by_limit(token_lengths.length_histogram(odd, path))
    for r in totals.collect():
        assert r["truncated_tokens"] == np.minimum(lengths, r["n_tokens"]).sum()
        assert r["longer_documents"] == (lengths > r["n_tokens"]).sum() and r["total_tokens"] == lengths.sum()
    assert token_lengths.length_quantile(totals, 0.5).first()[0] == sorted(lengths)[(len(lengths) + 1) // 2 - 1]
    assert token_lengths.totals_by_limit(token_lengths.length_histogram(odd.limit(0), path)).count() == 0


def test_stored_ids_are_counted_and_found_over_sections(spark, odd, workdir):
    path = os.path.join(workdir, "shards")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")  # a section for every two documents
    try:
        token_store.write_token_shards(odd, path, tokens.vocabulary_path(None, "word_bpe_49k.json"), 1)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert spark.read.parquet(path).count() >= 6
    stored = [(r["doc_id"], r["start"], r["ids"]) for r in token_store.read_token_shards(spark, path).collect()]
    everything = sorted((start + k, doc_id, x) for doc_id, start, ids in stored for k, x in enumerate(ids))
    for token in {1, stored[0][2][0], everything[-2][2], 48_000, 1 << 20}:
        counts = token_store.count_id(spark, path, token).collect()
        assert sorted((r["doc_id"], r["start"], r["n"]) for r in counts) == sorted(
            (doc_id, start, ids.count(token)) for doc_id, start, ids in stored if token in ids)
        assert sorted((r["place"], r["doc_id"]) for r in token_store.locate_id(spark, path, token).collect()) == [
            (place, doc_id) for place, doc_id, x in everything if x == token]
    places = [*range(0, len(everything), 7), len(everything) - 1, len(everything) + 5]
    assert sorted((r["place"], r["doc_id"], r["id"]) for r in token_store.ids_at(spark, path, places).collect()) == [
        everything[k] for k in sorted(set(places[:-1]))]
    assert token_store.ids_at(spark, path, []).count() == 0


def test_words_of_any_letters_have_the_library_ids():
    # The capital dotted I becomes a letter and a mark in lower case, and marks part words.
    encoder = tokens.word_encoder(tokens.vocabulary_path(None, "word_bpe_49k.json"))
    texts = [f"a{x}b {x} {x}s" for x in map(chr, [*range(0x3000), *range(0xA000, 0xA100), *range(0xF900, 0xFFFF)])]
    ids, lengths = encoder.encode(pa.array(texts))
    found = np.split(ids, np.cumsum(lengths)[:-1])
    assert [x for x, y in zip(texts, found)
            if y.tolist() != encoder.tokenizer.encode(x, add_special_tokens=False).ids] == []


@pytest.mark.parametrize("n, most", [(0, 2), (1, 2), (5_000, 3), (5_000, 70_000)])
def test_wavelet_matrix(n, most):
    ids = np.random.default_rng(n + most).integers(0, most, n)
    matrix = token_store.WaveletMatrix.of(ids)
    assert (matrix.decode() == ids).all() and matrix.count(most + 9) == 0
    for at in range(0, n, 97):
        token = int(ids[at])
        assert matrix.access(at) == token and matrix.count(token, at) == (ids[:at] == token).sum()
        assert matrix.locate(token, int((ids[:at] == token).sum())) == at


def test_pieces_match_the_library(spark, odd):
    import sentencepiece

    path = tokens.vocabulary_path(None, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_texts(odd, path)
    texts = text_of(odd)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {k: library.encode(t or "") for k, t in texts.items()}
    back = {r["doc_id"]: r["text"] for r in pieces.decode_ids(encoded, path).collect()}
    assert back == {k: (t or "").replace("▁", " ") for k, t in texts.items()}
    assert {r["doc_id"] for r in encoded.filter("not restored").collect()} == {k for k, t in texts.items() if "▁" in (t or "")}


def test_unigram_pieces_follow_the_best_path():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -3.5, "aba": -5.0, "ba": -3.2, "▁ab": -7.0}
    encoder = pieces.PieceEncoder(pieces.PieceTable({p: k + 256 for k, p in enumerate(scores)}, scores, np.arange(256), True))
    names = {k + 256: p for k, p in enumerate(scores)}

    def best(text):
        return max((scores[text[:k]] + best(text[k:]) for k in range(1, 4) if text[:k] in scores and len(text) >= k),
                   default=0.0 if not text else -np.inf)

    for text in ("▁" + "".join(x) for n in range(6) for x in itertools.product("ab", repeat=n)):
        found = [names[k] for k in np.frombuffer(encoder.solve([text.replace("▁", " ").encode()])[0], np.uint32)]
        assert "".join(found) == text and sum(scores[p] for p in found) == pytest.approx(best(text))
