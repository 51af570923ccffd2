"""The jobs over a corpus folder: every column of their reports against plain Python."""

import hashlib
import re
import zlib

import numpy as np
import pytest

from blotter.llm import language, quality, simhash, substring_dedup, token_store, toxicity
from blotter.llm.corpus import load
from blotter.llm.tokens import vocabulary_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    return {r["doc_id"]: r["text"] or "" for r in load(spark, sf_small, "documents").orderBy("doc_id").collect()}


def test_digest_of_what_is_left(spark, sf_small, texts):
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        words = WORDS.findall(text)
        keep = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                keep[k:k + 20] = [False] * 20
            seen.add(window)
        kept = " ".join(w for w, k in zip(words, keep) if k)
        expected[doc_id] = (len(words), keep.count(False), hashlib.sha256(kept.encode()).hexdigest())
    got = substring_dedup.documents_without_repeats(spark, sf_small).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == expected
    assert len(got) == len(texts) and any(r["n_removed"] for r in got)


def fingerprint(text):
    import xxhash

    words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def test_fingerprints_and_groups_of_near_copies(spark, sf_small, texts):
    bits = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    group = {}
    for doc_id in bits:
        todo = [] if doc_id in group else [doc_id]
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = doc_id
                todo += [other for other in bits if (bits[at] ^ bits[other]).bit_count() <= 4]
    got = simhash.document_near_duplicates(spark, sf_small).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        k: (f"{bits[k]:016x}", group[k]) for k in bits}
    assert len(set(group.values())) < len(group)


def test_stored_tokens_by_checksum(spark, sf_small, texts):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(vocabulary_path(None, "word_bpe_49k.json")).encode
    start, expected = 0, {}
    for doc_id, text in texts.items():
        ids = np.array(encode(text, add_special_tokens=False).ids + [1], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    got = token_store.stored_document_tokens(spark, sf_small).collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in got} == expected


@pytest.mark.parametrize("job, parts, part, threshold", [
    (language.document_languages, 3, 1, None), (toxicity.document_toxicity, 3, 1, 0.7),
    (quality.document_quality, 5, 0, 0.3)])
def test_scores_mark_held_out_documents(spark, sf_small, texts, job, parts, part, threshold):
    got = job(spark, sf_small).collect()
    assert sorted(r["doc_id"] for r in got) == list(texts)
    for row in got:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % parts == part)
        assert 0 <= row["score"] <= 1
        if threshold is not None:
            assert row["predicted"] == int(row["score"] >= threshold)
