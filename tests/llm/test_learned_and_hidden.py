"""How many toxic terms are learned, and which made-up credentials are found."""

from __future__ import annotations

import base64
import random
import string

import pytest
import zstandard
from pyspark.sql import functions as F

from saleflake.llm import jobs, secret_scan, toxicity


def invented(chance: random.Random, letters: int = 9) -> str:
    return "".join(chance.choice("bcdfglmnprstvz") + chance.choice("aeiou") for _ in range(letters // 2))


def test_all_terms_with_evidence_are_learned(spark):
    """600 invented words, equally toxic: none is lost for its length or its place in the alphabet."""
    chance = random.Random(1)
    terms = sorted({invented(chance, 12) for _ in range(620)})[:600]
    plain = [invented(chance, 8) for _ in range(3000)]
    dealt = terms * 24
    chance.shuffle(dealt)
    texts = [" ".join(chance.sample(plain, 30) + dealt[i:i + 24]) for i in range(0, len(dealt), 24)]
    others = [" ".join(chance.sample(plain, 40)) for _ in texts]
    rows = [(i, text, int(i < len(texts))) for i, text in enumerate(texts + others)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    new = spark.createDataFrame([(i, " ".join([*plain[:20], term, term])) for i, term in enumerate(terms)], "doc_id long, text string")
    clean = toxicity.toxicity(spark.createDataFrame([(0, " ".join(plain[:22]))], "doc_id long, text string"), model).first()["score"]
    missed = toxicity.toxicity(new, model).where(F.col("score") <= clean).collect()
    assert [terms[row["doc_id"]] for row in missed] == []


def test_held_out_toxic_documents_are_found(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    scores = jobs.toxicity(spark, source).where("held_out").join(jobs.table(spark, source, "labels"), "doc_id")
    caught, toxic, wrong = scores.agg(F.sum(F.expr("toxic * predicted")), F.sum("toxic"), F.sum(F.expr("(1 - toxic) * predicted"))).first()
    assert caught >= 0.9 * toxic and wrong == 0


@pytest.fixture
def compressor():
    words = zstandard.ZstdCompressionDict(secret_scan.IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=words)


def test_keys_beside_each_other_and_key_blocks(compressor):
    """Random strings made up here, in the form of settings files and private keys."""
    chance = random.Random(2)
    found = 0
    for _ in range(20):
        keys = ["".join(chance.choices(string.ascii_letters + string.digits, k=40)) for _ in range(8)]
        text = "\n".join(f"SERVICE{i}_CREDENTIAL={key}" for i, key in enumerate(keys))
        found += len({text[a:b] for a, b, _ in secret_scan.find_secrets(text, compressor)} & set(keys))
        block = base64.b64encode(chance.randbytes(chance.randint(500, 1300))).decode()
        block = "\n".join(block[i:i + 64] for i in range(0, len(block), 64))
        text = f"-----BEGIN PRIVATE KEY-----\n{block}\n-----END PRIVATE KEY-----\n"
        assert [text[a:b].strip() for a, b, _ in secret_scan.find_secrets(text, compressor)] == [block]
    assert found >= 0.98 * 160, found


@pytest.mark.parametrize("ordinary", [
    "2021-05-04T10-30-00", "/help/article-123-forgot-login", "RFC-3447-section-8", "attention_mask_layer12",
    "https://www.example.org/account/password-reset/step-2", "user_session_timeout_seconds_30"])
def test_ordinary_strings_near_sensitive_words(compressor, ordinary):
    assert secret_scan.find_secrets(f"The secret token and signature: {ordinary} is in the docs.", compressor) == []
