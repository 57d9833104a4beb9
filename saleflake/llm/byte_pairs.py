"""Fast token ids for a byte-level BPE vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such files: printable bytes for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The content of a vocabulary file, read by Spark, so that it may lie in any store."""
    path = path if "://" in path else f"file://{path}"
    return bytes(spark.read.format("binaryFile").load(path).select(F.col("content")).first()[0]).decode()


class BytePairs:
    """Encodes texts as ``Tokenizer.from_str(content).encode(text, add_special_tokens=False)`` does."""

    def __init__(self, content: str):
        model = json.loads(content)
        letters = _byte_letters()
        special = {one["content"]: one["id"] for one in model["added_tokens"]}
        ranks = {bytes(letters[x] for x in token): number for token, number in model["model"]["vocab"].items() if token not in special}
        self._content = content
        self._encoding = tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space of a million characters or so overflows its pattern matcher
            return np.array(self._reference.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    @cached_property
    def _reference(self) -> Tokenizer:
        return Tokenizer.from_str(self._content)
