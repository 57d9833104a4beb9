"""Find credentials in texts: known patterns, and strings that nothing around them explains.

Patterns cover assignments (``password = ...``), access key ids and long hexadecimal
strings. Beyond these, a string near a sensitive word is a candidate. It is measured by
the bytes that zstandard needs for it after its surroundings, with a dictionary of
common identifiers loaded. Random letters and digits in the same place show what a key
would cost there: names and paths repeat and cost less, keys cost as much and are
reported as ``novel``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.words import blocks

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_SENSITIVE = re.compile(r"(?ai)passw|passphrase|secret|token|api.?key|credential|bearer|private.?key|authorization|signature")
# Full lines of base64, as in a private key block, are one candidate. Else a value begins behind the equals sign
# of its name; at its end equals signs are base64 padding.
_CANDIDATE = re.compile(r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+(?:[A-Za-z0-9+/]+={0,2}(?=\s*(?:-----|\Z)))?"
                        r"|[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
# What makes a string more than words, numbers and dates with marks between them: letters and digits in turns.
_DENSE = re.compile(r"(?=[A-Za-z+]*[0-9])(?=[0-9+]*[A-Za-z])[A-Za-z0-9+]{10,}")
_WORD_AND_NUMBER = re.compile(r"[A-Z]?[a-z]+[0-9]{1,4}|[A-Z]+[0-9]{1,4}")
# Texts that match none of this have no span; it runs on whole columns.
_ANY = r"(?i)passw|passphrase|secret|token|api.?key|credential|bearer|private.?key|authorization|signature|akia[a-z0-9]{12}|[0-9a-f]{32}"

# A candidate is at most this many characters behind a sensitive word.
REACH = 64
SURROUNDINGS = 512
# A candidate must cost at least this share of what random characters cost in its place.
NOVELTY = 0.85

# Common identifiers and values in code, configuration and web addresses.
IDENTIFIERS = (
    "abstract access account address application args argument array async authorization backend bearer boolean "
    "bucket buffer cache callback certificate class client collection column component config configuration "
    "connection const container content context controller cookie count create credential current data database "
    "datetime default delete description destination device directory document domain element email enabled "
    "encoding endpoint environment error event example exception export factory field filename filter folder format "
    "function generate github google handler header hostname identifier image import index input instance integer "
    "interface internal javascript language length library license localhost location logger manager message "
    "metadata method middleware module number object offset option organization output package parameter password "
    "path payload permission placeholder platform plugin policy port prefix private process production project "
    "property protocol provider public python query queue receiver redirect reference register repository request "
    "resource response result return schema script secret section security select sender sequence server service "
    "session settings signature source static status storage string subscription system table target template "
    "temporary test timeout timestamp token transaction transform undefined update upload user username utility "
    "validation value variable version website window worker workspace "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 https://www. .com/ .org/ .html index.js"
)


def _scrambled(value: str) -> str:
    """Random letters and digits in the place of those in the value, the same ones each time."""
    noise = hashlib.shake_128(value.encode()).digest(len(value))
    kinds = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789")
    return "".join(next((kind[one % len(kind)] for kind in kinds if letter in kind), letter) for letter, one in zip(value, noise, strict=True))


def _novelty(compressor: zstandard.ZstdCompressor, text: str, start: int, end: int) -> float:
    """Compressed bytes that the span adds to its surroundings, as a share of what random characters would add."""
    around, value = text[max(0, start - SURROUNDINGS):start] + text[end:end + SURROUNDINGS], text[start:end]
    without, own, noise = (len(compressor.compress((around + more).encode())) for more in ("", value, _scrambled(value)))
    return (own - without) / max(1, noise - without)


def find_secrets(text: str, compressor: zstandard.ZstdCompressor) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and then by kind as listed in KINDS."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    known = sorted(spans)
    reach, seen, highest = -1, 0, -1
    sensitive = [m.end() for m in _SENSITIVE.finditer(text)]
    for match in _CANDIDATE.finditer(text) if sensitive else ():
        while seen < len(sensitive) and sensitive[seen] <= match.start():
            reach, seen = sensitive[seen] + REACH, seen + 1
        while known and known[0][0] < match.end():
            highest = max(highest, known.pop(0)[1])
        mixed = any(not _WORD_AND_NUMBER.fullmatch(one) for one in _DENSE.findall(match[0]))
        if match.start() <= reach and highest <= match.start() and mixed and _novelty(compressor, text, *match.span()) >= NOVELTY:
            spans.append((*match.span(), "novel"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict[int, tuple[str, list]]]]:
    """Each batch with the text and spans of the rows that have any."""
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
        IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    for batch in blocks(batches):
        texts = batch.column("text")
        rows = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, _ANY), False)).to_pylist()
        found = ((row, text, find_secrets(text, compressor)) for row in rows if (text := texts[row].as_py()))
        yield batch, {row: (text, spans) for row, text, spans in found if spans}


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of these spans) and all spans.

    A span is written kind:start:end in code points with the end exclusive. Null
    texts count as empty.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _scanned(batches):
            spans = [found.get(row, ("", []))[1] for row in range(len(batch))]
            counts = {f"n_{kind}": pa.array([sum(x[2] == kind for x in one) for one in spans], pa.int64()) for kind in KINDS[:3]}
            base = [_listed([x for x in one if x[2] != "novel"]) for one in spans]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **counts,
                                   "base_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base]),
                                   "spans": pa.array([_listed(one) for one in spans], pa.string())})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(report, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def without_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by ``mark``; overlapping spans are replaced once."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _scanned(batches):
            if found:
                texts = batch.column("text").to_pylist()
                for row, (text, spans) in found.items():
                    parts, last = [], 0
                    for start, end, _ in spans:
                        if start >= last:
                            parts += [text[last:start], mark]
                        last = max(last, end)
                    texts[row] = "".join(parts) + text[last:]
                column = batch.schema.get_field_index("text")
                field = batch.schema.field(column)
                batch = batch.set_column(column, field, pa.array(texts, field.type))
            yield batch

    return documents.mapInArrow(redact, documents.schema)
