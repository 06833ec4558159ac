"""Secret scans: known patterns, and strings that their surroundings don't help to compress."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.tables import read_table

# (kind, pattern, group that must be long enough, least length), in the order that ties follow.
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
NOVEL = "novel"

# A string that may be a secret: no word of prose, as it has digits or five consonants in a row.
_CANDIDATE = re.compile(
    r"(?<![\w+/=-])(?=[A-Za-z+/_=-]*(?:[0-9]|[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]{5}))[A-Za-z0-9+/_=-]{16,}(?![\w+/=-])", re.ASCII
)
_SENSITIVE = re.compile(r"key|secret|token|passw|credential|auth|private|bearer|signature", re.ASCII | re.IGNORECASE)
# Names and values that stand next to secrets in code without being any.
IDENTIFIERS = (
    "import from return function class const static public private self this null none true false default example "
    "placeholder changeme your_api_key your-secret-key access_key_id secret_access_key client_secret refresh_token "
    "authorization bearer username password connection_string http:// https:// localhost 127.0.0.1 0123456789 "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ version 1.0.0 sha256 md5 utf-8 base64 config.yaml .json"
)
# Characters before a string that make its context, and around it that make its dictionary.
NEAR, AROUND = 48, 2048
# A string is as good as random from this share of the bytes that its characters take in random order.
NOVELTY = 0.7
# Bits of entropy below which a string counts as random only if it takes that share of a byte per character.
LEAST_BITS = 48


def novelty(candidate: str, surroundings: str) -> float:
    """Marginal compressed bytes per character of a string, given the text around it and common identifiers."""
    primed = zstandard.ZstdCompressionDict(
        (IDENTIFIERS + surroundings).encode("utf-8", "ignore"), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    pack = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False)
    return (len(pack.compress(candidate.encode())) - len(pack.compress(b""))) / len(candidate)


def looks_random(candidate: str, surroundings: str) -> bool:
    """Whether a string compresses hardly better than its own characters in random order.

    Long strings over a small alphabet, such as hex, take less than a byte per character even if random.
    """
    found = novelty(candidate, surroundings)
    if found >= NOVELTY:
        return True
    size = len(candidate)
    if sum(n * math.log2(size / n) for n in Counter(candidate).values()) < LEAST_BITS:
        return False
    shuffled = "".join(random.Random(size).sample(candidate, size))
    return found >= NOVELTY * min(1.0, novelty(shuffled, surroundings))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start and then in the order of kinds."""
    text = text or ""
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        if _SENSITIVE.search(text, max(0, start - NEAR), start) and not any(a < end and start < b for a, _, _, b in found):
            around = text[max(0, start - AROUND) : start] + text[end : end + AROUND]
            if looks_random(m[0], around):
                found.append((start, len(PATTERNS), NOVEL, end))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, secrets) per document; ``secrets`` lists kind, start and end in code points, end exclusive.

    Base kinds match from left to right without overlap within a kind. Kind
    ``novel`` adds strings of at least 16 characters, other than words, that
    follow a sensitive word and stay incompressible next to the text around them. A
    NULL or empty text has no secrets. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in batch.column(1).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], [id_column, "secrets"])

    source = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return source.mapInArrow(run, f"`{id_column}` long, secrets array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of each kind of secret per document, and where they are."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != NOVEL)
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
