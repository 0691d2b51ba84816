"""Scan for credentials: fixed patterns, and strings that neither code nor prose explains.

The patterns find assignments to secret-looking names, access keys and long
hexadecimal strings.  Beyond them, strings in a sensitive context are weighed by
compression.  A zstandard compressor primed with common identifiers packs the
text around a candidate with and without it.  Names and words cost few extra
bytes, since the dictionary or the surrounding text already holds their parts;
a random key costs nearly its full length.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.tables import read

#: Pattern and least length of what it must find (the last group, or the whole match), by kind.
PATTERNS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}

#: Sensitive words in any case; a candidate starts at most ``REACH`` characters after one, on the same line.
CONTEXT = re.compile(r"(?=(?i:(auth|bearer|credential|cookie|private|passphrase|signature|access|session|client|pwd|key)))", re.A)
REACH = 24
#: Characters of keys; a candidate has 16 or more, a digit and a letter among them, and does not start with '='.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}", re.A)
START = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]", re.A)
#: A part of a candidate between equals signs: the value where the candidate is a whole ``name=value``.
VALUE = re.compile(r"[A-Za-z0-9+/_-]{16,}=*", re.A)
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")

#: Identifiers and phrases that are common in code and configuration.
IDENTIFIERS = (
    "access_token refresh_token authorization authentication authenticate client_id client_secret private_key public_key "
    "signature certificate credential credentials session_id cookie bearer basic username password passphrase secret_key "
    "api_key config configuration settings environment variable default example placeholder your_key_here changeme "
    "request response header content type application json string integer boolean function return import class self "
    "http https www com org net localhost index html utf8 base64 sha256 version number value object array list "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ")

CONTEXT_CHARS = 512
#: Marginal bytes per character from which a candidate is reported.
NOVELTY = 0.7

_RESULT = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def _compressor() -> zstandard.ZstdCompressor:
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False)


def novelty(text: str, start: int, end: int, compressor: zstandard.ZstdCompressor) -> float:
    """Compressed bytes that ``text[start:end]`` adds to the text around it, per character.

    Other copies of the string are blanked out, as they would explain it.
    """
    string, size = text[start:end], end - start
    reach = CONTEXT_CHARS + size  # holds any copy that the edge of the context cuts
    before = text[max(0, start - reach):start].replace(string, " " * size)[-CONTEXT_CHARS:]
    after = text[end:end + reach].replace(string, " " * size)[:CONTEXT_CHARS]
    whole, rest = (len(compressor.compress(x.encode())) for x in (before + string + after, before + after))
    return (whole - rest) / size


def _runs(text: str) -> list[tuple[int, int, int]]:
    """Start and end of each run of key characters, and the last place where a candidate in it can start."""
    found = []
    for m in RUN.finditer(text):
        run = m[0][::-1]  # from the end, where the last digit and letter are near
        digit, letter = _DIGIT.search(run), _LETTER.search(run)
        if digit and letter:
            found.append((m.start(), m.end(), m.end() - 1 - max(digit.start(), letter.start(), 15)))
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of the strings in a sensitive context, without the names that they are assigned to.

    Each run of characters is read once, so the time grows with the text.
    """
    runs, found, done = _runs(text), [], 0
    ends = [end for _, end, _ in runs]
    for word in CONTEXT.finditer(text) if runs else ():
        after = word.end(1)
        if word.start() < done:
            continue
        line = text.find("\n", after, after + REACH)
        for start in START.finditer(text, after, (after + REACH if line < 0 else line) + 1):
            run = bisect.bisect_right(ends, start.start())
            if run < len(runs) and runs[run][0] <= start.start() <= runs[run][2]:
                done = ends[run]
                span = (start.start(), done)
                found += [v.span() for v in VALUE.finditer(text, *span) if _DIGIT.search(v[0]) and _LETTER.search(v[0])] or [span]
                break
    return found


def find_secrets(text: str, compressor: zstandard.ZstdCompressor) -> tuple[list, list]:
    """Spans ``(start, kind number, kind, end)`` of the patterns, and those that compression adds."""
    base = sorted((m.start(), n, kind, m.end()) for n, (kind, (pattern, least)) in enumerate(PATTERNS.items())
                  for m in pattern.finditer(text) if len(m[m.lastindex or 0]) >= least)
    starts, reached = [s for s, *_ in base], [0, *itertools.accumulate((e for *_, e in base), max)]
    added = [(start, len(PATTERNS), "novel", end) for start, end in candidates(text)
             if reached[bisect.bisect_left(starts, end)] <= start and novelty(text, start, end, compressor) >= NOVELTY]
    return base, sorted(added)


def _joined(spans: list) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def _scan_batch(texts: pa.Array) -> pa.Array:
    """Counts of the pattern spans, the digest of their list, and all spans, per text."""
    compressor, rows = _compressor(), []
    for text in texts:
        base, added = find_secrets(text.as_py() or "", compressor)
        kinds = [kind for _, _, kind, _ in base]
        rows.append({"n_assign": kinds.count("assign"), "n_access": kinds.count("access"), "n_hex": kinds.count("hex"),
                     "base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(),
                     "spans": _joined(sorted(base + added))})
    return pa.array(rows, pa.struct([("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
                                     ("base_sha256", pa.string()), ("spans", pa.string())]))


def scan(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text``, with the findings of each row.

    Offsets count code points and the end is exclusive.  A null or empty text
    has no findings: counts of 0, an empty ``spans``.
    """
    keep = [c for c in documents.columns if c != "text"]
    return documents.select(*keep, F.arrow_udf(_scan_batch, _RESULT)("text").alias("_found")).select(*keep, "_found.*")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every whole text of the ``documents`` table."""
    return scan(read(spark, data_dir, "documents").select("doc_id", "text"))
