"""Finds credentials in texts: fixed patterns, and strings too novel to be code or prose.

Fixed patterns give the kinds ``assign`` (a secret-like name with a value),
``access`` (access key ids) and ``hex`` (long hexadecimal strings). A further
kind, ``novel``, looks at strings near a sensitive word. Each is compressed with
zstandard, primed with a dictionary of common identifiers and the text around
the string. Names, paths and words repeat pieces of that dictionary and shrink;
random keys do not. What still needs nearly its full length is reported, and so
are the strings directly after it that do: further lines of a key, or further parts
of a token. A private key between its BEGIN and END lines is one such string.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cupline.llm.storage import map_batches

KINDS = ("assign", "access", "hex", "novel")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24
CONTEXT = 200  # characters around a candidate that prime the compressor
REACH = 60  # characters after a sensitive word in which a candidate may begin
PIECE = 64  # characters judged at once; in longer ones the compressor gains from the alphabet alone
NOVELTY = 0.85  # compressed bytes per character from which a string is a secret
MASK = "[secret]"

_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{%d,}" % MIN_HEX)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_SENSITIVE = ("passw", "passphrase", "secret", "token", "api_key", "apikey", "credential", "private key", "bearer", "authorization")
_SENSITIVE_WORD = re.compile("|".join(_SENSITIVE), re.ASCII | re.IGNORECASE)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
# What may stand between two parts of one secret: no letters or digits, but escaped line ends.
_GAP = re.compile(r"(?:\\[nrt]|[\W_])*")
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----((?:(?!-----).)*+)-----END ", re.DOTALL)
# Pieces of names, paths and settings that code and configuration are made of.
_IDENTIFIERS = (
    "abstract access account action address admin application argument array async authorization base64 bearer "
    "boolean buffer cache callback certificate class client column command component config configuration connection "
    "constructor container content context controller cookie count create credentials database default delete "
    "description development document element enable encoding endpoint environment error event example exception "
    "execute factory field filename format function generate getInstance global handler header height host http https "
    "identifier implementation import index information initialize input instance integer interface internal item "
    "javascript key length library listener local location manager message method model module name namespace node "
    "number object operation option output package parameter parent password path pattern platform plugin position "
    "prefix private process production profile project property protected provider public query record reference "
    "region register release remove repository request resource response result return root schema secret security "
    "select sequence server service session setting signature source static status storage string structure system "
    "table target template test thread timestamp token transaction type update user username utils validate value "
    "variable version view width window www .com .org .net /usr/local/bin /etc/ /var/log/ _id -id 0123456789 2020 2021 "
    "2022 2023 2024 2025 ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz"
).encode()


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that a string adds, per character, given its surroundings."""
    primed = zstandard.ZstdCompressionDict(
        _IDENTIFIERS + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    packer = zstandard.ZstdCompressor(
        level=19, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    return (len(packer.compress(candidate.encode())) - len(packer.compress(b""))) / len(candidate)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, each kind leftmost and without overlap."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return found


def is_novel(text: str, start: int, end: int) -> bool:
    """Whether any piece of a string is incompressible given the text around that piece."""
    size = -(-(end - start) // -(-(end - start) // PIECE))
    for at in range(start, end, size):
        stop = min(at + size, end)
        if novelty(text[at:stop], text[max(0, at - CONTEXT) : at] + text[stop : stop + CONTEXT]) >= NOVELTY:
            return True
    return False


def novel_spans(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Private keys, and incompressible strings near a sensitive word that no fixed pattern covers."""
    low = text.lower()
    if not any(word in low for word in _SENSITIVE):
        return []
    found = []
    for m in _KEY_BLOCK.finditer(text):
        if _CANDIDATE.search(m[1]):
            start = m.end(1) - len(m[1].lstrip())
            found.append((start, start + len(m[1].strip()), "novel"))
    taken = sorted(known + found)
    done, secret_end = 0, None
    for word in _SENSITIVE_WORD.finditer(text):
        for m in _CANDIDATE.finditer(text, max(done, word.end())):
            start, end = m.span()
            follows = secret_end is not None and _GAP.fullmatch(text, secret_end, start)
            if start > word.end() + REACH and not follows:
                break
            done = end
            if any(s < end and start < e for s, e, _ in taken):
                secret_end = end
            elif _MIXED.match(m[0]) and is_novel(text, start, end):
                found.append((start, end, "novel"))
                secret_end = end
    return found


def joined(spans: list[tuple[int, int, str]]) -> str:
    """``kind:start:end`` of each span by start, then in the order of KINDS."""
    spans = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts and positions of secrets in every document row.

    Returns doc_id, n_assign, n_access, n_hex, n_novel, base_sha256 (SHA-256 of
    the joined spans of the fixed patterns) and spans (all spans, joined).
    Positions count code points; the end is exclusive. A null text counts as
    empty. Repeated or null doc_ids give one row each; other columns are ignored.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_assign long, n_access long, n_hex long, n_novel long"
    schema += ", base_sha256 string, spans string"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                base = base_spans(text)
                spans = base + novel_spans(text, base)
                kinds = [s[2] for s in spans]
                digest = hashlib.sha256(joined(base).encode()).hexdigest()
                rows.append((*map(kinds.count, KINDS), digest, joined(spans)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2)] if rows else []
            if rows:
                names = ["doc_id", "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    return map_batches(docs.select("doc_id", "text"), run, schema)


def masked(text: str) -> str:
    """The text with every secret replaced by MASK; overlapping spans give one mask."""
    base = base_spans(text)
    out, at = [], 0
    for start, end, _ in sorted(base + novel_spans(text, base)):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text`` and ``n_chars`` (if present) set to the new length.

    All rows and columns stay; a null text stays null.
    """
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            texts = [t.as_py() for t in columns["text"]]
            clean = [t if t is None else masked(t) for t in texts]
            if "n_chars" in columns:
                kept = columns["n_chars"].to_pylist()
                sizes = [n if a == b else len(b) for n, a, b in zip(kept, texts, clean)]
                columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
            columns["text"] = pa.array(clean, columns["text"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return map_batches(docs, run, docs.schema)
