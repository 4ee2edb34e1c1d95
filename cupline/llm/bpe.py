"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

The encoder never replays merges. An Aho-Corasick automaton finds the vocabulary
tokens at every position of a word; the encoder takes the longest one, checks
that it may stand beside the token before it, and steps back when nothing fits.
Two tokens may stand side by side when no merge across their border would have
come before the merges that made them. The only sequence whose neighbours all
pass this check is the one that merging by rank gives, so the result is exact
and each position is visited a bounded number of times.

Decoding looks up each id in one table of token bytes through an offset table.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with an end-of-word
suffix, NFC and lower-case normalisation, a split pattern, byte-level symbols
and no decoder, in which case tokens are joined by one space. The driver reads
the file and ships it to the tasks, so executors need no copy.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cupline.llm.storage import map_batches

WORD_CACHE = 400_000  # distinct words whose ids a worker keeps
PAIR_CACHE = 500_000
_NEVER = 1 << 62
# Separators that Python's split() knows but Unicode does not count as white space.
_ODD_SPACES = regex.compile("[\x1c-\x1f]")
_SPACES = regex.compile(r"\p{White_Space}+")


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_symbols() -> list[str]:
    """Printable stand-ins of the 256 bytes: themselves where printable, else from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Codec:
    """Encodes and decodes texts; one per worker process."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.symbols = dict(enumerate(_byte_symbols()))
        self._merges(model["merges"])
        self._automaton()
        self._offsets()
        self.words: dict[str, bytes] = {}
        self.fits: dict[tuple[int, int], bool] = {}

    def _merges(self, merges: list) -> None:
        """Rank of each merge by its parts, and the parts of each merged token."""
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (self.ids[left], self.ids[right])
            token = self.ids[left + right]
            self.rank.setdefault(pair, rank)
            self.parts.setdefault(token, pair)
            self.made.setdefault(token, rank)

    def _automaton(self) -> None:
        """Tokens with the word end as one closing character, and each one's next shorter prefix."""
        spelled = {self._spell(t): i for t, i in self.ids.items()}
        self.length = {i: len(s) for s, i in spelled.items()}
        self.shorter: dict[int, int | None] = {}
        self.automaton = ahocorasick.Automaton()
        for text, token in spelled.items():
            self.automaton.add_word(text, (token, len(text) - 1))
            cut = next((text[:n] for n in range(len(text) - 1, 0, -1) if text[:n] in spelled), None)
            self.shorter[token] = spelled[cut] if cut else None
        self.automaton.make_automaton()

    def _spell(self, token: str) -> str:
        return token[: -len(self.suffix)] + "\n" if token.endswith(self.suffix) else token

    def _offsets(self) -> None:
        """All tokens' text, each followed by the joining space, and where each one starts."""
        texts = {i: t.encode() + b" " for t, i in [*self.ids.items(), *self.added.items()]}
        size = max(texts) + 1
        self.sizes = np.array([len(texts.get(i, b"")) for i in range(size)], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(size)), np.uint8)

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int, int]]:
        """The pieces at one edge of a token: (piece, rank that made it, rank that used it up)."""
        until = _NEVER
        while True:
            made = self.made.get(token, -1)
            yield token, made, until
            if made < 0:
                return
            token, until = self.parts[token][side], made

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens apart.

        They are joined if an inner edge piece of each stood side by side and
        their merge ranked before whatever used up either piece. Of equal ranks
        the one further left goes first.
        """
        known = self.fits.get((left, right))
        if known is None:
            lefts = list(self._edge(left, 1))
            known = not any(
                (rank := self.rank.get((a, b), _NEVER)) < a_until
                and rank <= b_until
                and rank < _NEVER
                and a_made < b_until
                and b_made < a_until
                for b, b_made, b_until in self._edge(right, 0)
                for a, a_made, a_until in lefts
            )
            if len(self.fits) >= PAIR_CACHE:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in byte symbols."""
        text = word + "\n"
        longest: list[int | None] = [None] * len(text)
        for end, (token, back) in self.automaton.iter(text):
            longest[end - back] = token  # later matches from one start are longer
        longest.append(None)
        length, shorter, fits = self.length, self.shorter, self.fits
        out: list[int] = []
        dead: set[int] = set()  # positions from which no split fits
        at, token, before = 0, longest[0], None
        while at < len(text):
            while token is not None:
                if before is None or (fits.get((before, token)) or self.compatible(before, token)):
                    if at + length[token] not in dead:
                        break
                token = shorter[token]
            if token is not None:
                out.append(token)
                at += length[token]
                before, token = token, longest[at]
            else:
                dead.add(at)
                if not out:
                    raise ValueError("the vocabulary lacks a byte of this word")
                last = out.pop()
                at -= length[last]
                before, token = (out[-1] if out else None), shorter[last]
        return out

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space, as little-endian 32-bit integers."""
        ids = array("I")
        # Lower-casing goes letter by letter: a final sigma gets no form of its own.
        plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        for piece in self.pieces.findall(plain):
            if not piece.isascii() or not piece.isprintable():
                piece = piece.encode().decode("latin-1").translate(self.symbols)
            ids.extend(self.encode_word(piece))
        out = ids.tobytes()
        if len(self.words) >= WORD_CACHE:
            self.words.clear()
        if len(chunk) <= 100:
            self.words[chunk] = out
        return out

    def _encode_plain(self, text: str) -> bytes:
        chunks = _SPACES.split(text) if _ODD_SPACES.search(text) else text.split()
        known = self.words
        return b"".join([known.get(c) or self._encode_chunk(c) for c in chunks if c])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if "<|" not in text and not any(t in text for t in self.added):
            return self._encode_plain(text)
        return b"".join(
            np.uint32(self.added[part]).astype("<u4").tobytes() if part in self.added else self._encode_plain(part)
            for part in self.specials.split(text)
        )

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of ids: their tokens joined by one space."""
        tokens = np.frombuffer(ids, dtype="<u4")
        if not len(tokens):
            return b""
        sizes = self.sizes[tokens]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[tokens] - ends + sizes, sizes)
        at += np.arange(ends[-1])
        return self.bytes[at[:-1]].tobytes()


@lru_cache(maxsize=1)
def _codec(vocabulary: str) -> Codec:
    """The codec of this worker process, kept with its caches from task to task."""
    return Codec(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, digests: bool = False, decoded: bool = False) -> DataFrame:
    """Encodes the ``text`` of every row.

    Returns doc_id, n_tokens and ids (array of int), and with ``decoded`` the text
    that the ids stand for. With ``digests``, ids and text are replaced by the
    SHA-256 of the ids as little-endian 32-bit integers and of the decoded UTF-8. A null text counts as empty.
    Rows are independent: repeated or null doc_ids give one row each. Other
    columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long"
    schema += ", ids_sha256 string, decoded_sha256 string" if digests else ", ids array<int>"
    schema += ", decoded string" if decoded and not digests else ""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                coded = [codec.encode(t.as_py() or "") for t in part["text"]]
                columns = [part["doc_id"], pa.array([len(c) // 4 for c in coded], pa.int64())]
                names = ["doc_id", "n_tokens"]
                if digests:
                    for name, of in (("ids_sha256", bytes), ("decoded_sha256", codec.decode)):
                        columns.append(pa.array([hashlib.sha256(of(c)).hexdigest() for c in coded], pa.string()))
                        names.append(name)
                else:
                    columns.append(pa.array([np.frombuffer(c, "<i4") for c in coded], pa.list_(pa.int32())))
                    names.append("ids")
                    if decoded:
                        columns.append(pa.array([codec.decode(c).decode() for c in coded], pa.string()))
                        names.append("decoded")
                yield pa.RecordBatch.from_arrays(columns, names)

    return map_batches(docs.select("doc_id", "text"), run, schema)
