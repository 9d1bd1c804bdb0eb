"""Byte-level BPE encoding by longest match and backtracking, and decoding.

A text's bytes are read as Latin-1 characters, so an Aho-Corasick automaton
over the vocabulary finds every token at every position in one pass.  A
sequence of tokens is the one that BPE's merges produce exactly if each pair of
neighbours is what the merges make of the pair's own bytes; that verdict is
remembered per pair.  So the encoder takes the longest token at each position,
tries shorter ones while the pair with the token before is not compatible, and
steps back where none is.  A position that led nowhere is never tried again,
which keeps the work linear in the text.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from strata.llm.splitting import PartwiseEncoder
from strata.llm.texts import Memo, map_texts


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class ByteBPE:
    """Encoder and decoder for one vocabulary of ranked tokens, which holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, token))
        self.automaton.make_automaton()
        self.next_token = Memo(self._next_token, limit=1_000_000)
        self.shorter = Memo(self._shorter, limit=len(ranks))
        self.halves = Memo(self._halves, limit=len(ranks))
        self.compatible = Memo(self._compatible, limit=1_000_000)
        self.encode_packed = PartwiseEncoder(
            lambda match: b"".join(map(self.packed.__getitem__, self.encode_bytes(match.encode())))
        )

    def _shorter(self, token: bytes) -> bytes | None:
        """The next shorter token that starts ``token``."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _halves(self, token: bytes) -> list[bytes]:
        """The tokens whose merge makes ``token``: what is left when only lower ranks merge."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 32), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= self.ranks[token]:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether merging the pair's bytes gives the pair.

        Its merges are undone from the last one back.  The pair holds unless two
        neighbours across the boundary would have merged before the merge just
        undone; of equal merges, the leftmost comes first.
        """
        (left, right), before = pair, 1 << 32
        while self.ranks.get(left + right, 1 << 32) >= before or left + right not in self.ranks:
            if len(left) == len(right) == 1:
                return True
            undo_left = len(right) == 1 or (len(left) > 1 and self.ranks[left] > self.ranks[right])
            undone = left if undo_left else right
            halves = self.halves[undone]
            if len(halves) != 2:  # no merges lead to this token
                return False
            before = self.ranks[undone] + (not undo_left)
            left, right = (halves[1], right) if undo_left else (left, halves[0])
        return False

    def encode_bytes(self, data: bytes) -> list[bytes]:
        """The tokens of one match of the split pattern."""
        if data in self.ranks or not data:
            return [data] if data else []
        longest = {}  # by first byte; matches come by their last byte, so a longer one replaces a shorter
        for last, (before, token) in self.automaton.iter(data.decode("latin-1")):
            longest[last - before] = token
        tokens, dead, at, end = [b""], set(), 0, len(data)
        token = longest[0]
        while True:
            while token and at + len(token) in dead:
                token = self.next_token[tokens[-1], self.shorter[token]]
            if token:
                tokens.append(token)
                at += len(token)
                if at == end:
                    return tokens[1:]
                token = self.next_token[token, longest[at]]
            else:
                dead.add(at)
                token = tokens.pop()
                at -= len(token)

    def _next_token(self, pair: tuple[bytes, bytes | None]) -> bytes | None:
        """The second token, or the longest one that starts it, which may follow the first."""
        before, token = pair
        while token and before and not self.compatible[before, token]:
            token = self.shorter[token]
        return token

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, without special tokens."""
        return np.frombuffer(self.encode_packed(text), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """The encoder of a rank file; each Python process builds it once."""
    return ByteBPE(read_ranks(path))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every row; null and empty texts give no ids."""

    def start():
        bpe = load(ranks_path)
        return lambda text: (bpe.encode(text).astype("i4"),)

    return map_texts(docs, start, "token_ids array<int>")


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode its ids, and return digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (decoded
    bytes).  A null text counts as empty; repeated rows are repeated.
    """

    def start():
        bpe = load(ranks_path)

        def of(text: str) -> tuple:
            ids = bpe.encode(text)
            return len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()

        return of

    return map_texts(docs, start, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
