"""Token counts that follow edits without encoding the whole text again.

A document keeps a segment tree.  Its leaves are stretches of text cut where
byte-level BPE always cuts, so their token counts add up; every node holds the
characters and tokens below it.  An edit finds its leaves by their characters,
encodes those again, with a neighbour where the edit touched a boundary, and
corrects the sums on the way up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm.byte_bpe import read_ranks
from strata.llm.splitting import SPLIT_PATTERN, PartwiseEncoder, next_cut

LEAF_CHARS = 512
TREE_FIELDS = "tree_chars array<int>, tree_tokens array<int>"


@lru_cache(maxsize=2)
def _encoder(ranks_path: str) -> PartwiseEncoder:
    bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
    return PartwiseEncoder(lambda match: np.array(bpe.encode_ordinary(match), "<u4").tobytes())


class TokenTree:
    """Node 1 is the root, node ``n`` has children ``2 n`` and ``2 n + 1``, the second half are leaves."""

    def __init__(self, encode: PartwiseEncoder, chars: list[int], tokens: list[int]):
        self.encode, self.chars, self.tokens = encode, chars, tokens

    @classmethod
    def of(cls, encode: PartwiseEncoder, text: str) -> TokenTree:
        ends, at = [], 0
        while at < len(text) or not ends:
            end = next_cut(text, at + LEAF_CHARS)
            ends.append((end - at, len(encode(text[at:end])) // 4))
            at = end
        half = 1 << (len(ends) - 1).bit_length()
        sums = [(0, 0)] * half + ends + [(0, 0)] * (half - len(ends))
        tree = cls(encode, *map(list, zip(*sums)))
        for node in range(half - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it starts."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if at >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, new: str) -> tuple[str, int]:
        """Replace ``text[start:end]``; returns the new text and how many characters were encoded."""
        edited, grown = text[:start] + new + text[end:], len(new) - (end - start)
        last_char = max(len(text) - 1, 0)
        first, begin = self._leaf(min(start, last_char))
        last, at = self._leaf(min(max(start, end - 1), last_char))
        stop = at + self.chars[last]
        while begin and next_cut(edited, begin) != begin:
            first, begin = self._leaf(begin - 1)
        while stop < len(text) and next_cut(edited, stop + grown) != stop + grown:
            last, at = self._leaf(stop)
            stop = at + self.chars[last]
        for leaf in range(first, last + 1):
            self.chars[leaf] = self.tokens[leaf] = 0
        self.chars[first] = stop + grown - begin
        self.tokens[first] = len(self.encode(edited[begin : stop + grown])) // 4
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2
        return edited, self.chars[first]


def _add_columns(rows: DataFrame, fields: str, start) -> DataFrame:
    """``rows`` with more columns: ``start()`` gives a task its function of one row."""
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([*rows.schema.fields, *added.fields])
    arrow = to_arrow_schema(schema)
    types = [f.type for f in list(arrow)[len(rows.columns) :]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = start()
        for batch in batches:
            columns = list(zip(*[of(*row) for row in zip(*batch.columns)])) or [[] for _ in types]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns, types)], schema=arrow)

    return rows.mapInArrow(run, schema)


def with_token_trees(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` and each text's tree, to be stored; a null text has the tree of an empty one."""
    at = docs.columns.index("text")

    def start():
        def of(*row) -> tuple:
            tree = TokenTree.of(_encoder(ranks_path), row[at].as_py() or "")
            return tree.chars, tree.tokens

        return of

    return _add_columns(docs, TREE_FIELDS, start)


def recount(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token counts before and after edits, from stored trees.

    ``docs`` has ``doc_id``, ``text``, the columns of :func:`with_token_trees`
    and ``edits``, an array of (start, end, text) in characters, each applied to
    what the one before it left.  Null edits change nothing.  Returns ``doc_id``,
    ``tokens_before``, ``tokens_after`` and ``chars_encoded``.
    """
    rows = docs.select("doc_id", "text", "edits", "tree_chars", "tree_tokens")

    def start():
        def of(_, text, edits, chars, tokens) -> tuple:
            tree, now, encoded = TokenTree(_encoder(ranks_path), chars.as_py(), tokens.as_py()), text.as_py() or "", 0
            before = tree.tokens[1]
            for edit in edits.as_py() or []:
                now, some = tree.edit(now, *edit.values())
                encoded += some
            return before, tree.tokens[1], encoded

        return of

    return _add_columns(rows, "tokens_before bigint, tokens_after bigint, chars_encoded bigint", start).select("doc_id", "tokens_before", "tokens_after", "chars_encoded")
