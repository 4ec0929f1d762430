"""Counting tokens without encoding: most pieces of a text are whole vocabulary entries.

Before the job starts, every vocabulary string is merged once, and those that come out
as a single token are proven whole. In a text, a piece that is one of them counts one
token straight from a lookup; only the remaining pieces go through the merge rounds of
:mod:`shoplens.llm.bpe_merge`, once per distinct piece and batch.
"""

from __future__ import annotations

import re
from contextlib import suppress
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.bpe_merge import MergeTable, byte_letters, load_tokenizer

#: How byte-level BPE cuts a text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same cuts, at white space only.
STRETCHES = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Control characters that only the ``re`` module takes for white space.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: Distinct stretches a Python worker remembers between batches, and the longest one.
REMEMBERED, LONGEST = 400_000, 40


class TokenCounter:
    """Token counts of texts under one byte-level BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        tokenizer = load_tokenizer(path)
        self.table = MergeTable(tokenizer["model"])
        self.special = [t["content"] for t in tokenizer["added_tokens"]]
        self.whole = self._whole_tokens(tokenizer["model"]["vocab"])
        self._counts: dict[str, int] = {}

    def _whole_tokens(self, vocab: dict[str, int]) -> frozenset[str]:
        """The vocabulary strings that the merge rules turn into exactly one token."""
        value = {c: b for b, c in enumerate(byte_letters())}
        strings = [bytes(value[c] for c in s) for s in vocab if all(c in value for c in s)]
        _, bounds = self.table.merge(strings)
        whole = set()
        for string, n in zip(strings, np.diff(bounds), strict=True):
            if n == 1:
                with suppress(UnicodeDecodeError):  # part of a character: never a whole piece
                    whole.add(string.decode())
        return frozenset(whole)

    def count(self, texts: list[bytes | None]) -> list[int]:
        """Tokens of each text; a missing text has none."""
        if not self._counts or len(self._counts) > REMEMBERED:
            self._counts = dict.fromkeys(self.whole, 1)
        counts = self._counts
        split, extra = [], []
        for text in texts:
            plain = (text or b"").decode("utf-8", "replace")
            parts = re.split("|".join(map(re.escape, self.special)), plain) if self.special else [plain]
            extra.append(len(parts) - 1)
            split.append([s for part in parts for s in self._stretches(part)])
        new = list({s for text in split for s in text if s not in counts})
        pieces = list(map(PIECES.findall, new))
        rest = list({p for some in pieces for p in some if p not in counts})
        _, bounds = self.table.merge([p.encode() for p in rest])
        counts.update(zip(rest, np.diff(bounds).tolist(), strict=True))
        counts.update((s, sum(map(counts.__getitem__, some))) for s, some in zip(new, pieces, strict=True))
        totals = [sum(map(counts.__getitem__, text)) + more for text, more in zip(split, extra, strict=True)]
        for s in {s for s in chain(new, rest) if len(s) > LONGEST}:
            del counts[s]
        return totals

    @staticmethod
    def _stretches(text: str) -> list[str]:
        """``text`` cut at white space as PIECES cuts there; no piece spans two stretches."""
        return [text] if SEPARATORS.search(text) else STRETCHES.findall(text)


def count_tokens(documents: DataFrame, tokenizer_path: str, *, limit: int = 512) -> DataFrame:
    """Token count of every whole text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. The strings
    of special tokens inside a text count one token each; nothing is added, cut or
    padded. A null or empty text has zero bytes and tokens. Bytes that are not UTF-8
    count as the replacement character. Repeated rows are counted one by one, and an
    empty table gives an empty result.
    """
    counter = documents.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_path))

    def tokens(text: pa.Array) -> pa.Array:
        return pa.array(
            [n for i in range(0, len(text), 256) for n in counter.value.count(text.slice(i, 256).to_pylist())],
            pa.int64(),
        )

    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.arrow_udf(tokens, "bigint")(F.col("text").cast("binary")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
