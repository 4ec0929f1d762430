"""BPE encoding and decoding of whole texts in batches.

For a batch of texts, the distinct words not met before are merged together by the
numpy rounds of :mod:`shoplens.llm.bpe_merge`; each text is then the run of its words'
token ids. Decoding looks the token strings up again.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.bpe_merge import MergeTable, load_tokenizer

#: Control characters that ``str.split`` takes for white space and the tokenizer does not.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: Distinct stretches a Python worker remembers between batches, and the longest one.
REMEMBERED, LONGEST = 250_000, 40


class BpeCodec:
    """Encoder and decoder of one lower-casing, word-end BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        tokenizer = load_tokenizer(path)
        split = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        strings = {i: s for s, i in tokenizer["model"]["vocab"].items()} | {i: s for s, i in added.items()}
        self.table = MergeTable(tokenizer["model"])
        self.pattern = regex.compile(split)
        self.added = added
        self.strings = [strings.get(i, "") for i in range(max(strings) + 1)]
        self._numbers = list(range(len(self.strings)))  # one object per id, however many words hold it
        self._ids: dict[str, list[int]] = {}

    def _stretches(self, text: str) -> list[str]:
        """Composed, lower-cased text, cut at white space; no word spans two stretches."""
        # A capital sigma has one lower-case letter here, wherever in the word it stands.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [text] if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[bytes | None]) -> list[list[int]]:
        """Token ids of each text; a missing text has none."""
        if not self._ids or len(self._ids) > REMEMBERED:
            self._ids = {special: [i] for special, i in self.added.items()}
        ids, split = self._ids, []
        for text in texts:
            plain = (text or b"").decode("utf-8", "replace")
            parts = re.split(f"({'|'.join(map(re.escape, self.added))})", plain) if self.added else [plain]
            split.append([s for k, p in enumerate(parts) for s in ([p] if k % 2 else self._stretches(p))])
        new = list({s for text in split for s in text if s not in ids})
        words = list(map(self.pattern.findall, new))
        rest = list({w for some in words for w in some if w not in ids})
        tokens, bounds = self.table.merge([w.encode() for w in rest])
        flat, at = [self._numbers[i] for i in tokens.tolist()], bounds.tolist()
        ids.update((w, flat[at[k] : at[k + 1]]) for k, w in enumerate(rest))
        ids.update((s, list(chain.from_iterable(map(ids.__getitem__, some)))) for s, some in zip(new, words, strict=True))
        out = [list(chain.from_iterable(map(ids.__getitem__, text))) for text in split]
        for s in {s for s in chain(new, rest) if len(s) > LONGEST}:
            del ids[s]
        return out

    def decode(self, ids: list[int]) -> str:
        """The token strings of ``ids``, joined by spaces: this vocabulary marks word ends itself."""
        return " ".join(map(self.strings.__getitem__, ids))


def encode_and_decode(documents: DataFrame, tokenizer_path: str, carried: Sequence[Column] = ()) -> DataFrame:
    """Token ids of every whole text and the text they decode to: ``doc_id, ids, decoded``, then the columns ``carried``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored unless carried. Special
    tokens are recognised inside texts and kept when decoding, but never added. A null
    or empty text has no ids and decodes to an empty text. Bytes that are not UTF-8
    are read as the replacement character. Repeated rows are encoded one by one, and an
    empty table gives an empty result.
    """
    codec = documents.sparkSession.sparkContext.broadcast(BpeCodec(tokenizer_path))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Results leave in small batches: ids and decoded text take several times the text's memory.
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            ids = codec.value.encode(batch.column(1).to_pylist())
            decoded = pa.array([codec.value.decode(i) for i in ids], pa.string())
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)].astype(np.int32), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, decoded, *batch.columns[2:]], ["doc_id", "ids", "decoded", *batch.schema.names[2:]])

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"), *carried)
    doc_id, _, *others = texts.schema.fields
    result = T.StructType([doc_id, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType()), *others])
    return texts.mapInArrow(code, result)


def token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """SHA-256 digests of each text's token ids and decoded text, to compare tokenizations cheaply.

    One row per document: ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by
    single spaces) and ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    return encode_and_decode(documents, tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
