"""Near-copies of whole texts by SimHash, compared bit plane by bit plane.

Every text gets a 64-bit fingerprint: the majority vote over the hashes of its word
shingles. Two texts are linked when their fingerprints differ in at most
``max_distance`` bits, and :func:`near_copy_groups` labels the connected groups.

Only distinct fingerprints are compared, so exact copies cost nothing. Fingerprints
within three bits agree on at least one of four 16-bit pieces; they meet in the
*bucket* of that piece. Inside buckets the fingerprints are stored vertically, one bit
plane per bit position. Comparing every lane with the lane ``d`` places on is then one
XOR per plane for thousands of pairs, whose distances are kept in carry-save counters;
a block of lanes is left as soon as all its distances are over the limit. A bucket
reports which fingerprints hang together, never its pairs, so a large group of
near-copies gives as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.components import connected_components
from shoplens.sources.workspace import shared_root

HASH_SEED = 42
#: A bucket with more fingerprints is cut into chunks of about this size, compared two by two.
CHUNK = 20_000
#: Fingerprints of small buckets that are compared together.
BATCH = 100_000
#: Bytes of a bit plane (eight lanes each) that are compared before looking whether any lane is still near.
BLOCK = 8192


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority fingerprint of one UTF-8 text, as a signed 64-bit number; zero for a text without words.

    ASCII capitals are lowered and words are split at ASCII white space. A text with
    fewer words than ``shingle`` is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), (starts[len(words) - n + 1 :] - 1).tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 8192):
        votes += np.unpackbits(hashes[i : i + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            0, dtype=np.int64
        )
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every whole text; a null text counts as an empty one."""

    def of_texts(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle) for t in text], pa.int64())

    return documents.select("doc_id", F.arrow_udf(of_texts, "bigint")(F.col("text").cast("binary")).alias("fingerprint"))


def _near_lanes(planes: np.ndarray, shifted: np.ndarray, same: np.ndarray, max_distance: int) -> np.ndarray:
    """Lanes whose bits in ``planes`` and ``shifted`` differ in at most ``max_distance`` places, of those set in ``same``."""
    found = []
    bits = max_distance.bit_length()
    for at in range(0, same.size, BLOCK):
        over = ~same[at : at + BLOCK]
        # Counters start so that one difference too many carries out of the highest bit.
        start = 2**bits - 1 - max_distance
        counter = [np.full(over.size, 255 if start >> k & 1 else 0, np.uint8) for k in range(bits)]
        for p in range(len(planes)):
            carry = planes[p, at : at + over.size] ^ shifted[p, at : at + over.size]
            for digit in counter:
                both = digit & carry
                digit ^= carry
                carry = both
            over |= carry
            if p % 8 == 7 and over.min() == 255:
                break
        else:
            found.append(np.flatnonzero(np.unpackbits(~over)) + 8 * at)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (each lane's smallest connected lane) after linking lanes ``a`` with lanes ``b``."""
    while (apart := group[a] != group[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        parent = np.arange(group.size)
        np.minimum.at(parent, high, low)
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up
        group = parent[group]
    return group


def linked_in_buckets(buckets: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint the place of the first one it hangs together with in its bucket.

    ``buckets`` is sorted; ``prints`` are unsigned 64-bit numbers.
    """
    n = prints.size
    first = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(np.r_[first, n])
    size = np.repeat(sizes, sizes)
    order = np.argsort(-size, kind="stable")  # large buckets first: each distance needs only a prefix
    size, bucket = size[order], np.repeat(np.arange(sizes.size), sizes)[order]
    bits = np.unpackbits(prints[order].astype("<u8").view(np.uint8).reshape(n, 8), axis=1)
    planes = [np.ascontiguousarray(np.packbits(bits[s:], axis=0).T) for s in range(min(8, n))]
    group = np.arange(n)
    for d in range(1, int(sizes.max())):
        lanes = int(np.searchsorted(-size, -d, side="left")) - d  # of buckets with more than d members
        same = np.packbits(bucket[:lanes] == bucket[d : d + lanes])
        near = _near_lanes(planes[0], planes[d % 8][:, d // 8 :], same, max_distance)
        if near.size:
            group = _join(group, near, near + d)
    out = np.empty(n, np.int64)
    out[order] = order[group]
    return out


def _bucket_links(max_distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(buckets: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            first = linked_in_buckets(buckets, prints.view(np.uint64), max_distance)
            mine = np.flatnonzero(first != np.arange(first.size))
            return pa.RecordBatch.from_arrays([pa.array(prints[mine]), pa.array(prints[first[mine]])], ["a", "b"])

        buckets, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            buckets = np.r_[buckets, batch.column(0).to_numpy()]
            prints = np.r_[prints, batch.column(1).to_numpy()]
            if buckets.size >= BATCH and buckets[0] != buckets[-1]:
                cut = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
                yield solved(buckets[:cut], prints[:cut])
                buckets, prints = buckets[cut:], prints[cut:]
        if buckets.size:
            yield solved(buckets, prints)

    return links


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_distance`` bits (3 at most).

    The links span the same connected groups as all near pairs, with at most one link
    per fingerprint and bucket.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3: four pieces find no more")
    pieces = F.array(*(F.shiftrightunsigned("fingerprint", 16 * p).bitwiseAND(0xFFFF) + p * 65536 for p in range(4)))
    placed = prints.select("fingerprint", F.explode(pieces).alias("piece"))
    # At most 4 x 65,536 pieces exist, so this table has a fixed bound.
    full = placed.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CHUNK)
    chunks = F.coalesce(F.ceil(F.col("n") / CHUNK), F.lit(1))
    dealt = placed.join(F.broadcast(full), "piece", "left").select(
        "fingerprint", "piece", chunks.alias("chunks"), F.pmod(F.xxhash64("fingerprint"), chunks).alias("chunk")
    )
    # Each chunk meets every other one; those of a bucket in one chunk meet once.
    others = F.expr("IF(chunks = 1, array(0L), filter(sequence(0L, chunks - 1), c -> c != chunk))")
    met = dealt.withColumn("other", F.explode(others)).select(
        (
            F.col("piece").cast("bigint") * 2**40
            + F.least("chunk", "other") * 2**20
            + F.greatest("chunk", "other")
        ).alias("bucket"),
        "fingerprint",
    )
    return (
        met.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_bucket_links(max_distance), "a bigint, b bigint")
        .distinct()
    )


def near_copy_groups(documents: DataFrame, *, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The group of near-copies of every document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hexadecimal digits and ``component_id`` the smallest
    ``doc_id`` that can be reached over links of at most ``max_distance`` differing bits,
    the document itself included. Texts are used whole; null, empty and wordless texts
    have fingerprint zero and link like any other. Repeated rows stay, in one group. A
    null ``doc_id`` never names a group unless all its members are null. Other columns
    are ignored, and an empty table gives an empty result.
    """
    shared_root(documents.sparkSession)
    prints = fingerprints(documents, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(distinct, max_distance)
    groups = connected_components(links)
    joined = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    member = joined.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
