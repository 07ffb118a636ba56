"""Near-duplicate documents by b-bit MinHash.

Documents with equal shingle sets are one node. A node's minima under many hash
functions form bands; nodes that agree in a band are candidates. Of each minimum
only the low bits are kept, as bit planes, and counting equal lanes estimates a
pair's similarity once chance agreement is taken out. Pairs that may reach the
threshold are confirmed on their full sets.

Large groups of near copies never expand into all pairs. First, every member is
compared with a pivot of its bands, and components join. Members still apart from
others in a band are then paired by their rarest shingles: a pair can only reach the
threshold if it meets early enough in that order, which rules out loose copies of
one text that differ too much from each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.components import components
from ridewise.llm.encoding import encoder
from ridewise.llm.session import prepare, stored, text_column

#: 32 bands of 4 minima miss a pair at 0.75 with a chance of about 5 in a million.
BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
LOW_BITS = 4
#: How far an estimate may fall below the threshold: six standard deviations at 0.75.
MARGIN = 0.25
#: With how many pivots of each band its members are compared, pass by pass, before the rest is compared exactly.
#: The second pass meets most components of a band: a member that resembles only some of a large group finds one of them.
PIVOTS = (1, 12)
#: Most likely pivots that are compared in full with each member in a pass.
TRIES = 3
#: Distinct words whose hashes a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
#: Bytes of one Arrow batch: a worker holds its texts, their shingles and the stored sets at the same time.
BATCH_BYTES = 4 * 1024 * 1024
#: Bytes stored as they are of each shingle's hash; the one above them is stored in little more than a bit.
HASH_BYTES = 5

_RANDOM = np.random.default_rng(20_240_229)
_FACTORS = _RANDOM.integers(0, 2**63, (MINIMA, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, (MINIMA, 1), np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str, size: int, words: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; fewer words than ``size`` are one shingle."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = mixed(out + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(out)


def minima_of(shingles: np.ndarray) -> np.ndarray:
    out = np.full(MINIMA, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        out = np.minimum(out, (shingles[at:at + 4096] * _FACTORS + _SHIFTS).min(axis=1))
    return out


def band_keys(minima: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T:
        keys = mixed(keys + column)
    return keys.view(np.int64)


def low_bit_planes(minima: np.ndarray) -> np.ndarray:
    """The low bits of all minima, packed plane by plane into 64-bit words."""
    planes = (mixed(minima) >> np.arange(LOW_BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8), axis=1, bitorder="little").view(np.int64).ravel()


def estimate(a: str, b: str) -> Column:
    """Similarity of two packed signatures: the share of equal lanes, corrected for chance agreement."""
    words = MINIMA // 64
    different = [" | ".join(f"({a}[{p * words + w}] ^ {b}[{p * words + w}])" for p in range(LOW_BITS)) for w in range(words)]
    equal = f"(1 - ({' + '.join(f'bit_count({d})' for d in different)}) / {MINIMA})"
    return F.expr(f"({equal} - {2.0**-LOW_BITS}D) / {1 - 2.0**-LOW_BITS}D")


def packed(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of sorted hashes: five bytes each, then their rising first bytes as a bitmap.

    In the bitmap, the hash at place i with first byte b sets bit i + b.
    """
    first = np.zeros(len(shingles) + 256, np.uint8)
    first[np.arange(len(shingles)) + (shingles >> np.uint64(56)).astype(np.int64)] = 1
    rest = shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 7 - HASH_BYTES:7]
    return rest.tobytes() + np.packbits(first).tobytes()


def hashes(data: bytes) -> np.ndarray:
    """The hashes of a ``packed`` shingle set, in ascending order."""
    n = (len(data) - 32) * 8 // (8 * HASH_BYTES + 1)
    out = np.zeros((n, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(data, np.uint8, n * HASH_BYTES).reshape(-1, HASH_BYTES)
    first = np.unpackbits(np.frombuffer(data, np.uint8, offset=n * HASH_BYTES))
    out[:, HASH_BYTES] = np.flatnonzero(first) - np.arange(n)
    return out.view("<i8").ravel()


def describe(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles and node of every row; bands, signature and shingles with a node's first row of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker may still hold encoders and their words from an earlier step of the session.
        encoder.cache_clear()
        words, seen = WordHashes(), set()
        for batch in batches:
            if len(words) > REMEMBERED_WORDS:
                words.clear()
            rows = []
            for text in batch.column("text").to_pylist():
                shingles = shingle_hashes(text, size, words)
                node = blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
                if node is None or node in seen:
                    rows.append((len(shingles), node, None, None, None))
                    continue
                seen.add(node)
                minima = minima_of(shingles)
                rows.append((len(shingles), node, band_keys(minima), low_bit_planes(minima), packed(shingles)))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "text_key", "n_shingles", "node", "bands", "signature", "shingles"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs), F.xxhash64(text_column(docs)).alias("text_key")).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, node binary, bands array<long>, signature array<long>, shingles binary")


def rare_shingle_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (node, root, shingles) with different roots that can be ``percent`` percent similar.

    With all sets in one order, rarest shingles first, the place of the first shared
    shingle bounds how many can be shared from there on. Nodes go by short numbers here, since a
    row per shingle is written and shuffled; shingles of a single node only count.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("number").to_pylist(), batch.column("shingles").to_pylist()):
                found = hashes(data)
                yield pa.RecordBatch.from_pydict({
                    "number": np.full(len(found), number), "n": np.full(len(found), len(found), np.int32), "shingle": found})

    nodes = stored(nodes.select("node", "root", "shingles").withColumn("number", F.monotonically_increasing_id()), "apart")
    shingles = nodes.select("number", "shingles").mapInArrow(spread, "number long, n int, shingle long")
    shingles = stored(shingles, "apart-shingles")
    common = shingles.groupBy("shingle").agg(F.count("*").alias("rows")).where("rows > 1")
    own = Window.partitionBy("number")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("rows", "shingle"))
    early = shingles.join(common, "shingle").withColumn("place", place).where(f"100 * (n - place + 1) >= {percent} * n")
    early = stored(early.join(nodes.select("number", "node", "root"), "number").select("node", "root", "n", "shingle", "place"), "early")
    x = early.select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("node", "root", "n", "place")))
    y = early.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "root", "n", "place")))
    reach = f"{100 + percent} * (least(n_a - place_a, n_b - place_b) + 1) >= {percent} * (n_a + n_b)"
    return (x.join(y, "shingle").where(f"node_a < node_b AND root_a <> root_b AND {reach}")
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = hashes(x.as_py()), hashes(y.as_py())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(check, "a binary, b binary")


def merged(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components of the links (a, b) together with those found before."""
    if roots is not None:
        links = links.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return components(links)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` percent.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Returns a
    row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links), kept (doc_id is component_id) and
    component, equal for all rows of a group, and text_key, a hash of the text. Null or empty texts link with nothing
    and have no component. Rows sharing a doc_id are compared by their own texts;
    other columns are ignored.
    """
    prepare(docs.sparkSession, BATCH_BYTES)
    rows = stored(describe(docs, shingle_words), "shingles")
    banded = rows.where("bands IS NOT NULL").select("node", F.explode("bands").alias("key")).distinct()
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = stored(banded.join(shared, "key"), "bands")
    sets = stored(
        rows.where("bands IS NOT NULL").select("node", "signature", "shingles")
        .join(members.select("node").distinct(), "node", "leftsemi").dropDuplicates(["node"]), "sets")

    def likely(pairs: DataFrame) -> DataFrame:
        x = sets.select(F.col("node").alias("a"), F.col("signature").alias("x"))
        y = sets.select(F.col("node").alias("b"), F.col("signature").alias("y"))
        return (pairs.distinct().join(x, "a").join(y, "b").select("a", "b", estimate("x", "y").alias("similarity"))
                .where(F.col("similarity") >= percent / 100 - MARGIN))

    def placed() -> DataFrame:
        """Every member of a band with the root of its component so far."""
        if roots is None:
            return members.withColumn("root", F.col("node"))
        return members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    roots = None
    for step, count in enumerate(PIVOTS):
        band = Window.partitionBy("key").orderBy(F.xxhash64("node", F.lit(step)), "node")
        pivots = (placed().withColumn("place", F.row_number().over(band)).where(F.col("place") <= count)
                  .select("key", F.col("node").alias("b"), F.col("root").alias("pivot_root")))
        pairs = likely(placed().join(pivots, "key").where("root <> pivot_root").select(F.col("node").alias("a"), "b"))
        closest = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
        best = pairs.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= TRIES).select("a", "b")
        roots = merged(roots, stored(confirmed(best, sets, percent), "links"))

    split = placed().groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = placed().join(split.select("key"), "key").select("node", "root").distinct()
    pairs = likely(rare_shingle_pairs(apart.join(sets, "node"), percent))
    roots = merged(roots, stored(confirmed(pairs, sets, percent), "links"))

    firsts = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    answer = firsts.join(groups, "root").select("node", "component_id", F.hex("root").alias("component"))
    return (
        rows.select("doc_id", "text_key", "n_shingles", "node").join(answer, "node", "left")
        .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                "component", "text_key")
    )
