"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``distance`` bits are linked.  To find all of them
without comparing all pairs, the 64 bits are split into partitions with a
threshold each.  If the thresholds add up to ``distance - partitions + 1``,
any linked pair is within the threshold of at least one partition (a
generalised pigeonhole), where it meets under a common key.  Bits that tend to
agree are grouped, and thresholds are allotted by dynamic programming on the
expected number of comparisons.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathoflow.llm.components import connected_components
from pathoflow.llm.words import folded_words, text_bytes

BITS = 64
#: A key's fingerprints are compared in blocks of about this many.
BLOCK = 2048
#: Comparisons that cost as much as sending one row through the shuffle.
COMPARISONS_PER_ROW = 2000


def simhash(words: list[bytes], shingle: int) -> int:
    """Majority vote, bit by bit, over the XXH64 (seed 42) of all word shingles.

    Fewer words than a shingle count as one shingle; no words give zero.
    """
    import xxhash

    if not words:
        return 0
    parts = [words[i:] for i in range(min(shingle, len(words)))]
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, zip(*parts)), repeat(42)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    votes = sum(np.unpackbits(hashes[i:i + 4096], axis=1).sum(axis=0, dtype=np.int64)
                for i in range(0, len(hashes), 4096))
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; the 64 bits stand in a signed long."""
    def run(batches):
        for batch in batches:
            values = [simhash(folded_words(t.as_py()), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def as_bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8),
                         axis=1, bitorder="little").astype(np.float64)


def joint_bits(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each two bits, how often both are set."""
    def run(batches):
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = as_bits(batch.column(0).to_numpy())
            both += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), n))],
            names=["cell", "n"])

    sums = np.zeros(BITS * BITS + 1)
    for cell, n in (prints.select("fingerprint").mapInArrow(run, "cell long, n double")
                    .groupBy("cell").agg(F.sum("n")).collect()):
        sums[cell] = n
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def group_bits(both: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Split the bits into groups of equal size, correlated bits together."""
    share = both / max(n, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    close = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for g in range(groups, 0, -1):
        group = [left.pop(int(np.argmax(close[np.ix_(left, left)].sum(axis=1))))]
        while len(group) < (len(left) + len(group)) // g:
            group.append(left.pop(int(np.argmax(close[np.ix_(left, group)].sum(axis=1)))))
        out.append(sorted(group))
    return out


def allot_thresholds(both: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each partition to search, at the least expected cost.

    A partition with threshold t costs one row for every way to leave out t of
    its bits, and the comparisons expected from how often its bits agree.
    """
    n = max(n, 1)
    p = np.diag(both) / n
    best: tuple[float, list] = (np.inf, [])
    for groups in range(1, distance + 2):
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in group_bits(both, n, groups):
            apart = np.array([1.0])
            for b in bits:
                agree = p[b] ** 2 + (1 - p[b]) ** 2
                apart = np.convolve(apart, [agree, 1 - agree])
            costs = {-1: 0.0}
            for t in range(min(distance, 3) + 1):
                met = sum(apart[j] * comb(len(bits) - j, t - j) for j in range(t + 1))
                costs[t] = n * comb(len(bits), t) + n * n / 2 * met / COMPARISONS_PER_ROW
            step: dict[int, tuple[float, list]] = {}
            for used, (cost, plan) in plans.items():
                for t, more in costs.items():
                    at = used + t + 1
                    if at <= distance + 1 and cost + more < step.get(at, (np.inf,))[0]:
                        step[at] = (cost + more, plan + [(bits, t)] * (t >= 0))
            plans = step
        best = min(best, plans.get(distance + 1, best), key=lambda x: x[0])
    return best[1]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (src, dst) that connect all distinct fingerprints within ``distance`` bits.

    Every link is either an edge or follows from a path of edges, so a dense
    group gives about as many edges as it has members.  Keys shared by more
    than ``BLOCK`` fingerprints are split into blocks, and each two blocks
    are compared in a cell of their own.
    """
    n, both = joint_bits(prints)
    keys = []
    for bits, threshold in allot_thresholds(both, n, distance):
        for left_out in combinations(bits, threshold):
            mask = sum(1 << b for b in bits if b not in left_out)
            mask -= (mask >> 63) << 64
            keys.append(F.struct(F.lit(len(keys)).alias("slot"),
                                 F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key")))
    rows = (prints.select("fingerprint", F.explode(F.array(*keys)).alias("k"))
            .select("k.slot", "k.key", "fingerprint"))
    large = (rows.groupBy("slot", "key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
             .where("blocks > 1"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    rows = (rows.join(large, ["slot", "key"], "left").withColumn("own", own)
            .withColumn("other", F.explode(F.when(F.col("blocks") > 1, F.sequence(F.lit(0), F.col("blocks") - 1))
                                           .otherwise(F.array(F.lit(-1).cast("long")))))
            .where("blocks is null or own <> other")
            .select("slot", "key", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), "fingerprint"))
    cell = ["slot", "key", "low", "high"]
    return (rows.repartition(*cell).sortWithinPartitions(*cell)
            .mapInArrow(lambda batches: _compare(batches, distance), "src long, dst long"))


def _compare(batches, distance: int):
    """Edges within each run of equal keys; a run cut off by a batch waits for its rest."""
    held = None
    for batch in batches:
        table = np.stack([np.asarray(c.fill_null(-1)) for c in batch.columns])
        table = table if held is None else np.concatenate([held, table], axis=1)
        last = np.flatnonzero((table[:4, 1:] != table[:4, :-1]).any(axis=0))
        cut = last[-1] + 1 if len(last) else 0
        held = table[:, cut:]
        if cut:
            yield _edges(table[:, :cut], distance)
    if held is not None and held.shape[1]:
        yield _edges(held, distance)


def _edges(table: np.ndarray, distance: int) -> pa.RecordBatch:
    values = table[4]
    starts = np.flatnonzero(np.append(True, (table[:4, 1:] != table[:4, :-1]).any(axis=0)))
    sizes = np.diff(np.append(starts, len(values)))
    first, end = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
    label = np.arange(len(values))
    at, found = np.arange(len(values)), []
    for step in range(1, int(sizes.max())):
        at = at[at + step < end[at]]
        near = at[np.bitwise_count((values[at] ^ values[at + step]).view(np.uint64)) <= distance]
        for i in near[label[near] != label[near + step]]:
            a, b = label[i], label[i + step]
            if a != b:
                found.append((values[i], values[i + step]))
                group = label[first[i]:end[i]]
                group[group == b] = a
    src, dst = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that links of at most ``distance``
    bits reach, the document itself included.  Null, empty and blank texts
    have fingerprint 0 and are linked like any other; copies share a
    fingerprint and are compared once; repeated rows stay; other columns are
    ignored; an empty table gives an empty result.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(links(distinct, distance))
    groups = (distinct.join(groups, distinct.fingerprint == groups.node, "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(groups.join(least, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
