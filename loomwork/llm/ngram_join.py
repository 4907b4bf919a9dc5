"""Jaccard similarity join of texts on their sets of word n-grams, by MinHash banding."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwork.llm.components import class_report, connected_components
from loomwork.llm.link_blocks import spanning_labels
from loomwork.llm.staging import lookup, partitions, sorted_groups
from loomwork.session import stage

_MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` hashes needed to find a pair of that similarity with that recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word n-grams of each text, sorted, one text after another, and where
    each text's set starts (one more entry than texts).

    Words are separated by white space; letters A-Z count as lower case. A text of fewer
    words has one n-gram, all its words; a text without words has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    tokens = split.flatten()
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    filled = pc.not_equal(tokens, "")
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    coded = tokens.filter(filled).dictionary_encode()
    if not len(coded):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    vocabulary = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False))
    hashes = vocabulary[coded.indices.to_numpy()]
    counts = np.bincount(owner, minlength=len(texts))
    stops = np.cumsum(counts)
    at = np.arange(len(hashes))
    first = at == (stops - counts)[owner]
    left = stops[owner] - at  # words from here to the end of the text
    grams = np.full(len(hashes), 7, np.uint64)
    for k in range(words):
        grams = np.where(
            left > k, (grams ^ np.roll(hashes, -k)) * _MIX ^ (grams >> np.uint64(29)), grams
        )
    whole = (left >= words) | first
    owner, grams = owner[whole], grams[whole]
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    owner, grams = owner[fresh], grams[fresh]
    return grams, np.searchsorted(owner, np.arange(len(texts) + 1))


def similar_pairs(
    grams: np.ndarray, starts: np.ndarray, similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets whose Jaccard similarity is large enough, by counting shared n-grams."""
    size = np.diff(starts)
    n = len(size)
    owner = np.repeat(np.arange(n), size)
    order = np.argsort(grams, kind="stable")
    _, code, shared_by = np.unique(grams, return_inverse=True, return_counts=True)
    first = np.cumsum(shared_by) - shared_by
    sharers = owner[order]  # sets of each n-gram, ascending
    for i in range(n - 1):
        own = code[starts[i] : starts[i + 1]]
        own = own[shared_by[own] > 1]
        if not len(own):
            continue
        lengths = shared_by[own]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(first[own] - ends + lengths, lengths)
        common = np.bincount(sharers[places], minlength=n)[i + 1 :]
        other = size[i + 1 :]
        # common / (union) >= similarity, with whole numbers on either side
        j = np.flatnonzero(common >= similarity * (size[i] + other - common) - 1e-9)
        j = j[common[j] > 0]
        if len(j):
            yield np.full(len(j), i), j + i + 1


def comparison_groups(shared: DataFrame, block_texts: int) -> DataFrame:
    """Which texts to compare with each other: ``doc_id, band, key, blocks``.

    ``shared`` has a row for each class in each band group of two or more: class_id, band, key,
    low (the smallest class there) and n (classes there). Near copies meet in many bands, so
    it is cheapest to compare all that band groups connect, once (band -1). But where chance
    hits chain texts that have little in common, what is connected grows with the corpus, and
    each band group is compared by itself. For each connected part the way is taken that
    sends fewer texts, counting a group of several blocks once for each.
    """
    parts = connected_components(shared.select(F.col("class_id").alias("a"), F.col("low").alias("b")))
    parts = stage(parts.withColumnRenamed("node", "class_id"), "connected-texts")

    def blocks(n) -> Column:
        return F.ceil(n / block_texts)

    apart = (
        shared.where("class_id = low")
        .join(parts, "class_id")
        .groupBy("component")
        .agg(F.sum(F.col("n") * blocks(F.col("n"))).alias("sent_apart"))
    )
    sizes = parts.groupBy("component").agg(F.count("*").alias("size")).join(apart, "component")
    together = F.col("size") * blocks(F.col("size")) <= F.col("sent_apart")
    sized = stage(parts.join(sizes.withColumn("together", together), "component"), "sized-parts")
    whole = sized.where("together").select(
        "class_id", F.lit(-1).alias("band"), F.col("component").alias("key"), blocks(F.col("size")).alias("blocks")
    )
    split = shared.join(sized.where("not together").select("class_id"), "class_id").select(
        "class_id", "band", "key", blocks(F.col("n")).alias("blocks")
    )
    return whole.unionByName(split)


def link_texts(
    docs: DataFrame,
    similarity: float = 0.8,
    words: int = 5,
    rows: int = 6,
    recall: float = 0.999,
    block_texts: int = 1024,
) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``similarity``.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Returns per row:
    doc_id, n_links (other documents linked directly), component_id (smallest doc_id
    reachable over links) and kept. Texts without words (null and empty ones too) link with
    nothing. ``doc_id`` should be unique: repeated rows are copies of each other, and of different
    texts under one id only the smallest is compared with others.

    Documents with equal sets form one class, joined once. The number of bands follows from
    ``rows`` and the wanted ``recall`` for a pair just similar enough. Classes that meet in a
    band are compared on their full sets, in the groups that ``comparison_groups`` chooses,
    large ones in blocks of ``block_texts``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    bands = bands_for(similarity, recall, rows)
    seeds = np.random.default_rng(1).integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2)
    seeds += np.uint64(1)

    def signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                grams, starts = ngram_sets(batch.column(1), words)
                some = np.flatnonzero(np.diff(starts))
                keys = np.zeros((len(some), bands), np.uint64)
                for k, seed in enumerate(seeds if len(some) else ()):
                    mixed = grams * seed
                    mixed ^= mixed >> np.uint64(32)
                    least = np.minimum.reduceat(mixed, starts[some])
                    keys[:, k // rows] = (keys[:, k // rows] ^ least) * _MIX
                digests = [
                    hashlib.blake2b(grams[a:b].tobytes(), digest_size=16).digest()
                    for a, b in zip(starts[:-1], starts[1:])
                ]
                lists = iter(keys.view(np.int64).tolist())
                filled = np.diff(starts) > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([d if f else None for d, f in zip(digests, filled)], pa.binary()),
                        pa.array([next(lists) if f else None for f in filled], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "digest", "bands"],
                )

    signed = stage(
        docs.mapInArrow(signatures, "doc_id long, digest binary, bands array<long>"), "signatures"
    )
    classes = stage(
        signed.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"), F.first("bands").alias("bands")),
        "text-classes",
    )
    members = signed.select("doc_id", "digest").join(classes.drop("bands"), "digest", "left")
    banded = classes.select("class_id", F.posexplode("bands").alias("band", "key"))
    buckets = (
        banded.groupBy("band", "key")
        .agg(F.min("class_id").alias("low"), F.count("*").alias("n"))
        .where("n > 1")
    )
    shared = stage(banded.join(buckets, ["band", "key"]), "band-groups")
    # Only groups of a single band need to know in which bands their texts met before.
    met = F.when(F.col("band") > 0, F.slice("bands", F.lit(1), F.greatest("band", F.lit(1))))
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    placed = stage(
        comparison_groups(shared, block_texts)
        .join(classes.select("class_id", "class_size", "bands"), "class_id")
        .select(
            F.col("class_id").alias("doc_id"), "band", "key", "class_size",
            F.col("blocks").cast("int").alias("blocks"), block.alias("block"), met.alias("met"),
        ),
        "candidate-groups",
    )

    key = ["band", "key", "first", "second"]

    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, key):
            # A repeated doc_id brings its texts along more than once; one is enough.
            ids = group["doc_id"].to_numpy()
            _, once = np.unique(ids, return_index=True)
            group = group.take(np.sort(once))
            ids, weights = group["doc_id"].to_numpy(), group["class_size"].to_numpy()
            blocks = group["block"].to_numpy()
            across = group["first"][0].as_py() != group["second"][0].as_py()
            met = None
            if group["band"][0].as_py() > 0:
                met = group["met"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            grams, starts = ngram_sets(group["text"].combine_chunks(), words)
            n_links, hits = np.zeros(len(ids), np.int64), []
            for a, b in similar_pairs(grams, starts, similarity):
                if across:  # pairs within a block are counted in the block's own task
                    apart = blocks[a] != blocks[b]
                    a, b = a[apart], b[apart]
                if met is not None:  # a pair counts in the first band it shares
                    fresh = (met[a] != met[b]).all(1)
                    a, b = a[fresh], b[fresh]
                np.add.at(n_links, a, weights[b])
                np.add.at(n_links, b, weights[a])
                hits.append((a.astype(np.int32), b.astype(np.int32)))
            root = ids[spanning_labels(len(ids), hits)]
            some = n_links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(n_links[some]), pa.array(root[some])],
                ["class_id", "n_links", "root"],
            )

    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    found = stage(
        lookup(docs, placed, "doc_id")
        .withColumn("partner", partner)
        .withColumn("first", F.least("block", "partner"))
        .withColumn("second", F.greatest("block", "partner"))
        .select(*key, "doc_id", "class_size", "block", "met", "text")
        .repartition(partitions(spark), *key)
        .sortWithinPartitions(*key, "doc_id", "text")
        .mapInArrow(verified, "class_id long, n_links long, root long"),
        "text-links",
    )
    edges = found.select(F.col("class_id").alias("a"), F.col("root").alias("b"))
    return class_report(members, found.select("class_id", "n_links"), edges, "doc_id")
