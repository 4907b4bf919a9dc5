"""N-gram language model as a weighted automaton with failure arcs, at corpus scale.

States are the word n-grams of the training texts. An arc to the next word carries its
smoothed log-probability; a failure arc leads to the state without the oldest word and
carries the cost of backing off. The whole model may be far larger than one machine, so
each batch of texts asks for the counts of its own n-grams and gets just the part of the
automaton that its texts can reach, then runs over them once from left to right.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.staging import partitions

END = "\n"  # no word holds white space
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, each text followed by one end token, and the
    number of tokens per text. Words are separated by white space; A-Z count as lower case."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    filled = pc.not_equal(words, "")
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    coded = words.filter(filled).dictionary_encode()
    vocabulary = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object))
    counts = np.bincount(owner, minlength=len(texts)) + 1
    tokens = np.full(int(counts.sum()), pd.util.hash_array(np.array([END], object))[0], np.uint64)
    if len(owner):
        tokens[np.arange(len(owner)) + owner] = vocabulary[coded.indices.to_numpy()]
    return tokens, counts


def ngram_keys(tokens: np.ndarray, counts: np.ndarray, order: int) -> list[np.ndarray]:
    """Per length up to ``order``, the hash of the n-gram that ends at each token. A text
    starts as if an end token stood before it; longer n-grams reaching further are 0."""
    start = np.repeat(np.cumsum(counts) - counts, counts)
    place = np.arange(len(tokens)) - start
    end = pd.util.hash_array(np.array([END], object))[0]
    keys = [tokens]
    for n in range(2, order + 1):
        before = np.roll(keys[-1], 1)
        before[place == 0] = end if n == 2 else 0
        key = (before ^ np.uint64(n)) * _MIX
        key = ((key ^ (key >> np.uint64(31))) + tokens) * _MIX
        key ^= key >> np.uint64(29)
        key[before == 0] = 0
        keys.append(key)
    return keys


def traverse(
    counts: np.ndarray, found: list[np.ndarray], total: float, share: float, first: int
) -> tuple[np.ndarray, np.ndarray]:
    """Log10-probabilities of texts under the single-word model and under the automaton.

    ``found[n - 1]`` has the training count of the n-gram ending at each token, ``total``
    the single-word normaliser, ``first`` the count of the start history. Longer n-grams
    get ``share`` of the probability in every state. All texts advance one token per step.
    """
    order = len(found)
    starts = np.cumsum(counts) - counts
    smooth = (found[0] + 0.5) / total
    base = np.add.reduceat(np.log10(smooth), starts) if len(counts) else np.zeros(0)
    arcs = [np.log10(smooth)]
    for n in range(1, order):
        history = np.roll(found[n - 1], 1).astype(np.float64)
        history[starts] = first if n == 1 else 0
        seen = share * found[n] / np.maximum(history, 1) + (1 - share) * smooth
        smooth = np.where(history > 0, seen, smooth)
        arcs.append(np.log10(smooth))
    back_off = np.log10(1 - share)
    longest = np.argsort(-counts, kind="stable")
    begins, lengths = starts[longest], counts[longest]
    score = np.zeros(len(counts))
    state = np.full(len(counts), min(order - 1, int(first > 0)))  # words the state remembers
    for step in range(int(lengths[0]) if len(lengths) else 0):
        m = int(np.searchsorted(-lengths, -step, side="left"))
        at, now = begins[:m] + step, state[:m]
        added, pending = np.zeros(m), np.ones(m, bool)
        for n in range(order - 1, 0, -1):
            here = pending & (now == n)
            arc = here & (found[n][at] > 0)
            score[:m][arc] += added[arc] + arcs[n][at[arc]]
            pending &= ~arc
            failed = here & ~arc
            added[failed] += back_off
            now = np.where(failed, n - 1, now)
        score[:m][pending] += added[pending] + arcs[0][at[pending]]
        reached = np.where(pending, 0, now) + 1
        state[:m] = np.where(found[0][at] > 0, np.minimum(reached, order - 1), 0)
    result = np.zeros(len(counts))
    result[longest] = score
    return base, result


def score_texts(
    docs: DataFrame, training: str, order: int = 2, share: float = 0.5, batch_tokens: int = 3_000_000
) -> DataFrame:
    """Score every whole ``text`` under a model of the rows that fulfil ``training`` (SQL).

    ``docs`` needs doc_id and text; other columns may be used by ``training`` and are
    dropped. Null text counts as empty: one end token. Returns doc_id, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (single words with 0.5 added to
    every count) and score (log10-probability under n-grams up to ``order`` words).
    Repeated rows are scored, and counted, one by one. N-grams are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(F.expr(training), F.lit(False)).alias("training"))

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, counts = word_hashes(batch.column(0))
            learned = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), counts)
            found, n = np.unique(tokens[learned], return_counts=True)
            # The null word counts the tokens of the other texts.
            word = pa.array(np.append(found.view(np.int64), 0), mask=np.arange(len(found) + 1) == len(found))
            n = pa.array(np.append(n, np.count_nonzero(~learned)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([word, n], ["word", "n"])

    counted = docs.select("text", "training").mapInArrow(words, "word long, n long")
    learned = F.col("word").isNotNull()
    train_tokens, distinct, all_tokens = (
        counted.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .agg(F.sum(F.when(learned, F.col("n"))), F.count("word"), F.sum("n"))
        .first()
    )
    train_tokens = train_tokens or 0
    total = train_tokens + 0.5 * (distinct + 1)
    # Batches and buckets of n-grams grow in number, not in size.
    parts = max(partitions(spark), -(-(all_tokens or 0) // batch_tokens))
    batched = docs.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    batched = batched.repartition(parts, "batch")
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
    first_key = int(pd.util.hash_array(np.array([END], object))[0])

    def distinct_keys(table: pa.Table):
        tokens, counts = word_hashes(table["text"].combine_chunks())
        keys = ngram_keys(tokens, counts, order)
        flat = np.concatenate([*keys, np.array([first_key], np.uint64)])
        found, place = np.unique(flat, return_inverse=True)
        return counts, found, place

    def requests(table: pa.Table) -> pa.Table:
        counts, found, place = distinct_keys(table)
        used = np.repeat(table["training"].to_numpy(), counts)
        n = np.bincount(place[:-1], np.tile(used, order), len(found)).astype(np.int64)
        cuts = [0, *np.searchsorted(found, edges).tolist(), len(found)]
        rows = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table(
            {
                "batch": pa.array([table["batch"][0].as_py()] * len(rows), pa.int32()),
                "bucket": pa.array([k for k, _, _ in rows], pa.int32()),
                # Byte planes of sorted keys compress better than the keys.
                "keys": pa.array([_planes(found[a:b]) for _, a, b in rows], pa.binary()),
                "counts": pa.array([_planes(n[a:b]) for _, a, b in rows], pa.binary()),
            }
        )

    def answers(table: pa.Table) -> pa.Table:
        keys = [_unplanes(k.as_py(), np.uint64) for k in table["keys"]]
        n = np.concatenate([_unplanes(k.as_py(), np.int64) for k in table["counts"]])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, n)[place].astype(np.int64)
        stops = np.cumsum([len(k) for k in keys])
        return pa.table(
            {
                "batch": table["batch"],
                "bucket": table["bucket"],
                "totals": pa.array(
                    [_planes(totals[b - len(k) : b]) for k, b in zip(keys, stops)], pa.binary()
                ),
            }
        )

    def scores(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({f.name: pa.array([], f.type) for f in result})
        counts, found, place = distinct_keys(table)
        replies = replies.sort_by("bucket")
        totals = np.concatenate([_unplanes(t.as_py(), np.int64) for t in replies["totals"]])[place]
        tables = np.split(totals[:-1], order)
        base, score = traverse(counts, tables, total, share, totals[-1])
        starts = np.cumsum(counts) - counts
        known = np.add.reduceat((tables[0] > 0).astype(np.int64), starts)
        tokens = np.full(len(counts), train_tokens, np.int64)
        columns = [table["doc_id"], counts, known, tokens, base, score]
        return pa.table(columns, schema=result)

    arrow_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[
        docs.schema["doc_id"].dataType.simpleString()
    ]
    result = pa.schema(
        [
            ("doc_id", arrow_id),
            ("n_tokens", pa.int64()),
            ("n_known", pa.int64()),
            ("train_tokens", pa.int64()),
            ("base_score", pa.float64()),
            ("score", pa.float64()),
        ]
    )
    asked = batched.groupBy("batch").applyInArrow(
        requests, "batch int, bucket int, keys binary, counts binary"
    )
    told = asked.groupBy("bucket").applyInArrow(answers, "batch int, bucket int, totals binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        batched.groupBy("batch")
        .cogroup(told.groupBy("batch"))
        .applyInArrow(
            scores,
            f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
    )


def _planes(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplanes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()
