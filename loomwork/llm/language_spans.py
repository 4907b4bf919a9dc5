"""Language identification with spans for texts that mix languages.

A word's script leaves only the languages written in it. Character trigrams score the
word for each of those, and a Viterbi pass over the words, which charges a penalty for
every switch, labels runs of words. A text's language is the one with the most letters.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Unicode ranges of letters by script: name, first and last code point.
SCRIPTS = (
    ("latin", 0x0041, 0x024F),
    ("greek", 0x0370, 0x03FF),
    ("cyrillic", 0x0400, 0x052F),
    ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF),
    ("arabic", 0x0600, 0x06FF),
    ("devanagari", 0x0900, 0x097F),
    ("bengali", 0x0980, 0x09FF),
    ("tamil", 0x0B80, 0x0BFF),
    ("thai", 0x0E00, 0x0E7F),
    ("georgian", 0x10A0, 0x10FF),
    ("latin", 0x1E00, 0x1EFF),
    ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF),
)
UNKNOWN = "und"
#: Columns that hold what was found out about a text.
LABELS = ("lang_pred", "score", "spans")
_WORD = re.compile(r"[^\W\d_]+")
RESULT = (
    "lang_pred string, score double, "
    "spans array<struct<lang:string,first_word:int,n_words:int>>"
)


@cache
def script_of(letter: str) -> str:
    code = ord(letter)
    return next((name for name, first, last in SCRIPTS if first <= code <= last), "other")


class LanguageModel:
    """Trigram log-probabilities and scripts per language, from counted trigrams.

    ``grams`` yields (language, trigram, count), where words have a space at either end.
    """

    def __init__(self, grams: Iterable[tuple[str, str, int]], switch_penalty: float = 12.0):
        grams = list(grams)
        self.languages = sorted({lang for lang, _, _ in grams})
        self.switch_penalty = switch_penalty
        place = {lang: i for i, lang in enumerate(self.languages)}
        totals = np.zeros(len(place))
        scripts: dict[str, np.ndarray] = {}
        counts: dict[str, np.ndarray] = {}
        for lang, gram, n in grams:
            counts.setdefault(gram, np.zeros(len(place)))[place[lang]] += n
            scripts.setdefault(script_of(gram[1]), np.zeros(len(place)))[place[lang]] += n
            totals[place[lang]] += n
        spread = totals + 0.5 * (len(counts) + 1)
        # A row of weights per known trigram, and the last one for all others.
        self.rows = {gram: row for row, gram in enumerate(counts)}
        unseen = np.log(0.5 / spread) if len(place) else totals
        self.weights = np.array([*(np.log((c + 0.5) / spread) for c in counts.values()), unseen])
        self.scripts = {s: c >= 0.02 * totals for s, c in scripts.items()}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of lower-case words (rows) per language; impossible ones are far below.

        All words are added up together, one trigram per step, longest first.
        """
        words_by_length = sorted(range(len(words)), key=lambda i: -len(words[i]))
        lengths = np.array([len(words[i]) for i in words_by_length], np.int64)
        starts = np.cumsum(lengths) - lengths
        grams: list[int] = []
        for i in words_by_length:
            edged = f" {words[i]} "
            grams += [self.rows.get(edged[k : k + 3], -1) for k in range(len(words[i]))]
        rows, sums = np.array(grams, np.int64), np.zeros((len(words), len(self.languages)))
        for step in range(lengths.max(initial=0)):
            m = np.searchsorted(-lengths, -step)
            sums[:m] += self.weights[rows[starts[:m] + step]]
        scores = np.empty_like(sums)
        scores[words_by_length] = sums
        unused = np.zeros(len(self.languages), bool)
        allowed = np.array([self.scripts.get(script_of(word[0]), unused) for word in words])
        allowed = allowed.reshape(scores.shape)
        scores = np.where(allowed, scores - scores.max(axis=1, keepdims=True), -1000.0)
        scores[~allowed.any(axis=1)] = 0.0  # a script that no learned language uses
        return scores.astype(np.float32)


def viterbi(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, penalty: float):
    """Best label per word for many texts at once; text i has rows ``starts[i]`` onwards.

    All texts advance together, one word per step, longest first.
    """
    if not len(scores):
        return np.zeros(0, np.int16)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    best = np.zeros((len(starts), scores.shape[1]), np.float32)
    from_other = np.zeros(scores.shape, bool)
    leader = np.zeros(len(scores), np.int16)
    for step in range(steps):
        m = active[step]
        at, held = starts[:m] + step, best[:m]
        leader[at] = top = held.argmax(axis=1)
        switched = held[np.arange(m), top][:, None] - (penalty if step else 0.0)
        from_other[at] = switched > held
        best[:m] = np.maximum(held, switched) + scores[at]
    labels = np.zeros(len(scores), np.int16)
    now = best.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        m = active[step]
        at, own = starts[:m] + step, now[:m]
        labels[at] = own
        now[:m] = np.where(from_other[at, own], leader[at], own)
    return labels


def learn_languages(
    docs: DataFrame, docs_per_language: int = 400, switch_penalty: float = 12.0
) -> LanguageModel:
    """Count the trigrams of a fixed sample: for each non-null ``lang``, the whole texts of the
    ``docs_per_language`` rows whose hashed ``doc_id`` is smallest. Only ids and languages
    are read to choose them."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where("lang is not null")
        .select("lang", "doc_id")
        .withColumn("n", F.row_number().over(first))
        .where(F.col("n") <= docs_per_language)
        .select("lang", "doc_id")
    )
    words = (
        docs.select("lang", "doc_id", "text")
        .join(F.broadcast(chosen), ["lang", "doc_id"])
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    edged = F.concat(F.lit(" "), "word", F.lit(" "))
    places = F.sequence(F.lit(1), F.char_length("word"))
    grams = words.select(
        "lang",
        "count",
        F.explode(F.transform(places, lambda i: F.substring(edged, i, F.lit(3)))).alias("gram"),
    )
    counted = grams.groupBy("lang", "gram").agg(F.sum("count").alias("n"))
    return LanguageModel(map(tuple, counted.collect()), switch_penalty)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and spans to ``docs``, which needs ``text``.

    ``score`` is the share of letters labelled with ``lang_pred``. Texts that are null or
    have no letter get ``und``, score 0 and no spans; so does every text if the model knows
    no language. Columns of ``docs`` with the names of the results are replaced. Whole
    texts are read; all other columns pass through unchanged.
    """
    names = list(LABELS)
    docs = docs.drop(*names)

    def labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.languages
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__  # a new word gets the next row of the table
        table = np.zeros((0, len(languages)), np.float32)
        size = np.zeros(0, np.int64)
        kind = pa.list_(
            pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])
        )
        for batch in (whole.slice(k, 1000) for whole in batches for k in range(0, whole.num_rows, 1000)):
            if len(known) > 200_000:
                known.clear()
                table, size = table[:0], size[:0]
            words: list[np.ndarray] = []
            for text in batch.column(batch.schema.get_field_index("text")):
                found = _WORD.findall((text.as_py() or "").lower()) if languages else []
                words.append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
            new = list(islice(known, len(table), None))
            parts = [new[k : k + 10_000] for k in range(0, len(new), 10_000)]
            table = np.concatenate([table, *map(model.word_scores, parts)])
            # Number signs such as ½ count as word characters, but are no letters.
            letters_in = [len(w) if w.isalpha() or any(map(str.isalpha, w)) else 0 for w in new]
            size = np.concatenate([size, np.array(letters_in, np.int64)])
            flat = np.concatenate(words) if words else np.zeros(0, np.int32)
            owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
            flat, owner = flat[size[flat] > 0], owner[size[flat] > 0]
            lengths = np.bincount(owner, minlength=len(words))
            starts = np.cumsum(lengths) - lengths
            labels = viterbi(table[flat], starts, lengths, model.switch_penalty)
            letters = size[flat]
            # Letters per text and language.
            wide = max(1, len(languages))
            sums = np.bincount(owner * wide + labels, letters, len(words) * wide)
            sums = sums.reshape(len(words), wide)
            changed = np.ones(len(flat), bool)
            changed[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
            edges = np.flatnonzero(changed)
            spans: list[list[dict]] = [[] for _ in words]
            for at, stop in zip(edges, [*edges[1:], len(flat)]):
                i = owner[at]
                spans[i].append(
                    {
                        "lang": languages[labels[at]],
                        "first_word": at - starts[i],
                        "n_words": stop - at,
                    }
                )
            some = lengths > 0
            best = sums.argmax(axis=1)
            share = sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1)
            results = [
                pa.array([languages[b] if s else UNKNOWN for b, s in zip(best, some)], pa.string()),
                pa.array(np.where(some, share, 0.0)),
                pa.array(spans, kind),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *results], [*batch.schema.names, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(labelled, f"{fields}, {RESULT}")
