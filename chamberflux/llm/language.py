"""Language identification with a linear-chain conditional random field over words.

Every word gets a score per language from its prefixes, suffixes, inner letter
n-grams and the word itself (the lexicon), and learned transitions link the
languages of neighbouring words. Forward-backward then gives each word of a text,
code-switched or not, the probability of each language.

The model is fitted on the driver from a bounded sample of labelled texts. As
texts carry one label each, spans of texts in different languages are spliced
together for training, so that the transitions learn how languages alternate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chamberflux.llm.texts import add_text_columns
from chamberflux.llm.words import LETTERS, Words, find_words, mix

UNDETERMINED = "und"
#: Labelled texts per language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 300
#: Mean length in words of the spans that are spliced together for training.
SPAN_WORDS = 12

_TABLE_BITS = np.uint64(17)
_SEGMENT = 64
_STEP = 32


def _slots(values: np.ndarray) -> np.ndarray:
    """Rows of the weight table for hashed features; row 0 is never learned and stands for no feature."""
    return ((mix(values) >> (np.uint64(64) - _TABLE_BITS)) | np.uint64(1)).astype(np.int64)


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the letter trigram at every byte, and of the affixes and the lexicon entry of every word."""
    data, lengths = words.data.astype(np.uint64), np.diff(words.offsets)
    ahead = np.concatenate([data, np.zeros(3, np.uint64)])
    left = np.repeat(words.offsets[1:], lengths) - np.arange(len(data))
    trigrams = data | ahead[1:-2] << np.uint64(8) | ahead[2:-1] << np.uint64(16)
    inner = np.where(left >= 3, _slots(trigrams), 0)
    start, stop = words.offsets[:-1], words.offsets[1:]
    columns = [_slots(words.hashes())]
    for size in (1, 2, 3):
        mask = np.uint64((1 << 8 * size) - 1)
        for kind, place in ((1, start), (2, stop - size)):
            gram = trigrams[np.maximum(place, 0)] & mask
            columns.append(np.where(lengths >= size, _slots(gram + np.uint64((size * 4 + kind) << 32)), 0))
    return inner, np.stack(columns, axis=1)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature rows by language
    transitions: np.ndarray  # scores, from row to column

    def emissions(self, words: Words) -> np.ndarray:
        """Score of each language for each word, scaled so that the best is 1."""
        inner, whole = word_features(words)
        return _potentials(_scores(self.weights, inner, whole, words.offsets[:-1]))

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Probability of each language for each word."""
        return marginals(self.emissions(words), np.exp(self.transitions), words.first)


def _scores(weights: np.ndarray, inner: np.ndarray, whole: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.add.reduceat(weights[inner], starts, axis=0)
    for column in whole.T:
        total += weights[column]
    return total


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)).astype(np.float64)


def _scaled(values: np.ndarray) -> np.ndarray:
    axes = tuple(range(1, values.ndim))
    return values / values.sum(axis=axes, keepdims=True)


def marginals(potentials: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward-backward over many word sequences at once; sequence i has rows first[i] to first[i + 1].

    Sequences are cut into segments. A product of matrices says what each segment
    does to any state entering it; carried along the segments, these give the
    exact state at every border, and all segments are then worked through side by
    side. A very long text thus takes no longer than many short ones.
    """
    k = transitions.shape[0]
    counts = np.diff(first)
    pieces = -(-counts // _SEGMENT)
    owner = np.repeat(np.arange(len(counts)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = first[:-1][owner] + number * _SEGMENT
    length = np.minimum(_SEGMENT, first[1:][owner] - start)
    entering, leaving = np.ones((len(owner), k)), np.ones((len(owner), k))

    if len(owner) and pieces.max() > 1:
        long = np.flatnonzero(pieces[owner] > 1)
        product = np.broadcast_to(np.eye(k), (len(long), k, k)).copy()
        for t in range(_SEGMENT):
            on = length[long] > t
            product[on] = _scaled((product[on] @ transitions) * potentials[start[long[on]] + t][:, None, :])
        whole = np.zeros((len(owner), k, k))
        whole[long] = product
        for step in range(1, int(pieces.max())):
            here = np.flatnonzero(number == step) if step < 4 else here[pieces[owner[here]] > step] + 1
            entering[here] = _scaled(np.einsum("ni,nij->nj", entering[here - 1], whole[here - 1]))
        last = pieces[owner] - 1 - number
        for step in range(1, int(pieces.max())):
            here = np.flatnonzero(last == step) if step < 4 else here[number[here] > 0] - 1
            leaving[here] = _scaled(np.einsum("nij,nj->ni", whole[here + 1], leaving[here + 1]))

    forward = np.empty_like(potentials)
    state = entering
    for t in range(int(length.max(initial=0))):
        on = np.flatnonzero(length > t)
        before = state[on] @ transitions if t else np.where((number[on] > 0)[:, None], state[on] @ transitions, 1.0)
        state[on] = forward[start[on] + t] = _scaled(before * potentials[start[on] + t])
    result, state = np.empty_like(potentials), leaving
    for t in range(int(length.max(initial=0)) - 1, -1, -1):
        on = np.flatnonzero(length > t)
        at = start[on] + t
        result[at] = _scaled(forward[at] * state[on])
        state[on] = _scaled((potentials[at] * state[on]) @ transitions.T)
    return result


def fit(texts: list[str], labels: list[str], rounds: int = 4, rate: float = 0.3) -> LanguageModel:
    """Maximum-likelihood weights by adaptive gradient steps over spliced sequences of ``_STEP`` words."""
    languages = sorted(set(labels))
    random = np.random.default_rng(5)
    words = find_words(pc.utf8_lower(pa.array(texts, pa.string())), LETTERS)
    count = len(words.offsets) - 1
    truth = np.repeat(np.searchsorted(languages, labels), words.counts)
    inner, whole = word_features(words)
    sizes = np.diff(words.offsets)

    k = len(languages)
    model = LanguageModel(languages, np.zeros((1 << int(_TABLE_BITS), k), np.float32), np.zeros((k, k)))
    squares, transition_squares = np.full(model.weights.shape, 1e-2, np.float32), np.full((k, k), 1e-2)
    for _ in range(rounds if k > 1 else 0):
        cuts = np.unique(np.concatenate([words.first, np.flatnonzero(random.random(count) < 1 / SPAN_WORDS), [count]]))
        spans = random.permutation(len(cuts) - 1)
        order = np.concatenate([np.arange(cuts[s], cuts[s + 1]) for s in spans] or [np.zeros(0, int)])
        batch = 1024 * _STEP
        for begin in range(0, len(order) // _STEP * _STEP, batch):
            own = order[begin : begin + batch]
            own = own[: len(own) // _STEP * _STEP]
            length = sizes[own]
            starts = np.cumsum(length) - length
            letters = np.repeat(words.offsets[own] - starts, length) + np.arange(length.sum())
            potentials = _potentials(_scores(model.weights, inner[letters], whole[own], starts))
            factor = np.exp(model.transitions)
            first = np.arange(0, len(own) + 1, _STEP)
            error = marginals(potentials, factor, first)
            pairs = _pair_expectations(potentials, factor) - _pair_counts(truth[own], k)
            error[np.arange(len(own)), truth[own]] -= 1
            gradient = np.zeros_like(model.weights)
            for label in range(k):
                gradient[:, label] = np.bincount(inner[letters], np.repeat(error[:, label], length), len(gradient))
                for column in whole[own].T:
                    gradient[:, label] += np.bincount(column, error[:, label], len(gradient))
            gradient[0] = 0
            gradient /= len(own) / _STEP
            pairs /= len(own) / _STEP
            squares += gradient**2
            transition_squares += pairs**2
            model.weights -= rate * gradient / np.sqrt(squares)
            model.transitions -= rate * pairs / np.sqrt(transition_squares)
    return model


def _pair_counts(truth: np.ndarray, k: int) -> np.ndarray:
    steps = truth.reshape(-1, _STEP)
    return np.bincount((steps[:, :-1] * k + steps[:, 1:]).ravel(), minlength=k * k).reshape(k, k).astype(float)


def _pair_expectations(potentials: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Expected number of each transition over sequences of ``_STEP`` words."""
    steps = potentials.reshape(-1, _STEP, potentials.shape[1])
    after = np.ones_like(steps)
    for t in range(_STEP - 2, -1, -1):
        after[:, t] = _scaled((steps[:, t + 1] * after[:, t + 1]) @ factor.T)
    total, state = np.zeros_like(factor), _scaled(steps[:, 0])
    for t in range(1, _STEP):
        joint = state[:, :, None] * factor * (steps[:, t] * after[:, t])[:, None, :]
        total += _scaled(joint).sum(axis=0)
        state = _scaled((state @ factor) * steps[:, t])
    return total


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language of ``labelled(text, lang)``, picked by a hash of the text."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    usable = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sample = usable.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language).collect()
    return fit([r.text for r in sample], [r.lang for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` and ``lang_pred, lang_score, lang_certainty``.

    lang_pred is the language with the largest expected share of the text's words
    and lang_score that share; on a tie the first in alphabetical order wins.
    lang_certainty is the mean, over the words, of the probability of each word's own
    best language: high for code-switched text, low for text in no known language. A
    text that is null or has no letters is ``und`` with score and certainty 0, and so is every
    text if no labelled text was there to learn from. Existing columns of these
    names are replaced.
    """
    languages = pa.array([*model.languages, UNDETERMINED], pa.string())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        words = find_words(pc.utf8_lower(texts), LETTERS)
        shares, certainty = np.zeros((len(texts), len(model.languages) + 1)), np.zeros(len(texts))
        some = np.flatnonzero(words.counts)
        if len(some) and model.languages:
            each = model.word_probabilities(words)
            shares[some, :-1] = np.add.reduceat(each, words.first[some], axis=0) / words.counts[some, None]
            certainty[some] = np.add.reduceat(each.max(axis=1), words.first[some]) / words.counts[some]
        lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        shares[~lettered] = certainty[~lettered] = 0
        best = np.where(shares.any(axis=1), shares.argmax(axis=1), len(model.languages))
        return [languages.take(pa.array(best)), *(pa.array(np.minimum(x, 1.0)) for x in (shares[np.arange(len(texts)), best], certainty))]

    return add_text_columns(docs, "lang_pred string, lang_score double, lang_certainty double", identify)


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
