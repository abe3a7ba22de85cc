"""Language identification in two steps: first the family, then the language within it.

Families, and the languages of one family, are told apart by one-versus-one
linear support vector machines over the shares of byte n-grams in a text, so
closely related languages are compared only with each other.  The shares are
summed over the whole text; a text of any length costs one pass over its bytes.

A text that is null or has no letter is ``und`` with score 0.  The score of
other texts is the confidence in the family times that in the language.  With
no training texts every text is ``und``; with one language all texts have it.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trailcover.llm.samples import labelled_sample, schema_with
from trailcover.llm.words import BASE, LOWER, text_bytes, text_slices

# ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa"),
}
BINS = 4096
LENGTHS = (1, 2, 3, 4)
UNKNOWN = "und"
PER_LANGUAGE = 1500


class LanguageModel(NamedTuple):
    """Weights of all pairwise machines, one column each; pairs are positions in ``names``."""

    weights: np.ndarray
    bias: np.ndarray
    families: list[str]
    languages: dict[str, list[str]]
    pairs: list[tuple[str, int, int]]


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def _gram_bins(data: np.ndarray):
    """For each n-gram length, the bin of the n-gram that starts at each byte."""
    value = np.zeros(len(data), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        if len(data) < n:
            return
        value = value[: len(data) - n + 1] * np.uint64(257) + data[n - 1 :] + np.uint64(1)
        if n in LENGTHS:
            yield n, (value * np.uint64(BASE) >> np.uint64(52)).astype(np.intp)


def gram_shares(texts: pa.Array) -> np.ndarray:
    """One row per text: the share of its n-grams in each bin."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), BINS), np.float32)
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        for _, bins in _gram_bins(LOWER[data[a:b]]):
            out[row] += np.bincount(bins, minlength=BINS)
        out[row] /= max(out[row].sum(), 1)
    return out


def fit_machine(x: np.ndarray, side: np.ndarray, rounds: int = 300, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss by accelerated gradient steps; ``side`` is 1 or -1."""
    weight = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
    step = 0.5 / (1 + ridge + np.linalg.norm(x, axis=1).max() ** 2)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for t in range(1, rounds + 1):
        slack = np.maximum(0, 1 - side * (x @ ahead[:-1] + ahead[-1]))
        pull = weight * side * slack * 2
        gradient = np.append(ridge * ahead[:-1] - pull @ x, -pull.sum())
        before, w = w, ahead - step * gradient
        ahead = w + (t - 1) / (t + 2) * (w - before)
    return w[:-1], float(w[-1])


def fit_languages(texts: pa.Array, labels: list[str]) -> LanguageModel:
    """Fit the machines between families and between the languages of each family."""
    names = np.array(labels, object)
    kin = np.array([family_of(x) for x in labels], object)
    families = sorted(set(kin))
    languages = {f: sorted(set(names[kin == f])) for f in families}
    x = gram_shares(texts)
    # Rare n-grams weigh as much as common ones.
    scale = 1 / np.sqrt(x.mean(0) + 1e-5) if len(x) else np.ones(BINS, np.float32)
    x *= scale
    weights, bias, pairs = [], [], []
    for level, of, members in [("", kin, families), *((f, names, languages[f]) for f in families)]:
        for a, b in combinations(range(len(members)), 2):
            rows = (of == members[a]) | (of == members[b])
            w, c = fit_machine(x[rows], np.where(of[rows] == members[a], 1, -1).astype(np.float32))
            weights.append(w * scale)
            bias.append(c)
            pairs.append((level, a, b))
    return LanguageModel(np.array(weights, np.float32).reshape(-1, BINS).T.copy(), np.array(bias), families, languages, pairs)


def machine_margins(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """One row per text with the margin of every machine."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    total = np.zeros((len(texts), len(model.pairs)))
    count = np.zeros(len(texts))
    for n, bins in _gram_bins(data):
        ends = np.maximum(offsets[1:] - n + 1, offsets[:-1])
        ends, starts = np.minimum(ends, len(bins)), np.minimum(offsets[:-1], len(bins))
        count += ends - starts
        for k in range(len(model.pairs)):
            sums = np.concatenate(([0.0], np.cumsum(model.weights[:, k][bins], dtype=np.float64)))
            total[:, k] += sums[ends] - sums[starts]
    return total / np.maximum(count, 1)[:, None] + model.bias


def _decide(margins: np.ndarray, pairs: list[tuple[int, int, int]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Winner among ``n`` members and the confidence in it; the first of equals wins."""
    votes = np.full((len(margins), n), 1.0 if n == 1 else 0.0)
    for k, a, b in pairs:
        first = 1 / (1 + np.exp(-np.clip(3 * margins[:, k], -30, 30)))
        votes[:, a] += first / (n - 1)
        votes[:, b] += (1 - first) / (n - 1)
    return votes.argmax(1), votes.max(1)


def predict_languages(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    out = np.full(len(texts), UNKNOWN, object)
    score = np.zeros(len(texts))
    known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not model.families or not known.any():
        return out.tolist(), score
    margins = machine_margins(model, texts)
    of = lambda level: [(k, a, b) for k, (at, a, b) in enumerate(model.pairs) if at == level]
    family, sure = _decide(margins, of(""), len(model.families))
    for i, name in enumerate(model.families):
        rows = known & (family == i)
        best, own = _decide(margins[rows], of(name), len(model.languages[name]))
        out[rows] = np.array(model.languages[name], object)[best]
        score[rows] = sure[rows] * own
    return out.tolist(), score


def learn_languages(documents: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents (doc_id, text, lang) of each language."""
    rows = documents.where("text is not null and lang is not null")
    sample = labelled_sample(rows, "doc_id", "lang", per_language).select("text", "lang").toArrow()
    return fit_languages(sample.column("text").combine_chunks(), sample.column("lang").to_pylist())


def identify_languages(documents: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """``documents`` with the columns ``lang_pred`` and ``score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        for batch in text_slices(batches, column):
            languages, score = predict_languages(shared.value, batch.column(column))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(score)],
                                             [*batch.schema.names, "lang_pred", "score"])

    documents = documents.drop("lang_pred", "score")
    return documents.mapInArrow(identify, schema_with(documents, "lang_pred string, score double"))
