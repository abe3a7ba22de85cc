"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as an embedding of the word itself, if the training texts
had it often enough, and the mean embedding of its character trigrams.  The
network reads windows of ``WINDOW`` words that overlap, and a text's
score is the highest of all its windows, however long the text is.

Only whole texts are labelled.  Training therefore starts from random windows
and then goes on with the highest window of each text, leaving out texts that
are labelled toxic while none of their windows looks so.  Everything is numpy.
A text without words, or a null one, scores 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcover.llm.samples import labelled_sample, schema_with
from trailcover.llm.words import ALPHANUMERIC, BASE, Words, gather_runs, read_words, text_slices

WINDOW, STRIDE = 32, 24
HIDDEN = 8
WORD_SIZE = CHAR_SIZE = 8
CHAR_BINS = 4096
MIN_TEXTS = 3
# How many texts of each label are learned from at most, roughly.
PER_LABEL = {0: 3000, 1: 1200}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(words: np.ndarray, seed: int = 1) -> dict[str, np.ndarray]:
    """Random weights; ``words`` are the sorted hashes of the known words, row 0 is for all others."""
    draw = np.random.default_rng(seed)
    part = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    size = WORD_SIZE + CHAR_SIZE
    net = {"known": words, "word": part(len(words) + 1, WORD_SIZE) * np.float32(np.sqrt(len(words) + 1) * 0.1),
           "char": part(CHAR_BINS, CHAR_SIZE) * np.float32(np.sqrt(CHAR_BINS) * 0.1)}
    for way in "fb":
        net |= {f"in_{way}": part(size, 3 * HIDDEN), f"bias_{way}": np.zeros(3 * HIDDEN, np.float32),
                f"gate_{way}": part(HIDDEN, 2 * HIDDEN), f"new_{way}": part(HIDDEN, HIDDEN)}
    return net | {"look": part(2 * HIDDEN, HIDDEN), "look_v": part(HIDDEN), "out": part(2 * HIDDEN), "out_bias": np.zeros(1, np.float32)}


def gru_forward(projected: np.ndarray, words: np.ndarray, gate: np.ndarray, new: np.ndarray, mask: np.ndarray
                ) -> tuple[np.ndarray, list]:
    """States [steps, hidden, windows] over the rows of ``projected`` that ``words`` names.

    Masked steps keep the state.
    """
    n = new.shape[0]
    h = np.zeros((n, words.shape[1]), projected.dtype)
    states, steps = np.empty((len(words), *h.shape), h.dtype), []
    for t in range(len(words)):
        a = np.ascontiguousarray(projected.take(words[t], axis=0).T)
        gates = sigmoid(a[: 2 * n] + gate.T @ h)
        z, r = gates[:n], gates[n:]
        c = np.tanh(a[2 * n :] + new.T @ (r * h))
        steps.append((h, z, r, c))
        h = h + mask[t] * z * (c - h)
        states[t] = h
    return states, steps


def gru_backward(d_states: np.ndarray, steps: list, gate: np.ndarray, new: np.ndarray, mask: np.ndarray):
    """Gradients of the step inputs and of both recurrent matrices."""
    n = new.shape[0]
    d_a = np.empty((len(steps), 3 * n, d_states.shape[2]), d_states.dtype)
    d_gate, d_new, d_h = np.zeros_like(gate), np.zeros_like(new), np.zeros_like(d_states[0])
    for t in range(len(steps) - 1, -1, -1):
        h, z, r, c = steps[t]
        d_h = d_h + d_states[t]
        moved = mask[t] * d_h
        d_c = moved * z * (1 - c * c)
        d_rh = new @ d_c
        d_gates = np.concatenate((moved * (c - h) * z * (1 - z), d_rh * h * r * (1 - r)))
        d_a[t] = np.concatenate((d_gates, d_c))
        d_gate += h @ d_gates.T
        d_new += (r * h) @ d_c.T
        d_h = d_h - moved * z + d_rh * r + gate @ d_gates
    return d_a, d_gate, d_new


def add_rows(n: int, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``n`` rows, each the sum of the ``values`` whose row it is."""
    return np.stack([np.bincount(rows, weights=v, minlength=n) for v in values.T], 1).astype(values.dtype)


def text_words(texts: pa.Array) -> Words:
    """Words of each text; a word that repeats the one before it is read once.

    The texts are read in slices, so that little memory is needed besides the result.
    """
    parts, at, word = [], 0, 0
    for batch in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        words = read_words(batch.column("text"), ALPHANUMERIC)
        keep = np.ones(len(words.hash), bool)
        keep[1:] = words.hash[1:] != words.hash[:-1]
        keep[words.first[:-1][np.diff(words.first) > 0]] = True
        first = np.concatenate(([0], np.cumsum(keep)))[words.first]
        parts.append((words.data, words.text_start[:-1] + at, words.start[keep] + at, words.end[keep] + at,
                      first[:-1] + word, words.hash[keep]))
        at, word = at + len(words.data), word + int(first[-1])
    if not parts:
        return read_words(texts, ALPHANUMERIC)
    data, text_start, start, end, first, hashes = (np.concatenate(x) for x in zip(*parts))
    return Words(data, np.append(text_start, at), start, end, np.append(first, word), hashes)


class WordTable:
    """Distinct words of a batch of texts: their rows in the vocabulary and their trigrams."""

    def __init__(self, words: Words, known: np.ndarray):
        distinct, first, self.which = np.unique(words.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(known, distinct)
        self.row = np.where(known[np.minimum(at, len(known) - 1)] == distinct, at + 1, 0) if len(known) else at * 0
        start, end = words.start[first], words.end[first]
        self.count = end - start
        # Trigrams around every byte, with marks for the word's ends.
        here = gather_runs(words.data, start, self.count).astype(np.uint64)
        left, right = np.roll(here, 1), np.roll(here, -1)
        ends = np.cumsum(self.count)
        left[ends - self.count], right[ends - 1] = 1, 2
        value = (left << np.uint64(16)) | (here << np.uint64(8)) | right
        self.gram = (value * np.uint64(BASE) >> np.uint64(52)).astype(np.intp)
        self.begin = ends - self.count

    def inputs(self, net: dict, use: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Input vectors of all words, or of those in ``use``; their trigrams and whose they are."""
        use = np.arange(len(self.row)) if use is None else use
        gram = gather_runs(self.gram, self.begin[use], self.count[use])
        owner = np.repeat(np.arange(len(use)), self.count[use])
        ends = np.concatenate(([0], np.cumsum(self.count[use])))
        chars = np.add.reduceat(net["char"][gram], ends[:-1], axis=0) / self.count[use, None].astype(np.float32)
        return np.concatenate((net["word"][self.row[use]], chars), 1), gram, owner


def window_starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of every window; windows cover all words."""
    size = np.diff(first)
    count = np.where(size == 0, 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)))
    text = np.repeat(np.arange(len(size)), count)
    start = first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    return start, np.minimum(first[text + 1] - start, WINDOW), text


def network_forward(net: dict, x: np.ndarray, words: np.ndarray, mask: np.ndarray):
    """Logits of windows; ``words`` and ``mask`` are [steps, windows], words being rows of ``x``."""
    kept = {}
    for way, turn in (("f", slice(None)), ("b", slice(None, None, -1))):
        projected = x @ net[f"in_{way}"] + net[f"bias_{way}"]
        kept[way] = gru_forward(projected, words[turn], net[f"gate_{way}"], net[f"new_{way}"], mask[turn])
    states = np.concatenate((kept["f"][0], kept["b"][0][::-1]), 1)
    looked = np.tanh(net["look"].T @ states)
    level = net["look_v"] @ looked - 1e4 * (1 - mask)
    share = np.exp(level - level.max(0))
    share /= share.sum(0)
    pooled = (share[:, None] * states).sum(0)
    return net["out"] @ pooled + net["out_bias"], (kept, states, looked, share, pooled)


def network_gradients(net: dict, table: WordTable, words: np.ndarray, mask: np.ndarray, label: np.ndarray,
                      weight: np.ndarray) -> tuple[float, dict]:
    """Weighted mean log loss over windows and its gradients."""
    use, at = np.unique(words, return_inverse=True)
    at = at.reshape(words.shape)
    x, gram, owner = table.inputs(net, use)
    logit, (kept, states, looked, share, pooled) = network_forward(net, x, at, mask)
    total = weight.sum()
    loss = float((weight * (np.logaddexp(0, logit) - label * logit)).sum() / total)
    d_logit = (weight * (sigmoid(logit) - label) / total).astype(x.dtype)
    grads = {"out": pooled @ d_logit, "out_bias": d_logit.sum(keepdims=True)}
    d_pooled = net["out"][:, None] * d_logit
    d_share = (states * d_pooled).sum(1)
    d_level = share * (d_share - (share * d_share).sum(0))
    grads["look_v"] = (looked * d_level[:, None]).sum((0, 2))
    d_looked = d_level[:, None] * net["look_v"][:, None] * (1 - looked**2)
    grads["look"] = np.tensordot(states, d_looked, ([0, 2], [0, 2]))
    d_states = share[:, None] * d_pooled + net["look"] @ d_looked
    d_x = np.zeros_like(x)
    for way, turn, part in (("f", slice(None), slice(HIDDEN)), ("b", slice(None, None, -1), slice(HIDDEN, None))):
        d_a, grads[f"gate_{way}"], grads[f"new_{way}"] = gru_backward(
            d_states[turn, part], kept[way][1], net[f"gate_{way}"], net[f"new_{way}"], mask[turn])
        d_projected = add_rows(len(x), at[turn].ravel(), d_a.transpose(0, 2, 1).reshape(-1, d_a.shape[1]))
        grads[f"in_{way}"], grads[f"bias_{way}"] = x.T @ d_projected, d_projected.sum(0)
        d_x += d_projected @ net[f"in_{way}"].T
    grads["word"] = add_rows(len(net["word"]), table.row[use], d_x[:, :WORD_SIZE])
    grads["char"] = add_rows(CHAR_BINS, gram, (d_x[:, WORD_SIZE:] / table.count[use, None].astype(x.dtype))[owner])
    return loss, grads


def _window_words(table: WordTable, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word rows [steps, windows] and their mask."""
    step = np.arange(WINDOW)[:, None]
    mask = step < size
    return table.which[start + np.minimum(step, size - 1)], mask.astype(np.float32)


def window_scores(net: dict, table: WordTable, start: np.ndarray, size: np.ndarray, chunk: int = 2048) -> np.ndarray:
    """Logit of each window."""
    x = table.inputs(net)[0]
    return np.concatenate([np.zeros(0, np.float32), *(
        network_forward(net, x, *_window_words(table, start[i : i + chunk], size[i : i + chunk]))[0]
        for i in range(0, len(start), chunk))])


def fit_network(texts: pa.Array, label: np.ndarray, steps: int = 400, batch: int = 512, rate: float = 0.02,
                seed: int = 1) -> dict[str, np.ndarray]:
    """Train on whole texts and their labels, 1 or 0."""
    words = text_words(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
    # Words of enough texts have an embedding of their own.
    order = np.lexsort((text_of, words.hash))
    value, text = words.hash[order], text_of[order]
    fresh = np.concatenate(([True], (value[1:] != value[:-1]) | (text[1:] != text[:-1])))[: len(value)]
    known, seen = np.unique(value[fresh], return_counts=True)
    net = new_network(known[seen >= MIN_TEXTS], seed)
    table = WordTable(words, net["known"])
    start, size, text = window_starts(words.first)
    if not len(start) or len(set(label[text])) < 2:
        # One label only: the network keeps to its share.
        net["out"][:] = 0
        net["out_bias"][:] = 4.0 if len(start) and label[text].all() else -4.0
        return net
    draw = np.random.default_rng(seed)
    rare = float((label[text] == 0).sum()) / max((label[text] == 1).sum(), 1)
    first_window = np.flatnonzero(np.diff(text, prepend=-1))
    n_windows = np.diff(np.append(first_window, len(text)))
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.items() if k != "known"}
    known_row, step, top = table.row.copy(), 0, None
    while step < steps:
        pick = [first_window + draw.integers(0, n_windows) for _ in range(3)]
        if step >= steps // 3:
            # The highest window of every text, besides random ones of clean texts.
            if top is None or step >= looked + steps // 4:
                level = window_scores(net, table, start, size)
                top, looked = np.lexsort((-level, text))[first_window], step
                # Texts labelled toxic in which nothing looks so are taken for mislabelled.
                top = top[(label[text[top]] == 0) | (level[top] > 0)]
            pick = [top, *(p[label[text[p]] == 0] for p in pick[:1])]
        pick = draw.permutation(np.concatenate(pick))
        weight = np.where(label[text[pick]] == 1, min(rare, 3), 1).astype(np.float32)
        # Some clean windows are cut short, as the last ones of texts are.
        short = (label[text[pick]] == 0) & (draw.random(len(pick)) < 0.3)
        length = np.where(short, 1 + draw.integers(0, size[pick]), size[pick])
        for i in range(0, len(pick), batch):
            rows = pick[i : i + batch]
            # Some words are taken for unknown ones, so that these are learned too.
            table.row = np.where(draw.random(len(known_row)) < 0.1, 0, known_row)
            _, grads = network_gradients(net, table, *_window_words(table, start[rows], length[i : i + batch]),
                                         label[text[rows]], weight[i : i + batch])
            step += 1
            for name, g in grads.items():
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net[name] -= (rate * max(1 - step / steps, 0) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                              ).astype(np.float32)
        table.row = known_row
    return net


def text_scores(net: dict, texts: pa.Array) -> np.ndarray:
    """Score of each text, 0 to 1."""
    words = text_words(texts)
    best = np.full(len(texts), -np.inf)
    if len(words.hash):
        start, size, text = window_starts(words.first)
        np.maximum.at(best, text, window_scores(net, WordTable(words, net["known"]), start, size))
    return sigmoid(np.clip(best, -50, 50)) * np.isfinite(best)


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_label: dict[int, int] = PER_LABEL) -> dict[str, np.ndarray]:
    """Fit on about ``per_label`` texts by value of ``labels.toxic``."""
    chosen = labelled_sample(labels, "doc_id", "toxic", per_label).select("doc_id", "toxic")
    # No more labels than ``per_label`` allows, so they go to the texts.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "toxic").toArrow()
    return fit_network(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy().astype(np.float32))


def score_toxicity(documents: DataFrame, net: dict[str, np.ndarray], column: str = "text", out: str = "toxicity") -> DataFrame:
    """``documents`` with the toxicity score of ``column`` in the new column ``out``."""
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def score(batches):
        for batch in text_slices(batches, column):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text_scores(shared.value, batch.column(column)))],
                                             [*batch.schema.names, out])

    documents = documents.drop(out)
    return documents.mapInArrow(score, schema_with(documents, f"`{out}` double"))
