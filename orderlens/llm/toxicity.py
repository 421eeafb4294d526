"""Toxicity of texts, scored by a small bidirectional recurrent network written with numpy.

Each word enters as a learned vector of the word plus the mean of learned
vectors of its character triples, so unseen spellings count too.  Gated
recurrent units read overlapping windows of words in both directions, attention
pools their outputs, and a text's score is that of its most toxic window.
Training uses a bounded sample of labelled texts; scoring reads every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import arrays
from orderlens.llm.storage import text_session

WINDOW, STEP = 32, 16
UNITS = INPUTS = 8
WORD_VECTORS, CHARACTER_VECTORS = 1 << 15, 1 << 12
#: Texts of the sample that must hold a word for it to get a vector of its own.
FEWEST_TEXTS = 5
#: Learning rate of the vector tables, as a share of the others'.
TABLE_PACE = 0.1
#: Windows that pass through the network together.
TOGETHER = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _tanh(x: np.ndarray) -> np.ndarray:
    return 2 / (1 + np.exp(-2 * x)) - 1


@dataclass
class Words:
    """Distinct words of some texts as places in the vector tables, and the texts as windows of them."""

    word: np.ndarray
    triples: np.ndarray
    triple_starts: np.ndarray
    windows: np.ndarray
    document: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        starts, ends, hashes, first = arrays.words(data, offsets, lower=True, between=arrays.NO_LETTER)
        distinct, one, index = np.unique(hashes, return_index=True, return_inverse=True)
        # Character triples of each distinct word, with a border on both sides.
        size = ends[one] - starts[one]
        triple_starts = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(triple_starts, size)
        at, size = np.repeat(starts[one], size) + place, np.repeat(size, size)
        text = arrays.LOWER_ASCII[data].astype(np.uint64)
        left = np.where(place > 0, text[np.maximum(at - 1, 0)], 0)
        right = np.where(place < size - 1, text[np.minimum(at + 1, max(len(text) - 1, 0))], 0) if len(text) else left
        triples = arrays.mix((left << np.uint64(16)) | (text[at] << np.uint64(8)) | right) % np.uint64(CHARACTER_VECTORS)
        count = np.diff(first)
        number = np.where(count > 0, np.maximum(0, -(-(count - WINDOW) // STEP)) + 1, 0)
        document = np.repeat(np.arange(len(count)), number)
        begin = first[document] + STEP * (np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number))
        places = begin[:, None] + np.arange(WINDOW)
        windows = np.where(places < first[document + 1][:, None], np.append(index, 0)[np.minimum(places, len(index))], len(distinct)).astype(np.int32)
        return cls((distinct % np.uint64(WORD_VECTORS)).astype(np.int64), triples.astype(np.int64), triple_starts, windows, document)


@dataclass
class Network:
    """The parameters by name, and their use."""

    values: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        near = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        values = {"word": near(WORD_VECTORS, INPUTS) * 2, "character": near(CHARACTER_VECTORS, INPUTS) * 2}
        for side in ("ahead", "back"):
            values |= {f"{side}_in": near(INPUTS, 3 * UNITS), f"{side}_bias": np.zeros(3 * UNITS, np.float32), f"{side}_state": near(UNITS, 3 * UNITS)}
        values |= {"attention": np.zeros(2 * UNITS, np.float32), "out": near(2 * UNITS), "out_bias": np.full(1, -2, np.float32)}
        return cls(values)

    def inputs(self, words: Words) -> np.ndarray:
        """A vector for each distinct word, and a zero vector for places behind a text's end."""
        p = self.values
        if not len(words.word):
            return np.zeros((1, INPUTS), np.float32)
        count = np.diff(np.append(words.triple_starts, len(words.triples)))[:, None]
        characters = np.add.reduceat(p["character"][words.triples], words.triple_starts, axis=0) / count
        return np.concatenate([p["word"][words.word] + characters, np.zeros((1, INPUTS), np.float32)]).astype(np.float32)

    def _read(self, side: str, gates: np.ndarray, windows: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word (word, window, unit), read ahead or back."""
        recurrent, n = self.values[f"{side}_state"], UNITS
        state = np.zeros((len(windows), n), np.float32)
        out = np.empty((WINDOW, len(windows), n), np.float32)
        for t in range(WINDOW) if side == "ahead" else range(WINDOW - 1, -1, -1):
            own, past = gates[windows[:, t]], state @ recurrent
            both = _sigmoid(own[:, : 2 * n] + past[:, : 2 * n])
            stay, reset = both[:, :n], both[:, n:]
            new = _tanh(own[:, 2 * n :] + reset * past[:, 2 * n :])
            if keep is not None:
                keep.append((t, state, past[:, 2 * n :], stay, reset, new))
            state = new + stay * (state - new)
            out[t] = state
        return out

    def logits(self, inputs: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        p = self.values
        steps = {side: [] if keep is not None else None for side in ("ahead", "back")}
        sides = [self._read(side, inputs @ p[f"{side}_in"] + p[f"{side}_bias"], windows, steps[side]) for side in steps]
        states = np.concatenate(sides, axis=2)
        weight = np.exp(np.clip(states @ p["attention"], -30, 30)) * (windows.T < len(inputs) - 1)
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbu->bu", weight, states)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ p["out"] + p["out_bias"]

    def gradients(self, words: Words, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, by back-propagation through time."""
        p, kept, inputs, n = self.values, {}, self.inputs(words), UNITS
        error = (_sigmoid(self.logits(inputs, windows, kept)) - labels) / len(labels)
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        out = {"out": error @ pooled, "out_bias": np.array([error.sum()])}
        to_pooled = error[:, None] * p["out"]
        to_weight = weight * np.einsum("bu,tbu->tb", to_pooled, states - pooled)
        out["attention"] = np.einsum("tb,tbu->u", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * p["attention"]
        to_inputs = np.zeros_like(inputs)
        for i, side in enumerate(kept["steps"]):
            back, to_gates = np.zeros((len(windows), n), np.float32), np.zeros((len(inputs), 3 * n), np.float32)
            out[f"{side}_state"] = np.zeros_like(p[f"{side}_state"])
            for t, state, past, stay, reset, new in reversed(kept["steps"][side]):
                back = back + to_states[t, :, i * n : (i + 1) * n]
                to_new = back * (1 - stay) * (1 - new * new)
                to_stay = back * (state - new) * stay * (1 - stay)
                to_reset = to_new * past * reset * (1 - reset)
                np.add.at(to_gates, windows[:, t], np.concatenate([to_stay, to_reset, to_new], axis=1))
                to_past = np.concatenate([to_stay, to_reset, to_new * reset], axis=1)
                out[f"{side}_state"] += state.T @ to_past
                back = back * stay + to_past @ p[f"{side}_state"].T
            out[f"{side}_in"], out[f"{side}_bias"] = inputs.T @ to_gates, to_gates.sum(axis=0)
            to_inputs += to_gates @ p[f"{side}_in"].T
        out["word"], out["character"] = np.zeros_like(p["word"]), np.zeros_like(p["character"])
        np.add.at(out["word"], words.word, to_inputs[:-1])
        count = np.diff(np.append(words.triple_starts, len(words.triples)))
        np.add.at(out["character"], words.triples, np.repeat(to_inputs[:-1] / count[:, None], count, axis=0))
        return out

    def window_logits(self, words: Words) -> np.ndarray:
        inputs = self.inputs(words)
        parts = [self.logits(inputs, words.windows[i : i + TOGETHER]) for i in range(0, len(words.windows), TOGETHER)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text: that of its most toxic window, or of no evidence if it has no words."""
        data, offsets = arrays.text_bytes(texts)
        logits = np.full(len(texts), -np.inf)
        for low, high in arrays.blocks(offsets, 4 * arrays.BLOCK_BYTES):
            words = Words.of(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            np.maximum.at(logits, words.document + low, self.window_logits(words))
        return _sigmoid(np.where(np.isinf(logits), float(self.values["out_bias"][0]), logits).astype(np.float64))


def train(texts: list[str], labels: list[int], steps: int = 250, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit a network to whole texts in about ``steps`` steps, at most 12 rounds.

    In each round every text teaches with the window that now scores highest.
    """
    network, rng = Network.new(seed), np.random.default_rng(seed)
    if not texts:
        return network
    data, offsets = arrays.text_bytes(pa.array(texts, pa.string()))
    # Texts are prepared about a megabyte at a time, each part with its own distinct words, which bounds memory.
    ranges = list(arrays.blocks(offsets, 4 * arrays.BLOCK_BYTES))
    parts = [(Words.of(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]), np.array(labels[low:high], np.float32)) for low, high in ranges]
    # The first input starts with how far a word is over-represented in toxic texts, in standard deviations.
    seen, toxic, share = np.zeros(WORD_VECTORS), np.zeros(WORD_VECTORS), float(np.mean(labels))
    for words, own in parts:
        pairs = np.unique(np.stack([np.repeat(words.document, WINDOW), np.append(words.word, WORD_VECTORS)[words.windows].ravel()]), axis=1)
        seen += np.bincount(pairs[1], minlength=WORD_VECTORS + 1)[:-1]
        toxic += np.bincount(pairs[1], weights=own[pairs[0]], minlength=WORD_VECTORS + 1)[:-1]
    network.values["word"][:, 0] = np.clip((toxic - share * seen) / np.sqrt(share * (1 - share) * seen + 1) / 2, -1, 4)
    # Only words of several texts have a vector; else the network would know its texts by their rare words.
    common = (seen >= FEWEST_TEXTS)[:, None]
    network.values["word"] *= common
    first = {k: np.zeros_like(v) for k, v in network.values.items()}
    second, step = {k: np.zeros_like(v) for k, v in network.values.items()}, 0
    for _ in range(min(12, -(-steps * batch // len(texts)))):
        for n in rng.permutation(len(parts)):
            words, own_labels = parts[n]
            order = np.lexsort((-network.window_logits(words), words.document))
            best = order[arrays.run_starts(words.document[order])]
            rng.shuffle(best)
            for i in range(0, len(best), batch):
                own, step = best[i : i + batch], step + 1
                used, windows = np.unique(words.windows[own], return_inverse=True)
                some = _selected(words, used, windows.reshape(len(own), WINDOW))
                for name, gradient in network.gradients(some, some.windows, own_labels[words.document[own]]).items():
                    if name == "word":
                        gradient = gradient * common
                    first[name] += 0.1 * (gradient - first[name])
                    second[name] += 0.01 * (gradient * gradient - second[name])
                    pace = TABLE_PACE if name in ("word", "character") else 1
                    network.values[name] -= (pace * rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return network


def _selected(words: Words, used: np.ndarray, windows: np.ndarray) -> Words:
    """Only the given distinct words; ``windows`` holds places in ``used``."""
    real = used[used < len(words.word)]
    count = np.diff(np.append(words.triple_starts, len(words.triples)))[real]
    starts = np.cumsum(count) - count
    at = np.repeat(words.triple_starts[real] - starts, count) + np.arange(count.sum())
    return Words(words.word[real], words.triples[at], starts, windows, np.zeros(0, np.int64))


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = 4000) -> Network:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Rows without an id, a text or a label of 0 or 1 teach nothing.  Without
    any labelled document the network stays as it began, near a score of 0.1.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")).where("id is not null")
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").collect()  # bounded by sample
    rows.sort(key=lambda r: (r["id"], r["text"]))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def with_score(docs: DataFrame, network: Network, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add each text's toxicity from 0 to 1.

    Null, empty and wordless texts get the score of no evidence.  All columns
    are kept, and one that is already named ``out_col`` is replaced.
    """
    shared = text_session(docs).sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return docs.withColumn(out_col, score(F.col(text_col).cast("string")))
