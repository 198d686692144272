"""Language identification with a small convolutional network over bytes.

The network reads windows of ``WINDOW`` UTF-8 bytes: byte embeddings, filters of several widths,
the maximum of each filter over the window, and a softmax over the languages. It is trained in
numpy on labelled text and applied to every window of a text; a text's language is the one with
the highest mean probability over its windows, each weighted by its length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from candlekit.llm.batches import add_columns
from candlekit.llm.samples import sample_per_label
from candlekit.llm.shingles import utf8_buffers

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 6
SAMPLE_PER_LANGUAGE = 500
SAMPLE_CHARS = 768
BATCH_WINDOWS = 512
UNDETERMINED = "und"

# Symbol 0 is padding; ASCII capitals share the symbol of their small letter.
_SYMBOLS = np.arange(1, 257, dtype=np.int32)
_SYMBOLS[65:91] += 32


class ByteConvNet:
    """Weights and forward pass. ``languages`` are the classes, in label order."""

    def __init__(self, languages, seed=7):
        rng, span = np.random.default_rng(seed), max(WIDTHS)
        self.languages = list(languages)
        self.embedding = rng.normal(0, 0.5, (257, EMBEDDING)).astype("f4")
        self.embedding[0] = 0
        # one matrix for all widths: shorter filters have zeros in the places they don't reach
        self.reach = np.zeros((span, EMBEDDING, len(WIDTHS) * FILTERS), "f4")
        for i, width in enumerate(WIDTHS):
            self.reach[:width, :, i * FILTERS:(i + 1) * FILTERS] = 1
        self.reach = self.reach.reshape(span * EMBEDDING, -1)
        self.filters = rng.normal(0, 0.3, self.reach.shape).astype("f4") * self.reach
        self.shift = np.zeros(self.reach.shape[1], "f4")
        self.output = rng.normal(0, 0.1, (self.reach.shape[1], len(self.languages))).astype("f4")
        self.prior = np.zeros(len(self.languages), "f4")

    def fields(self, symbols):
        """The embedded bytes that each filter position sees: (windows, positions, span * embedding)."""
        span = max(WIDTHS)
        padded = np.pad(symbols, ((0, 0), (0, span - 1)))
        embedded = self.embedding[padded]
        n, step = symbols.shape[1], embedded.strides
        return np.ascontiguousarray(np.lib.stride_tricks.as_strided(
            embedded, (len(symbols), n, span * EMBEDDING), (step[0], step[1], step[2])))

    def probabilities(self, symbols):
        found = np.empty((len(symbols), len(self.languages)), "f4")
        for start in range(0, len(symbols), 32):  # few at a time, so that the work stays in the cache
            part = symbols[start:start + 32]
            pooled = (self.fields(part).reshape(-1, len(self.filters)) @ self.filters).reshape(*part.shape, -1).max(1)
            found[start:start + 32] = np.maximum(pooled + self.shift, 0) @ self.output + self.prior
        return _softmax(found)

    def train(self, symbols, labels, epochs=8, batch=32, rate=0.01, seed=11):
        """Adam on the cross-entropy; gradients reach only the position where each filter is greatest."""
        rng = np.random.default_rng(seed)
        names = ("embedding", "filters", "shift", "output", "prior")
        moments = {k: [np.zeros_like(getattr(self, k)), np.zeros_like(getattr(self, k))] for k in names}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(symbols))
            for start in range(0, len(order), batch):
                rows = order[start:start + batch]
                fields = self.fields(symbols[rows])
                scores = fields @ self.filters + self.shift
                peak = scores.argmax(1)
                pooled = np.take_along_axis(scores, peak[:, None], 1)[:, 0]
                hidden = np.maximum(pooled, 0)
                error = _softmax(hidden @ self.output + self.prior)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.output.T) * (pooled > 0)
                seen = fields[np.arange(len(rows))[:, None], peak]
                to_bytes = (back[:, :, None] * self.filters.T[None]).reshape(len(rows), -1, max(WIDTHS), EMBEDDING)
                place = np.pad(symbols[rows], ((0, 0), (0, max(WIDTHS) - 1)))
                place = place[np.arange(len(rows))[:, None, None], peak[:, :, None] + np.arange(max(WIDTHS))]
                embedding = np.zeros_like(self.embedding)
                np.add.at(embedding, place, to_bytes)
                embedding[0] = 0
                slopes = (embedding, np.einsum("bf,bfd->df", back, seen) * self.reach, back.sum(0), hidden.T @ error, error.sum(0))
                step += 1
                pace = rate * (1 - epoch / epochs)
                for name, slope in zip(names, slopes, strict=True):
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-7)
                    getattr(self, name)[...] -= pace * change
        return self


def _softmax(scores):
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def windows(data, offsets):
    """Cut texts into windows: (symbols, row of each window, bytes in each window), a part at a time."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    rows = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[rows] + number * WINDOW
    sizes = np.minimum(WINDOW, offsets[rows + 1] - starts)
    for k in range(0, len(rows), BATCH_WINDOWS):
        start, size = starts[k:k + BATCH_WINDOWS], sizes[k:k + BATCH_WINDOWS]
        at = start[:, None] + np.arange(WINDOW)
        symbols = _SYMBOLS[data[np.minimum(at, len(data) - 1)]]
        symbols[np.arange(WINDOW) >= size[:, None]] = 0
        yield symbols, rows[k:k + BATCH_WINDOWS], size


def training_sample(labelled, per_language=SAMPLE_PER_LANGUAGE, chars=SAMPLE_CHARS):
    """At most ``per_language`` passages of each language, from different texts and anywhere in them.

    ``labelled`` has columns text and lang; rows where either is null or the text has no letter are left out. Which rows are
    taken depends on a hash of the text alone.
    """
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - chars, F.lit(1))) + 1
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    return sample_per_label(usable, "lang", "text", per_language).select(F.substr("text", start.cast("int"), F.lit(chars)).alias("text"), "lang")


def train(labelled, per_language=SAMPLE_PER_LANGUAGE):
    """Fit a network on a bounded sample of labelled texts; None if there are no labelled texts."""
    sample = training_sample(labelled, per_language).orderBy("lang", "text").toPandas()
    if sample.empty:
        return None
    languages = sorted(sample.lang.unique())
    labels = sample.lang.map({k: i for i, k in enumerate(languages)}).to_numpy()
    parts = [(s, labels[r]) for s, r, _ in windows(*utf8_buffers(pa.array(sample.text, pa.string())))]
    return ByteConvNet(languages).train(np.concatenate([s for s, _ in parts]), np.concatenate([y for _, y in parts]))


def identify(docs, model, text="text"):
    """Add ``lang_pred`` and ``score`` (the mean probability of that language) for every whole text.

    A text that is null or has no letter gets ``und`` with score 0, as does every text if there is
    no model. Repeated rows and equal texts get equal results.
    """

    def compute(batch):
        column = batch.column(text)
        data, offsets = utf8_buffers(column)
        known = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if model is None or not known.any():
            return [pa.array([UNDETERMINED] * len(column)), pa.array(np.zeros(len(column)))]
        total = np.zeros((len(column), len(model.languages)))
        for symbols, rows, sizes in windows(data, offsets):
            np.add.at(total, rows, model.probabilities(symbols) * sizes[:, None])
        total /= np.maximum(np.diff(offsets), 1)[:, None]
        best = np.where(known, total.argmax(1), len(model.languages))
        names = np.array([*model.languages, UNDETERMINED], object)[best]
        return [pa.array(names, pa.string()), pa.array(np.where(known, np.clip(total.max(1), 0, 1), 0.0))]

    return add_columns(docs, "lang_pred string, score double", compute)
