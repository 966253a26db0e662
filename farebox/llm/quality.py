"""Quality scores from statistics of whole texts.

Every text becomes a dozen numbers: its length, the make-up of its characters and
how much its words repeat.  Random Fourier features of these numbers approximate a
Gaussian kernel, so a ridge regression on them can follow curved borders between
good and bad texts.  Its normal equations are sums over documents, which each
partition adds up on its own.  An isotonic step then turns the regression's values
into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from farebox.llm.textblocks import SPACED, flat, per_row, text_blocks, word_hashes, words

STATISTICS = ["log_words", "word_length", "letters", "capitals", "digits", "stops", "symbols",
              "distinct_words", "repeats_previous", "wordless", "line_breaks", "beyond_ascii"]
#: Values of the regression are calibrated in steps of 1/STEPS.
STEPS = 1000

_KIND = {name: np.zeros(256, bool) for name in ("letters", "capitals", "digits", "stops", "symbols", "beyond_ascii")}
_KIND["capitals"][65:91] = True
_KIND["digits"][48:58] = True
_KIND["stops"][[ord(c) for c in ".,;:?'\"()-"]] = True
_KIND["beyond_ascii"][128:] = True
_KIND["letters"][97:123] = _KIND["letters"][65:91] = _KIND["letters"][128:] = True
_KIND["symbols"][33:127] = True
_KIND["symbols"] &= ~(_KIND["letters"] | _KIND["digits"] | _KIND["stops"])


def describe(column: pa.Array) -> np.ndarray:
    """The statistics of each text, one row for each."""
    data, offsets = flat(column)
    starts, ends, first = words(data, offsets, SPACED)
    n_words = np.diff(first)
    n_solid = per_row(offsets, SPACED[data])
    solid = np.maximum(1, n_solid)
    count = {name: per_row(offsets, kind[data]) for name, kind in _KIND.items()}
    row = np.repeat(np.arange(len(column)), n_words)
    # Words are told apart by a hash in which their text's number takes part.
    hashes = word_hashes(data, starts, ends)
    own = hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(own)
    new = np.ones(len(own), bool)
    new[order[1:]] = own[order[1:]] != own[order[:-1]]
    same = np.zeros(len(own), bool)
    same[1:] = own[1:] == own[:-1]
    letters = np.r_[0, np.cumsum(_KIND["letters"][data] | _KIND["digits"][data])]
    wordless = letters[ends] == letters[starts]
    at_least_one = np.maximum(1, n_words)
    return np.stack([
        np.log1p(n_words), n_solid / at_least_one, count["letters"] / solid,
        count["capitals"] / np.maximum(1, count["letters"]), count["digits"] / solid, count["stops"] / solid,
        count["symbols"] / solid, per_row(first, new) / at_least_one, per_row(first, same) / at_least_one,
        per_row(first, wordless) / at_least_one, per_row(offsets, data == 10) / at_least_one,
        count["beyond_ascii"] / solid], axis=1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each row's whole text.  NULL counts as an empty text."""
    def measure(batches):
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *map(pa.array, describe(block.column("text")).T)], ["doc_id", *STATISTICS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, " + ", ".join(f"{name} double" for name in STATISTICS))


@dataclass
class KernelFeatures:
    """Cosines of random projections, whose products approximate a Gaussian kernel."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    def of(self, batch: pa.RecordBatch) -> np.ndarray:
        x = np.stack([batch.column(name).to_numpy() for name in STATISTICS], axis=1)
        waves = np.cos((x - self.mean) / self.scale @ self.directions + self.phases)
        return np.c_[np.ones(len(x)), waves * np.sqrt(2 / len(self.phases))]


def random_features(mean: np.ndarray, scale: np.ndarray, count: int, width: float, seed: int = 7) -> KernelFeatures:
    """``count`` features of a kernel that falls off over ``width`` standard deviations."""
    rng = np.random.default_rng(seed)
    return KernelFeatures(mean, scale, rng.normal(0, 1 / width, (len(mean), count)), rng.uniform(0, 2 * np.pi, count))


@dataclass
class Model:
    features: KernelFeatures
    weights: np.ndarray
    values: np.ndarray         # regression values, rising
    probabilities: np.ndarray  # the probability at each of them

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.interp(self.features.of(batch) @ self.weights, self.values, self.probabilities)


def _normal_equations(labelled: DataFrame, features: KernelFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all rows of the products of their features, and of features and label."""
    size = len(features.phases) + 1
    upper = np.triu_indices(size)

    def add_up(batches):
        products, with_label = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            z = features.of(batch)
            products += z.T @ z
            with_label += z.T @ batch.column("label").to_numpy()
        cells = np.r_[products[upper], with_label]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    # One partial sum for each core: the rows are short, the sums are not.
    workers = labelled.sparkSession.sparkContext.defaultParallelism
    rows = (labelled.coalesce(workers).mapInArrow(add_up, "cell long, value double")
            .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    sums = np.zeros(len(upper[0]) + size)
    sums[rows["cell"]] = rows["value"]
    products = np.zeros((size, size))
    products[upper] = sums[:-size]
    return products + np.triu(products, 1).T, sums[-size:]


def isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The rising shares closest to ``positives / counts``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for count, positive in zip(counts.tolist(), positives.tolist()):
        pools.append([count, positive, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat([p[1] / p[0] for p in pools], [int(p[2]) for p in pools])


def train(statistics: DataFrame, labels: DataFrame, features: int = 256, width: float = 3.0,
          penalty: float = 1e-4) -> Model:
    """Learns from all documents (``document_statistics``) with a label (``doc_id``, ``label``: 0 or 1).

    Three quarters of them, chosen by a hash of ``doc_id``, fit the regression and the
    rest calibrate it.  Rows without an id or a label are left out; of several labels
    of one id the smallest counts.  Without labelled rows every score is one half.
    """
    one_each = labels.where("label is not null").groupBy("doc_id").agg(F.min("label").cast("double").alias("label"))
    labelled = statistics.join(one_each, "doc_id").withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4)))
    labelled.persist()
    try:
        moments = labelled.agg(F.count("*"), *[f(name) for f in (F.avg, F.stddev_pop) for name in STATISTICS]).first()
        mean, spread = np.array([m or 0 for m in moments[1:]]).reshape(2, -1)
        kernel = random_features(mean, np.maximum(spread, 1e-6), features, width)
        products, with_label = _normal_equations(labelled.where("part > 0"), kernel)
        ridge = penalty * max(products[0, 0], 1) * np.eye(len(products))
        weights = np.linalg.solve(products + ridge, with_label)

        def values(batches):
            for batch in batches:
                steps = np.clip(np.round(kernel.of(batch) @ weights * STEPS), -STEPS, 2 * STEPS)
                yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("label")], ["step", "label"])

        steps = (labelled.where("part = 0").mapInArrow(values, "step double, label double")
                 .groupBy("step").agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("step").toPandas())
    finally:
        labelled.unpersist()
    if steps.empty:
        return Model(kernel, weights, np.zeros(1), np.full(1, 0.5))
    return Model(kernel, weights, steps["step"].to_numpy() / STEPS, isotonic(steps["n"].to_numpy(), steps["good"].to_numpy()))


def score(statistics: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``document_statistics``.

    Empty and NULL texts are scored like any other, repeated rows alike, and an empty
    table gives no rows.
    """
    def score_batches(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch))], ["doc_id", "score"])

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.mapInArrow(score_batches, f"doc_id {kind}, score double")
