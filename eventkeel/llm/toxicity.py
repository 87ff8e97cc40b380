"""Toxicity scores from weak supervision.

Many simple voters each look for one word or word beginning that is more common in texts
marked as toxic. A generative label model estimates how often each voter speaks up in toxic
and in clean texts and how strongly voters repeat each other, and gives every training text a
probability. A linear classifier learned from these probabilities scores all texts.

The training rows are a sample of bounded size; everything else covers all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkeel.llm.codes import owners, text_slices, word_codes, words

TRAINING_ROWS = 8_000
MOST_TERMS = 2_048
MOST_VOTERS = 256
BEGINNINGS = (4, 5, 6)
LABEL_TRUST = 0.95
CORRELATED = 0.2

_BREAKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of term codes, sorted by code."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def term_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and word beginnings, A-Z lower-cased, and the row of each."""
    starts, ends, among = words(data, offsets, _BREAKS)
    row = owners(among)
    codes, rows = [word_codes(data, starts, ends, True) ^ np.uint64(1)], [row]
    for size in BEGINNINGS:
        long = ends - starts >= size
        codes.append(word_codes(data, starts[long], starts[long] + size, True))
        rows.append(row[long])
    return np.concatenate(codes), np.concatenate(rows)


def distinct_terms(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct codes, in the order of rows."""
    order = np.lexsort((codes, rows))
    codes, rows = codes[order], rows[order]
    new = np.append(True, (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1]))[: len(codes)]
    return codes[new], rows[new]


def collect_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each text beside its label."""
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            codes, rows = distinct_terms(*term_codes(data, offsets))
            at = np.searchsorted(rows, np.arange(last - first + 1))
            terms = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(codes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], terms], ["toxic", "terms"])


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from the votes of all voters (rows: texts, columns: voters).

    Expectation maximisation over each voter's rate of speaking up in toxic and in clean texts.
    The given label is a voter too, right in LABEL_TRUST of all cases. What voters say that
    agree within both classes counts less, by the sum of their correlations.
    """
    given = np.where(labels == 1, LABEL_TRUST, 1 - LABEL_TRUST)
    votes, chance = votes.astype(np.float64), given
    for _ in range(rounds):
        base, rates, spread = chance.mean(), [], np.zeros((votes.shape[1],) * 2)
        for weight in (chance, 1 - chance):
            rate = (weight @ votes + 0.05) / (weight.sum() + 1)
            rest = votes - rate
            rest *= np.sqrt(weight)[:, None]
            spread += rest.T @ rest
            rates.append(rate)
        scale = np.sqrt(np.diag(spread)) + 1e-9
        repeated = spread / scale / scale[:, None]
        repeated[repeated < CORRELATED] = 0  # chance alone makes small ones
        np.fill_diagonal(repeated, 1)
        trust = 1 / repeated.sum(0)
        says = np.log(rates[0] / rates[1]) * trust
        silent = np.log((1 - rates[0]) / (1 - rates[1])) * trust
        logit = np.log(base / (1 - base)) + votes @ (says - silent) + silent.sum() + np.log(given / (1 - given))
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(new - chance).max() < 1e-4:
            break
        chance = new
    return chance


def linear_classifier(present: np.ndarray, chance: np.ndarray, steps: int = 800, ridge: float = 1e-6) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities, by accelerated gradient steps.

    Columns are scaled to equal length, so that rare terms are learned as fast as common ones.
    An error on a toxic text costs more, by the root of how much rarer these are.
    """
    scale = np.append(1 / np.sqrt(present.mean(0) + 1 / len(present)), 1).astype(np.float32)
    rows = np.ones((len(present), len(scale)), np.float32)
    np.multiply(present, scale[:-1], out=rows[:, :-1])
    ray = np.ones(rows.shape[1], np.float32)
    for _ in range(20):  # the largest curvature bounds the step
        ray = rows.T @ (rows @ ray) / len(rows)
        curve = np.linalg.norm(ray)
        ray /= curve
    rate, target = np.float32(4 / (1.1 * curve)), chance.astype(np.float32)
    rare = max(target.mean(), 1 / len(rows))
    cost = (np.where(target >= 0.5, ((1 - rare) / rare) ** 0.5, 1)).astype(np.float32) / len(rows)
    rate /= cost.max() * len(rows)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    shrink = np.append(np.full(rows.shape[1] - 1, ridge), 0).astype(np.float32)
    for step in range(steps):
        wrong = 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30))) - target
        new = ahead - rate * (rows.T @ (wrong * cost) + shrink * ahead)
        ahead, weights = new + np.float32(step / (step + 3)) * (new - weights), new
    weights = (weights * scale).astype(np.float64)
    return weights[:-1], float(weights[-1])


def term_presence(codes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's work on texts with their terms: which of ``codes`` each text holds, one bit each, beside its label."""
    order = np.argsort(codes)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            own = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            rows = owners(np.asarray(lists.offsets))
            present = np.zeros((len(lists), len(codes)), bool)
            if len(codes):
                column = order[np.minimum(np.searchsorted(codes, own, sorter=order), len(codes) - 1)]
                hit = codes[column] == own
                present[rows[hit], column[hit]] = True
            bits = pa.array([line.tobytes() for line in np.packbits(present, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["toxic", "present"])

    return mark


def telling_terms(found: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """Codes of up to MOST_TERMS terms that are more common in toxic texts, the most telling first.

    ``found`` holds each text's label and distinct terms. Terms of a single toxic text don't count.
    """
    counts = found.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("marked"), F.sum(1 - F.col("toxic")).alias("others")).where("marked >= 2")
    excess = F.log((F.col("marked") + 0.5) / (toxic + 1)) - F.log((F.col("others") + 0.5) / (clean + 1))
    unsigned = F.col("term").bitwiseXOR(F.lit(-1 << 63))
    best = counts.withColumn("excess", excess).where("excess > 1").orderBy((F.col("marked") * F.col("excess")).desc(), unsigned)
    return best.select("term").limit(MOST_TERMS).toArrow().column(0).to_numpy().view(np.uint64)


def fit_model(codes: np.ndarray, present: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Learn from the labels of some texts and from which terms each holds (rows: texts, columns: ``codes``)."""
    chance = label_model(present[:, :MOST_VOTERS], labels)
    weights, bias = linear_classifier(present, chance)
    order = np.argsort(codes)
    return ToxicityModel(codes[order], weights[order], bias)


def scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability of being toxic for each text; a term counts once however often it occurs."""
    out, quick = [np.zeros(0)], np.zeros(1 << 20, bool)
    quick[(model.terms >> np.uint64(44)).astype(np.int64)] = True
    for first, last, data, offsets in text_slices(texts):
        codes, rows = term_codes(data, offsets)
        maybe = quick[(codes >> np.uint64(44)).astype(np.int64)]
        codes, rows = distinct_terms(codes[maybe], rows[maybe])
        place = np.minimum(np.searchsorted(model.terms, codes), max(len(model.terms) - 1, 0))
        hit = model.terms[place] == codes if len(codes) else np.zeros(0, bool)
        total = np.bincount(rows[hit], model.weights[place[hit]], last - first)
        out.append(1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30))))
    return np.concatenate(out)


def train_toxicity(docs: DataFrame, labels: DataFrame, use: Column | None = None, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the model on up to TRAINING_ROWS labelled rows, picked by a hash of their ids.

    ``use`` says which rows of ``labels`` may be learned from. Rows with a null id, a null label
    or no text row don't count; a null text counts as empty. Without both labels all scores are 0.
    The texts' terms stay with the tasks; only which of the chosen ones each text holds is sent to the driver.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"),
                           (F.lit(True) if use is None else use).alias("use"))
    marked = marked.where("use and id is not null and toxic in (0, 1)").select("id", "toxic")
    some = marked.orderBy(F.xxhash64("id"), "id", "toxic").limit(TRAINING_ROWS)  # small enough to send to every task
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(some), "id")
    found = rows.select("toxic", "text").mapInArrow(collect_terms, "toxic int, terms array<bigint>").persist()
    try:
        toxic, clean = found.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
        if not toxic or not clean:
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
        codes = telling_terms(found, toxic, clean)
        marked = found.mapInArrow(term_presence(codes), "toxic int, present binary").toArrow()
    finally:
        found.unpersist()
    bits = np.frombuffer(b"".join(marked.column("present").to_pylist()), np.uint8).reshape(marked.num_rows, -(-len(codes) // 8))
    return fit_model(codes, np.unpackbits(bits, axis=1, count=len(codes)).view(bool), marked.column("toxic").to_numpy())


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """How toxic a text is, from 0 to 1; one without terms gets the score of a text that no voter speaks about."""
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(scores(model, pa.array(texts, pa.string(), from_pandas=True)))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The input's rows and columns, and a last column ``toxicity`` from 0 to 1.

    Null and empty texts have no terms. A column that is already called ``toxicity`` is replaced.
    An empty table stays empty.
    """
    return docs.withColumn("toxicity", toxicity(model, F.col(text_col)))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "toxic") -> DataFrame:
    """The input's rows and columns without the texts that score ``threshold`` or more, learned from ``labels``."""
    model = train_toxicity(docs, labels, None, id_col, text_col, label_col)
    return docs.where(toxicity(model, F.col(text_col)) < threshold)
