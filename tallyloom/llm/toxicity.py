"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is counted over texts labelled toxic, the other over texts labelled
ordinary.  Each subtracts a fixed discount from its counts and hands the freed
mass to one shared backoff distribution: after how many different letters an
expression stands anywhere in the corpus, labelled or not.  A rare expression
therefore weighs almost the same in both models and cannot decide by itself.

Expressions are words; a script that writes without spaces is read two
characters at a time.  A toxic text may say its few toxic words among thousands
of ordinary ones, so the two log-likelihoods are compared over its strongest
part: the fiftieth of its expressions that speak most for the toxic model, per
expression.  A logistic curve fitted on labelled texts that were not counted
turns this evidence into a probability.

Every expression has a row of its own in a stored table, which grows with the
corpus.  A small table is sent to every task; of a larger one, each block of
texts gets the expressions that occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StructField, StructType, VariantType

from tallyloom.llm.text_blocks import LETTER, SpanHasher, letter_blocks, limit_batches, returning_memory
from tallyloom.session import materialized

LONGEST_WORD = 48        # bytes; a longer run of letters is read two characters at a time
STRONGEST_PART = 50      # evidence comes from one in so many expressions,
FEWEST_STRONGEST = 2     # but from two at least, so that no single word decides
HELD_PIECES = 1 << 20    # a task passes its counts on when it holds more expressions than this
SENT_PIECES = 1 << 21    # a table of up to so many expressions is sent to every task
BLOCK_BYTES = 16 << 20   # text that looks its expressions up together in a larger table
DISCOUNT = 0.75
EVIDENCE_STEPS = 2000    # resolution of the calibration histogram, per unit of evidence
NEUTRAL_TEXTS = 10       # texts without evidence added to the calibration, toxic as often as all labelled ones

# Each letter's number among the possible left neighbours, a bit in three words.
NEIGHBOUR = np.cumsum(LETTER != 0) * (LETTER != 0)
NEIGHBOUR_WORDS = 3
CLASSES = ("ordinary", "toxic", "kept_ordinary", "kept_toxic")      # the last two: texts kept for the curve
COUNTS = f"piece long, {', '.join(f'{name} long' for name in CLASSES)}, before0 long, before1 long, before2 long"


@dataclass(frozen=True)
class ToxicityModel:
    """Stored ``(piece, weight)`` rows and the logistic curve over evidence."""

    weights: DataFrame
    slope: float
    intercept: float


def _pieces(letters: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place of each expression."""
    borders = np.flatnonzero(letters == 0)      # the first and the last byte are borders
    word = np.flatnonzero(np.diff(borders) > 1)
    starts, ends = borders[word] + 1, borders[word + 1]
    unbroken = ends - starts > LONGEST_WORD
    if unbroken.any():
        first = np.flatnonzero((letters != 0) & (letters & 0xC0 != 0x80))       # first byte of each character
        word = np.searchsorted(starts, first, side="right") - 1
        pair = np.flatnonzero(unbroken[word[:-1]] & (word[1:] == word[:-1]))
        after = np.append(first, len(letters))[pair + 2]
        starts, ends = (np.concatenate([short, pairs]) for short, pairs in (
            (starts[~unbroken], first[pair]), (ends[~unbroken], np.minimum(after, ends[word[pair]]))))
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
    return SpanHasher(letters).hashes(starts, ends).view(np.int64), rows[starts], starts


def _merged(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts and neighbours of equal expressions put together."""
    keys, counts, before = (np.concatenate(values) for values in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(heads):
        return keys, counts, before
    return keys[heads], np.add.reduceat(counts.take(order, axis=0), heads), np.bitwise_or.reduceat(before.take(order, axis=0), heads)


def _counted(parts: list[tuple]) -> pa.RecordBatch:
    keys, counts, before = _merged(parts)
    columns = [keys, *counts.T, *before.view(np.int64).T]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                      names=[field.split()[0] for field in COUNTS.split(", ")])


@returning_memory
def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0
    for batch in batches:
        labels = batch.column(1).fill_null(-1).to_numpy(zero_copy_only=False)
        for begin, end, letters, owners in letter_blocks(batch.column(0)):
            keys, rows, places = _pieces(letters, owners)
            at, found = pd.factorize(keys, sort=True)
            label = labels[begin:end][rows]
            labelled = np.flatnonzero(label >= 0)
            counts = np.bincount(at[labelled] * len(CLASSES) + label[labelled], minlength=len(found) * len(CLASSES)).reshape(-1, len(CLASSES))
            bit = NEIGHBOUR[letters[np.maximum(places - 2, 0)]]     # last letter of the word before, if any
            before = np.zeros(len(found) * NEIGHBOUR_WORDS, np.uint64)
            np.bitwise_or.at(before, at * NEIGHBOUR_WORDS + (bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
            parts.append((found, counts, before.reshape(-1, NEIGHBOUR_WORDS)))
            size += len(found)
            if size > 2 * HELD_PIECES:
                parts = [_merged(parts)]
                size = len(parts[0][0])
                if size > HELD_PIECES:
                    yield _counted(parts)
                    parts, size = [], 0
    if parts:
        yield _counted(parts)


def piece_weights(pieces: DataFrame) -> DataFrame:
    """log P(expression | toxic) - log P(expression | ordinary) for each row of
    ``pieces(piece, ordinary, toxic, neighbours)`` that has a count.

    An expression without a count has no weight: the backoff alone would favour
    the class with less text.
    """
    kinds = ("ordinary", "toxic")
    total = pieces.agg(F.sum("neighbours").alias("neighbours"), *[F.sum(kind).alias(kind) for kind in kinds],
                       *[F.count_if(F.col(kind) > 0).alias(f"{kind}_pieces") for kind in kinds]).first()

    def log_share(kind: str) -> Column:
        freed = DISCOUNT * total[f"{kind}_pieces"] / total["neighbours"]
        return F.log((F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) + F.col("neighbours") * freed) / total[kind])

    return pieces.where("ordinary + toxic > 0").select(
        "piece", (log_share("toxic") - log_share("ordinary")).alias("weight"))


def strongest_evidence(column: pa.Array, pieces: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean weight of the strongest part of each whole text's expressions; 0 for
    a text without any.  ``pieces`` are sorted, and others weigh nothing."""
    result = np.zeros(len(column))
    for begin, end, letters, owners in letter_blocks(column):
        keys, rows, _ = _pieces(letters, owners)
        if not len(pieces) or not len(keys):
            continue
        # Each expression of the block is looked up once and ranked by weight; ranks are cheap to sort.
        each, distinct = pd.factorize(keys, sort=True)
        at = np.minimum(np.searchsorted(pieces, distinct), len(pieces) - 1)
        found = np.where(pieces[at] == distinct, weights[at], 0)
        order = np.argsort(-found)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        ranks = np.sort(rows * len(order) + rank[each]) % len(order)
        found = found[order][ranks]                         # strongest first within each text
        size = np.bincount(rows, minlength=end - begin)
        part = np.maximum(size // STRONGEST_PART, FEWEST_STRONGEST)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)
        result[begin:end] = np.bincount(rows, np.where(place < part[rows], found, 0), end - begin) / part
    return result


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve through weighted points,
    by Newton steps with a slight pull of the slope towards 0."""
    scale = max(float(np.std(np.repeat(evidence, np.minimum(toxic + ordinary, 50).astype(np.int64)))), 1e-6)
    x = np.stack([evidence / scale, np.ones(len(evidence))], axis=1)
    beta, total = np.zeros(2), toxic + ordinary
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (toxic - total * p) - np.array([0.01, 0]) * beta
        hessian = (x * (total * p * (1 - p))[:, None]).T @ x + np.diag([0.01, 1e-6])
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_toxicity(docs: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from every row of ``docs``: labels 0 and 1 teach the two classes,
    rows with a null label only the shared backoff.

    One labelled text in eight, chosen by its content so that copies stay
    together, is kept out of the class counts while it fits the curve, and joins
    them afterwards: the first eighth that has both classes and leaves both to be
    counted.  With too few
    texts for that, all are counted, and a text without evidence gets the share
    of toxic labels.  If a class is missing, every text gets that share as its
    score (0 without any label).
    """
    spark = docs.sparkSession
    limit_batches(spark)
    rows = docs.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    eighth = F.pmod(F.xxhash64("text"), F.lit(8))
    sizes = (rows.where(F.col("label").isin(0, 1)).groupBy(eighth.alias("eighth"))
             .agg(F.sum("label").alias("toxic"), F.count("*").alias("size")).collect())    # 8 rows at most
    toxic, size = sum(r["toxic"] for r in sizes), sum(r["size"] for r in sizes)
    share = float(np.clip(toxic / max(size, 1), 1e-9, 1 - 1e-9))
    base = float(np.log(share / (1 - share)))
    kept_out = eighth == min((r["eighth"] for r in sizes if 0 < r["toxic"] < r["size"]
                              and 0 < toxic - r["toxic"] < size - r["size"]), default=-1)
    counted = rows.select("text", F.when(F.col("label").isin(0, 1), F.col("label") + F.when(kept_out, 2).otherwise(0)).alias("label"))
    before = [f"before{word}" for word in range(NEIGHBOUR_WORDS)]
    pieces = materialized(spark, (
        counted.mapInArrow(_count_pieces, COUNTS).groupBy("piece")
        .agg(*[F.sum(name).alias(name) for name in CLASSES], *[F.bit_or(b).alias(b) for b in before])
        .select("piece", *CLASSES, sum(F.bit_count(b) for b in before).alias("neighbours"))))
    if not all(pieces.agg(F.max("ordinary"), F.max("toxic")).first()):
        return ToxicityModel(pieces.select("piece", F.lit(0.0).alias("weight")).where("false"), 0.0, base)
    held = with_evidence(rows.where(kept_out & F.col("label").isin(0, 1)), materialized(spark, piece_weights(pieces)), "text", "evidence")
    weights = materialized(spark, piece_weights(pieces.withColumns(
        {name: F.col(name) + F.col(f"kept_{name}") for name in ("ordinary", "toxic")})))
    points = (held.groupBy(F.round(F.col("evidence") * EVIDENCE_STEPS).cast("long").alias("step"))
              .agg(F.sum("label").alias("toxic"), F.count("*").alias("size")).toPandas())
    if not len(points):
        return ToxicityModel(weights, 1.0, base)
    toxic, size = points["toxic"].to_numpy(np.int64), points["size"].to_numpy(np.int64)
    slope, intercept = fit_curve(
        np.append(points["step"].to_numpy() / EVIDENCE_STEPS, 0.0), np.append(toxic, NEUTRAL_TEXTS * share),
        np.append(size - toxic, NEUTRAL_TEXTS * (1 - share)))
    return ToxicityModel(weights, slope, intercept) if slope > 0 else ToxicityModel(weights, 1.0, base)


def with_evidence(docs: DataFrame, weights: DataFrame, text: str, output: str,
                  most_sent: int = SENT_PIECES) -> DataFrame:
    """``docs`` with the evidence of each whole text's strongest part.

    ``weights`` with more than ``most_sent`` rows stay where they are stored.
    """
    limit_batches(docs.sparkSession)
    if weights.count() > most_sent:
        return _looked_up(docs, weights, text, output)
    table = weights.orderBy("piece").toArrow()      # at most most_sent rows
    shared = docs.sparkSession.sparkContext.broadcast(tuple(table.column(name).to_numpy() for name in ("piece", "weight")))

    @F.arrow_udf("double")
    @returning_memory
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(strongest_evidence(texts, *shared.value), pa.float64())

    return docs.withColumn(output, evidence(F.col(text)))


@returning_memory
def _distinct_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The expressions of one block of texts, hardly any of them twice."""
    known, block = np.zeros(0, np.int64), None
    for batch in batches:
        for _, _, letters, owners in letter_blocks(batch.column(1)):
            block = batch.column(0)[0]
            known = np.union1d(known, _pieces(letters, owners)[0])
            if len(known) > HELD_PIECES:
                yield pa.RecordBatch.from_arrays([pa.repeat(block, len(known)), pa.array(known)], names=["__block", "__piece"])
                known = known[:0]
    if len(known):
        yield pa.RecordBatch.from_arrays([pa.repeat(block, len(known)), pa.array(known)], names=["__block", "__piece"])


def _looked_up(docs: DataFrame, weights: DataFrame, text: str, output: str) -> DataFrame:
    """Evidence from a table of any size: texts are dealt into blocks, and each
    block is read after the weights of the expressions in it."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BLOCK_BYTES + 1)
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if not isinstance(f.dataType, (MapType, VariantType))]
    dealt = docs.withColumn("__block", F.pmod(F.xxhash64(*hashed), F.lit(blocks)).cast("int"))
    asked = (dealt.select("__block", text).repartitionById(blocks, F.col("__block"))
             .mapInArrow(_distinct_pieces, "__block int, __piece long"))
    answers = asked.join(weights, F.col("__piece") == F.col("piece")).select("__block", "__piece", F.col("weight").alias("__weight"))
    names = docs.columns

    @returning_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, values = [np.zeros(0, np.int64)], [np.zeros(0)]
        for batch in batches:
            answer = batch.column("__piece").is_valid()
            part = batch.filter(answer)
            if len(part):
                pieces.append(part.column("__piece").to_numpy())
                values.append(part.column("__weight").to_numpy())
            rows = batch.slice(len(part))           # answers come first
            if len(rows):
                if len(pieces) > 1:
                    pieces, values = [np.concatenate(pieces)], [np.concatenate(values)]
                found = pa.array(strongest_evidence(rows.column(text), pieces[0], values[0]), pa.float64())
                yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in names), found], names=[*names, "__evidence"])

    schema = StructType([StructField(f.name, f.dataType, True, f.metadata) for f in docs.schema]).add("__evidence", DoubleType())
    return (dealt.unionByName(answers, allowMissingColumns=True).repartitionById(blocks, F.col("__block"))
            .sortWithinPartitions(F.col("__piece").asc_nulls_last()).mapInArrow(score, schema)
            .withColumn(output, F.col("__evidence")).drop("__evidence"))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                  output: str = "toxicity") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each whole text is toxic.

    A null text, or one with no letters, has no evidence and gets the curve's base value.
    A column already named ``output`` is replaced; row count and order of the
    other columns stay.
    """
    scored = with_evidence(docs, model.weights, text, output)
    line = F.col(output) * F.lit(model.slope) + F.lit(model.intercept)
    return scored.withColumn(output, 1 / (1 + F.exp(-line)))
