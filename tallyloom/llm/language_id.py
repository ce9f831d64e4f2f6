"""Language of a text from Bloom filters over character n-grams.

Every language has a filter of all n-grams of its texts, and three more of those
that are common in it, by rising share: in a large corpus most n-grams turn up
in every language some time, and then only how common they are tells languages
apart.  The filters are stored bit-sliced: slot ``i`` holds one bit per filter,
so the few slots of an n-gram, combined by AND, give all languages that contain
it at once.  The bits of a text's n-grams are counted per language, corrected
for the false positives that the fill of each filter predicts, and the language
with the highest count wins.

N-grams have at most four bytes, so their number is bounded by the scripts in
use and not by the corpus; filters of a fixed size hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.text_blocks import letter_blocks, letter_grams, limit_batches
from tallyloom.session import materialized

SIZES = (2, 3, 4)            # n-gram lengths in bytes, word borders included
COMMON_SHARES = (1e-5, 1e-4, 1e-3)   # of a language's n-grams, for the filters of common ones
LEVELS = len(COMMON_SHARES) + 1
PER_WORD = 64 // LEVELS      # languages in one word of a slot
FILTER_BITS = 22             # slots of the filter, as a power of two
PROBES = 3
HELD_GRAMS = 1 << 18         # a task passes its counts on when it holds more n-grams than this
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``slots[w, i]`` holds the bits of languages ``PER_WORD * w`` and on at slot i,
    ``LEVELS`` neighbouring bits for each; ``false_rate[k, level]`` is how often
    a filter names an n-gram that it does not hold."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_rate: np.ndarray


def _grams(letters: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, hashes of the n-grams that occur, and for every n-gram of
    the texts the place of its hash and its row."""
    for size, (hashes, each, owners) in zip(SIZES, letter_grams(letters, rows, SIZES)):
        yield hashes + np.uint64(size), each, owners


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Uses of equal n-grams added up."""
    grams, uses = (np.concatenate(values) for values in zip(*parts))
    order = np.argsort(grams)
    grams = grams[order]
    new = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[new], np.add.reduceat(uses[order], new)


def _counted(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
    for lang, parts in held.items():
        grams, uses = _merged(parts)
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(grams)), pa.array(grams.view(np.int64)), pa.array(uses)],
                                         names=["lang", "gram", "uses"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list] = {}      # n-grams and their uses, by language
    size = 0
    for batch in batches:
        languages = batch.column(1).dictionary_encode()
        codes, names = languages.indices.to_numpy(), languages.dictionary.to_pylist()
        for begin, end, letters, owners in letter_blocks(batch.column(0)):
            label = codes[begin:end][owners]
            for code in np.unique(codes[begin:end]):
                own = label == code
                for hashes, each, _ in _grams(letters[own], owners[own]):
                    uses = np.bincount(each, minlength=len(hashes))
                    used = np.flatnonzero(uses)
                    if len(used):
                        held.setdefault(names[code], []).append((hashes[used], uses[used]))
                        size += len(used)
            if size > 2 * HELD_GRAMS:
                held = {lang: [_merged(parts)] for lang, parts in held.items()}
                size = sum(len(parts[0][0]) for parts in held.values())
                if size > HELD_GRAMS:
                    yield from _counted(held)
                    held, size = {}, 0
    yield from _counted(held)


def _shift(probe: int) -> int:
    return probe * (64 - FILTER_BITS) // (PROBES - 1)


def _places(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for probe in range(PROBES):
        yield (hashes >> np.uint64(_shift(probe))).astype(np.int64) & ((1 << FILTER_BITS) - 1)


def build_filters(languages: list[str], grams: DataFrame) -> LanguageModel:
    """Bit-sliced filters of ``grams(language, level, gram)``: the language's place
    in the list, and the highest level whose filter holds the n-gram.

    Spark sets the bits; what reaches the driver is one number per used slot,
    at most 2 ** FILTER_BITS of them for every PER_WORD languages.
    """
    slots = np.zeros((len(languages) // PER_WORD + 1, 1 << FILTER_BITS), np.uint64)
    places = F.array(*[F.shiftrightunsigned("gram", _shift(p)).bitwiseAND((1 << FILTER_BITS) - 1).cast("int") for p in range(PROBES)])
    bits = F.expr(f"shiftleft(shiftleft(1L, level + 1) - 1, {LEVELS} * (language % {PER_WORD}))")
    used = (grams.select(F.floor(F.col("language") / PER_WORD).cast("int").alias("word"), bits.alias("bits"), F.explode(places).alias("slot"))
            .groupBy("word", "slot").agg(F.bit_or("bits").alias("bits")).toPandas())
    slots[used["word"].to_numpy(np.int64), used["slot"].to_numpy(np.int64)] = used["bits"].to_numpy(np.int64).view(np.uint64)
    fill = np.array([[np.mean(slots[k // PER_WORD] >> np.uint64(LEVELS * (k % PER_WORD) + level) & np.uint64(1)) for level in range(LEVELS)]
                     for k in range(len(languages))]).reshape(-1, LEVELS)
    return LanguageModel(tuple(languages), slots, fill ** PROBES)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the n-grams of every language from all rows with a non-null
    ``lang``.  Without such rows the model knows no language."""
    spark = docs.sparkSession
    limit_batches(spark)
    known = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("lang is not null")
    uses = known.mapInArrow(_count_grams, "lang string, gram long, uses long").groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    uses = materialized(spark, uses)
    totals = {row["lang"]: row["total"] for row in uses.groupBy("lang").agg(F.sum("uses").alias("total")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel((), np.zeros((1, 1), np.uint64), np.zeros((0, LEVELS)))
    places = spark.createDataFrame([(k, name, totals[name]) for k, name in enumerate(languages)], "language int, name string, total long")
    level = sum((F.col("uses") >= F.col("total") * share).cast("int") for share in COMMON_SHARES)
    return build_filters(languages, uses.join(F.broadcast(places), F.col("lang") == F.col("name")).select("language", level.alias("level"), "gram"))


def level_weights(false_rate: np.ndarray) -> np.ndarray:
    """``[k, bits]``: what an n-gram with these bits adds to language k's count.

    With false positives at rate r, a share h of hits stands for (h - r) / (1 - r)
    true ones; the levels' shares add up.
    """
    bits = np.arange(1 << LEVELS)[:, None] >> np.arange(LEVELS) & 1
    rate = np.minimum(false_rate, 0.999)[:, None, :]
    return ((bits - rate) / (1 - rate)).sum(axis=2) / LEVELS


def detect(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each text and its score; -1 and 0
    for a text without a letter."""
    count = len(model.languages)
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if not count:
        return best, score
    weights = level_weights(model.false_rate)
    for begin, end, letters, owners in letter_blocks(texts):
        hits, total = np.zeros((count, end - begin)), np.zeros(end - begin)
        for hashes, each, rows in _grams(letters, owners):
            total += np.diff(np.searchsorted(rows, np.arange(end - begin + 1)))
            places = list(_places(hashes))
            for word, slots in enumerate(model.slots):
                mask = slots[places[0]]
                for place in places[1:]:
                    mask &= slots[place]
                for k in range(PER_WORD * word, min(count, PER_WORD * (word + 1))):
                    bits = (mask >> np.uint64(LEVELS * (k % PER_WORD))) & np.uint64((1 << LEVELS) - 1)
                    hits[k] += np.bincount(rows, weights[k][bits.astype(np.int64)][each], end - begin)
        true = np.clip(hits, 0, None) / np.maximum(total, 1)
        winner = true.argmax(axis=0)
        top = true[winner, np.arange(end - begin)]
        best[begin:end] = winner
        score[begin:end] = top / np.maximum(true.sum(axis=0), 1e-12)
    ascii_letters = pc.match_substring_regex(texts.fill_null(""), "[A-Za-z]").to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(~ascii_letters):
        if not any(map(str.isalpha, texts[int(row)].as_py() or "")):
            best[row], score[row] = -1, 0.0
    return best, np.clip(score, 0, 1)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                  output: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """``docs`` with the language of each whole text and a score from 0 to 1.

    The score is the winner's part of all languages' corrected shares.  A null
    text, one without a letter, or any text under a model that knows no
    language is ``und`` with score 0; ties go to the first name.  Columns
    already named like an output are replaced.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)   # fixed number of slots

    @F.arrow_udf("struct<lang:string,score:double>")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*shared.value.languages, UNKNOWN])
        for texts in batches:
            best, scores = detect(texts, shared.value)
            best[best < 0] = len(names) - 1
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(scores)], ["lang", "score"])

    found = language(F.col(text))
    return (docs.withColumn("__language", found).withColumn(output, F.col("__language.lang"))
            .withColumn(score, F.col("__language.score")).drop("__language"))
