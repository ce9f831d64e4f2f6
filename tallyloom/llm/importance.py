"""Documents drawn to resemble a target collection.

Texts are described by hashed word runs: each feature's CRC-32 picks one of a
fixed number of buckets.  A bucket that is commoner in the target than in the
documents gains weight, a rarer one loses it, and a text weighs the sum over its
features.  Adding Gumbel noise to the weights and taking the highest scores
draws documents without replacement in proportion to their importance.

CRCs are taken of many features at once: distinct features of one length form a
matrix of bytes, and each column updates all their CRCs together.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.decontaminate import IN_WORD, LOWER
from tallyloom.llm.text_blocks import SpanHasher, limit_batches, returning_memory, text_blocks, word_spans
from tallyloom.session import materialized

LONG_FEATURE = 256          # longer features are few, and each has its CRC taken alone
PLACE_BITS = 33             # monotonically_increasing_id() keeps the place within a partition in so many bits


def _crc_table() -> np.ndarray:
    """The CRC-32 of each byte, from the reflected polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


CRC_OF_BYTE = _crc_table()


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``."""
    sizes = ends - starts
    crcs = np.zeros(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if not len(same):
            continue
        size = int(sizes[same[0]])
        if size > LONG_FEATURE:
            crcs[same] = [zlib.crc32(data[starts[i]:ends[i]]) for i in same]
            continue
        matrix = data[starts[same] + np.arange(size)[:, None]]      # a row for each place in the features
        crc = np.full(len(same), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_OF_BYTE[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        crcs[same] = ~crc
    return crcs


def feature_buckets(data: np.ndarray, offsets: np.ndarray, most_words: int, buckets: int,
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature, and text of every word.

    Features are all runs of 1 to ``most_words`` words of one text, lower-cased
    (A-Z only) and joined by one space.
    """
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, IN_WORD)
    sizes = ends - starts
    spaced = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    inside = np.flatnonzero(IN_WORD[data])
    spaced[np.arange(len(inside)) + np.repeat(np.arange(len(sizes)), sizes)] = data[inside]
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    hasher, found = SpanHasher(spaced), []
    for count in range(1, most_words + 1):
        first = np.flatnonzero(rows[:max(len(rows) - count + 1, 0)] == rows[count - 1:])
        begin, end = starts[first], ends[first + count - 1]
        _, one, same = np.unique(hasher.hashes(begin, end), return_index=True, return_inverse=True)
        found.append(((span_crcs(spaced, begin[one], end[one]) % np.uint32(buckets))[same], rows[first]))
    return np.concatenate([b for b, _ in found]), np.concatenate([r for _, r in found]), rows


def bucket_counts(texts: DataFrame, most_words: int, buckets: int) -> np.ndarray:
    """Features of all ``texts`` in each bucket; the tasks add up their own first."""
    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                sizes += np.bincount(feature_buckets(data, offsets, most_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used])], names=["bucket", "size"])

    counts = np.zeros(buckets, np.int64)
    rows = texts.mapInArrow(count, "bucket long, size long").groupBy("bucket").agg(F.sum("size").alias("size")).collect()
    for row in rows:                    # ``buckets`` rows at most
        counts[row["bucket"]] = row["size"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a feature of each bucket raises a text's log
    importance; one feature is added to every bucket of either side."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable, fixed by ``seed`` and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, order: list[Column], most: int) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in ``order``, null beyond ``most``.

    Rows are sorted over many tasks; a rank is the place in a task's part plus
    the sizes of the parts before it.
    """
    spark = rows.sparkSession
    spread = rows.withColumn("__spread", F.monotonically_increasing_id())      # splits rows that are equal in ``order``
    placed = materialized(spark, spread.repartitionByRange(*order, "__spread").sortWithinPartitions(*order, "__spread")
                          .drop("__spread").withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", PLACE_BITS)
    before, offsets = 0, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():       # a row for each task
        offsets.append((row["part"], before))
        before += row["count"]
    offsets = spark.createDataFrame(offsets, "__part long, __before long")
    place = F.col("__before") + F.col("__place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    return (placed.join(F.broadcast(offsets), part == F.col("__part"))
            .withColumn("rank", F.when(place <= most, place)).drop("__place", "__part", "__before"))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int, most_words: int = 2, buckets: int = 10_000,
                      least_words: int = 20, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``percent`` of the documents that have ``least_words`` words, drawn to
    resemble the texts of ``target``.

    Returns a row for every document: its id, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``, which is null for those not drawn.  Equal
    scores are drawn by the smaller id.  Null and empty texts have no features
    and weigh 0; repeated rows are drawn one by one; with an empty target, texts
    of rare words weigh most.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(
        *(bucket_counts(texts.select(text), most_words, buckets) for texts in (docs, target))))

    @F.arrow_udf("n_words long, n_features long, weight long")
    @returning_memory
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums = np.zeros((3, len(texts)), np.int64)
            for begin, end, data, offsets in text_blocks(texts):
                found, owners, words = feature_buckets(data, offsets, most_words, buckets)
                size = end - begin
                sums[:, begin:end] = (np.bincount(words, minlength=size), np.bincount(owners, minlength=size),
                                      np.bincount(owners, gains.value[found], size))
            yield pa.StructArray.from_arrays([pa.array(s) for s in sums], names=["n_words", "n_features", "weight"])

    scored = docs.select(F.col(doc_id), weigh(F.col(text)).alias("__found")).select(doc_id, "__found.*")
    scored = materialized(spark, scored.withColumn("score", F.col("weight") + gumbel_noise(F.col(doc_id), seed)))
    eligible = F.col("n_words") >= least_words
    most = scored.where(eligible).count() * percent // 100
    return ranked(scored, [F.when(eligible, F.col("score")).desc_nulls_last(), F.col(doc_id).asc_nulls_last()], most)
