"""Stretches of a text in which the same few words come again and again.

A run is a stretch of words with a smallest period q (words q apart are
equal) of at least 6 words and 4 periods that can't be extended to either
side. Runs are found with a dictionary of basic factors: for each power of two
L, numbers name the stretches of L words, equal ones alike. Occurrences of a
stretch within twice its length form an arithmetic progression, whose step is
the distance to the next occurrence. So places in a row with the same step are
one run with that period. A run with period q shows at the level with
q <= L < 2q, hence each is found once and is already as long as it can be.

Only places whose stretch occurs again in its document go on to the next
level, so prose drops out after a few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runoff.llm.shared import Scratch, field, text_of

MIN_WORDS, MIN_PERIODS = 6, 4
#: Words whose runs are looked for at once; a longer text is taken alone.
WORDS_AT_ONCE = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: np.ndarray) -> np.ndarray:
    """Runs in a sequence of word numbers, by start, then period: rows of start, length and period."""
    found, length = [np.empty((0, 3), np.int64)], 1
    places, names = np.arange(len(words)), words
    while len(places):
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        step = np.zeros(len(places), np.int64)
        step[order[:-1][same]] = (places[order[1:]] - places[order[:-1]])[same]
        period = np.where((step <= length) & (2 * step > length), step, 0)
        # Stretches of neighbouring places with one period.
        breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(period) != 0)) + 1
        first, last = np.append(0, breaks), np.append(breaks, len(places)) - 1
        runs = np.stack([places[first], places[last] - places[first] + period[first] + length, period[first]], 1)
        found.append(runs[(runs[:, 2] > 0) & (runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2]))])

        group = np.empty(len(places), np.int64)
        group[order] = np.append(0, np.cumsum(~same))
        again = step > 0
        again[order[1:][same]] = True
        places, group = places[again], group[again]
        half = np.searchsorted(places, places + length)
        whole = half < len(places)
        whole[whole] = places[half[whole]] == places[whole] + length
        places, names = places[whole], group[whole] * (len(words) + 1) + group[half[whole]]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, a number of texts at a time."""
    chunk, size = [], 0
    for text in texts:
        # Bytes are split at the six ASCII white spaces only.
        chunk.append(text.as_py().encode().split())
        size += len(chunk[-1])
        if size >= WORDS_AT_ONCE:
            yield chunk
            chunk, size = [], 0
    yield chunk


def _read_runs(batches):
    for batch in batches:
        done = 0
        for chunk in _chunks(batch.column("text")):
            ends = np.cumsum([len(own) for own in chunk], dtype=np.int64)
            words = [word for own in chunk for word in own]
            numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
            document = np.repeat(np.arange(len(chunk)), np.diff(ends, prepend=0))
            # Numbers tell documents apart too, so no run crosses from one to the next.
            runs = find_runs(np.unique(document * (len(words) + 1) + numbers, return_inverse=True)[1])
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(dropped) == 0
            owner = np.searchsorted(ends, runs[:, 0], side="right")
            runs[:, 0] -= (ends - np.diff(ends, prepend=0))[owner]
            offsets = np.searchsorted(owner, np.arange(len(chunk) + 1))
            collapsed, start = [], 0
            for own, end in zip(chunk, ends):
                stays = kept[start:end]
                collapsed.append(b" ".join(own if stays.all() else [own[i] for i in np.flatnonzero(stays)]).decode())
                start = end
            listed = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(RUN))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").slice(done, len(chunk)), "n_words": pa.array([len(own) for own in chunk], pa.int64()),
                "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed), "collapsed": pa.array(collapsed, pa.string()),
            })
            done += len(chunk)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of repeated words in each text, and the text without their repetitions.

    Returns a row for each input row: ``id_col``, ``n_words``, ``runs`` (start,
    length and period in words, counted from 0, by start, then period) and
    ``collapsed``: the words left when each run keeps its first period only,
    joined by single spaces. Null and empty texts have no words and no runs.
    Words are compared as written.
    """
    Scratch(docs.sparkSession, "runs")
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    kind = field(docs, id_col, "id").dataType.simpleString()
    shape = f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(_read_runs, shape).withColumnRenamed("id", id_col)


def run_summary(found: DataFrame) -> DataFrame:
    """The number of runs of each text and its longest, with digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smallest period.
    ``exponent_milli`` is how many thousandths of its period the run lasts.
    """
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run["length"]).alias("less"), run["start"].alias("start"), run["period"].alias("period"))))
    listed = F.transform("runs", lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    others = [c for c in found.columns if c not in ("n_words", "runs", "collapsed")]
    return found.withColumn("longest", longest).select(
        *others,
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.less")).alias("length"),
        "longest.period",
        F.expr("-longest.less * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
