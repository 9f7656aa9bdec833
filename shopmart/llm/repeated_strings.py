"""Removal of every string of a given length that the corpus holds more than once, byte by byte.

Strings that are equal hold the same anchor: the 64 bytes in them with the smallest hash,
the first of these if there are several. Neighbouring strings with one anchor form a stretch
of text, and each string lies in one stretch only. A string can therefore only be repeated
between stretches with equal anchors. Stretches that are equal as a whole become one entry
with a count. Where an anchor has different stretches, these meet in bounded blocks,
and interval expansion on a block's Burrows-Wheeler transform tells which strings they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.suffixes import END, repeated_starts
from shopmart.llm.words import mix
from shopmart.session import fresh_work_dir

# Bytes of an anchor, a power of two.
ANCHOR = 64
# Bytes of text hashed at once, and of stretches compared in one block: their arrays fit a core's cache.
TEXT_BYTES = 1 << 18
BLOCK_BYTES = 1 << 18
# An anchor with more different stretches than this is split by the strings themselves.
STRETCHES = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_PLACE = np.uint64((1 << 24) - 1)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the ANCHOR bytes from each place on: polynomials put together from halves."""
    hashes, width = _BYTES[data], 1
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(pow(int(_STEP), width, 1 << 64)) + hashes[width:]
        width *= 2
    return mix(hashes)


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:])


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, anchor and body hash of all stretches of texts that end at ``ends``."""
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty
    hashes = anchor_hashes(data)
    # The hash's upper bits decide, then the place.
    ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (smallest_within(ranked, length - ANCHOR + 1) & _PLACE).astype(np.int64)
    room = np.ones(len(anchors), bool)
    for end in ends[:-1]:
        room[max(0, end - length + 1):end] = False
    strings = np.flatnonzero(room)
    anchor = anchors[strings]
    first = np.flatnonzero(np.concatenate([anchor[:1] == anchor[:1], anchor[1:] != anchor[:-1]]))
    start, count = strings[first], np.diff(np.append(first, len(strings)))
    # Windows from both ends cover the whole stretch.
    body, last = count.astype(np.uint64), start + count + length - 1 - ANCHOR
    for i in range(-(-length // ANCHOR)):
        body = mix(body * _STEP + hashes[np.minimum(start + i * ANCHOR, last)])
        body = mix(body * _STEP + hashes[np.maximum(last - i * ANCHOR, start)])
    return start, count, hashes[anchor[first]].view(np.int64), body.view(np.int64)


def _all_stretches(documents: DataFrame, length: int) -> DataFrame:
    """doc_id, version, start, strings, anchor and body of every stretch."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size = [], 0
            for row, text in enumerate(batch.text):
                data = text.encode()
                # Very long texts come in pieces that share what a string may span.
                for begin in range(0, max(1, len(data) - length + 1), TEXT_BYTES):
                    held.append((row, begin, data[begin:begin + TEXT_BYTES + length - 1]))
                    size += len(held[-1][2])
                    if size >= TEXT_BYTES:
                        yield found(batch, held)
                        held, size = [], 0
            if held:
                yield found(batch, held)

    def found(batch: pd.DataFrame, held: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        ends = np.cumsum([len(data) for _, _, data in held])
        start, count, anchor, body = stretches(
            np.frombuffer(b"".join(data for _, _, data in held), np.uint8), ends, length)
        piece = np.searchsorted(ends, start, "right")
        row = np.array([row for row, _, _ in held])[piece]
        shift = np.array([begin + len(data) for _, begin, data in held]) - ends
        return pd.DataFrame({
            "doc_id": batch.doc_id.to_numpy()[row], "version": batch.version.to_numpy()[row],
            "start": start + shift[piece], "strings": count, "anchor": anchor, "body": body})

    return documents.select("doc_id", "version", "text").mapInPandas(
        cut, "doc_id long, version int, start long, strings int, anchor long, body long")


def _with_bytes(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The stretches in ``wanted`` (start, strings, anchor, copies) with their bytes."""
    names = ["start", "strings", "anchor", "copies"]
    lists = wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct(*names)).alias("found"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for i in range(0, len(whole), 1000):
                batch = whole.iloc[i:i + 1000]
                found = {name: np.concatenate(batch[name].to_list()) for name in names}
                each = batch.start.str.len()
                texts = [data[start:start + strings + length - 1]
                         for text, starts, counts in zip(batch.text, batch.start, batch.strings)
                         for data in [text.encode()] for start, strings in zip(starts, counts)]
                yield pd.DataFrame({"doc_id": np.repeat(batch.doc_id, each), "version": np.repeat(batch.version, each),
                                    **found, "bytes": texts})

    return (lists.join(documents.select("doc_id", "version", "text"), ["doc_id", "version"])
            .select("doc_id", "version", "text", *[F.col(f"found.{name}").alias(name) for name in names])
            .mapInPandas(cut, "doc_id long, version int, start long, strings int, anchor long, copies long, bytes binary"))


def _shared_strings(pieces: DataFrame, length: int) -> DataFrame:
    """doc_id, version, start and strings of the runs of repeated strings in blocks of stretches."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        # UTF-8 never holds 255, so one more leaves 0 free for the END.
        data = np.frombuffer(b"\xff".join([*part.bytes, b""]), np.uint8) + np.uint8(1)
        assert data[-1] == END
        sizes = part.bytes.str.len().to_numpy()
        begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        edge = np.zeros(len(data) + 2, np.int8)
        edge[1:-1] = repeated_starts(data, length)
        for begin, size in zip(begins, sizes):
            edge[begin + size - length + 2:begin + size + 2] = 0
        steps = np.diff(edge)
        up, down = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        piece = np.searchsorted(begins, up, "right") - 1
        run = part.iloc[piece]
        return pd.DataFrame({"doc_id": run.doc_id, "version": run.version,
                             "start": run.start + up - begins[piece], "strings": down - up})[
            (run["copies"] == 1).to_numpy()]

    return pieces.groupBy("block").applyInPandas(
        compare, "doc_id long, version int, start long, strings int")


def _split_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many different stretches, by the hash of every string."""
    places = F.sequence(F.lit(0), F.col("strings") - 1)
    string = F.substring("bytes", F.col("at") + 1, F.lit(length))
    single = (pieces.select("*", F.explode(places).alias("at"))
              .select("doc_id", "version", (F.col("start") + F.col("at")).alias("start"), "anchor", "copies",
                      F.xxhash64(string).alias("one"), F.xxhash64(F.lit(1), string).alias("two")))
    keys = ["anchor", "one", "two"]
    repeated = single.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return (single.where("copies = 1").join(repeated, keys, "left_semi")
            .select("doc_id", "version", "start", F.lit(1).alias("strings")))


def repeated_strings(documents: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, version and ``runs``: where strings start that stand anywhere else, too.

    ``documents`` has doc_id, version and text; a run is a start and a number of strings.
    """
    spark = documents.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_work_dir(spark, f"strings-{name}")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    every = _all_stretches(documents, length)
    shared = stored(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors")
    met = stored(every.join(shared, "anchor", "left_semi"), "stretches")
    same = ["anchor", "body", "strings"]
    kinds = stored(met.groupBy(*same).agg(F.count(F.lit(1)).alias("copies"),
                                          F.min(F.struct("doc_id", "version", "start")).alias("home")), "kinds")
    copied = met.join(kinds.where("copies > 1").select(*same), same, "left_semi")
    several = (kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
               .withColumn("crowded", F.col("kinds") > STRETCHES).drop("kinds"))
    pieces = stored(_with_bytes(documents, kinds.join(several.select("anchor"), "anchor", "left_semi")
                                .select("home.*", "strings", "anchor", "copies"), length)
                    .join(several, "anchor"), "pieces")
    size = pieces.where("not crowded").agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    blocks = pieces.where("not crowded").withColumn(
        "block", F.pmod(F.xxhash64("anchor"), F.lit(1 + size // BLOCK_BYTES)))
    runs = (copied.select("doc_id", "version", "start", "strings")
            .unionByName(_shared_strings(blocks, length))
            .unionByName(_split_strings(pieces.where("crowded"), length)))
    return runs.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))


def remove_repeated_strings(documents: DataFrame, length: int = 200) -> DataFrame:
    """The documents with ``kept``, the bytes left of the text, and ``removed``, the spans cut out.

    Every byte goes that lies in a string of ``length`` bytes which starts at any other
    place, too, in the same document or another. This is judged on the texts as they come,
    so no copy stays. Cuts may fall inside a character. Null texts count as empty; repeated
    rows are copies of each other; rows without a doc_id neither lose nor cost others
    anything. Columns named like the new ones are replaced. ``length`` is at least ANCHOR.
    """
    if length < ANCHOR:
        raise ValueError(f"strings of {length} bytes are shorter than their anchors")
    columns = [name for name in documents.columns if name not in ("kept", "removed")]
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), text.alias("text"))
    runs = repeated_strings(rows.where("doc_id is not null"), length).select(
        F.col("doc_id").alias("_of"), F.col("version").alias("_version"), F.col("runs.start").alias("_starts"),
        F.col("runs.strings").alias("_strings"))

    @F.pandas_udf("kept binary, removed array<struct<start: long, end: long>>")
    def cut(texts: pd.Series, starts: pd.Series, strings: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, begin, count in zip(texts, starts, strings):
            data = text.encode()
            spans = []
            if begin is not None:
                steps = np.zeros(len(data) + 1, np.int64)
                np.add.at(steps, begin, 1)
                np.add.at(steps, begin + count + length - 1, -1)
                gone = np.concatenate([[False], np.cumsum(steps[:-1]) > 0, [False]])
                edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
                spans = list(zip(edges[::2], edges[1::2]))
                data = b"".join(data[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(data)]))
            kept.append(data)
            removed.append([{"start": a, "end": b} for a, b in spans])
        return pd.DataFrame({"kept": kept, "removed": removed})

    joined = documents.select(*columns).join(
        runs, (F.col("doc_id") == F.col("_of")) & (F.hash("text") == F.col("_version")), "left")
    return joined.select(*columns, cut(text, "_starts", "_strings").alias("_cut")).select(*columns, "_cut.*")
