"""Training batches from length buckets that waste the least padding.

Sequences are padded to the upper bound of their bucket. The bounds come from
dynamic programming over the histogram of all sequence lengths; inside a
bucket, sequences fill batches of a fixed token budget.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.tokenizer import token_encoder
from shopmart.session import fresh_work_dir

# Sequences of one bucket numbered by one task, with their tokens.
SHARD_ROWS = 50_000


def best_bounds(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Upper bounds of up to ``buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending. With C and T the running counts and
    tokens, closing a bucket over lengths i+1..j costs
    ``length_j * (C_j - C_i) - (T_j - T_i)``: for each i a line in ``length_j``,
    so the cheapest i is read off the lower hull of these lines.
    """
    size = len(lengths)
    running = [0, *accumulate(counts)]
    tokens = [0, *accumulate(n * c for n, c in zip(lengths, counts))]
    cost = [0, *[inf] * size]
    cuts = []
    for _ in range(min(buckets, size)):
        hull: deque[tuple[int, int, int]] = deque()
        closed, cut = [inf] * (size + 1), [0] * (size + 1)
        for j, length in enumerate(lengths, 1):
            if cost[j - 1] < inf:
                slope, base = -running[j - 1], cost[j - 1] + tokens[j - 1]
                while len(hull) > 1 and (
                        (base - hull[-2][1]) * (hull[-2][0] - hull[-1][0])
                        <= (hull[-1][1] - hull[-2][1]) * (hull[-2][0] - slope)):
                    hull.pop()
                hull.append((slope, base, j - 1))
            while len(hull) > 1 and (hull[0][0] * length + hull[0][1]
                                     >= hull[1][0] * length + hull[1][1]):
                hull.popleft()
            if hull:
                slope, base, cut[j] = hull[0]
                closed[j] = slope * length + base + length * running[j] - tokens[j]
        cost = closed
        cuts.append(cut)
    bounds, end = [], size
    for cut in reversed(cuts):
        bounds.append(lengths[end - 1])
        end = cut[end]
    return bounds[::-1]


def token_sequences(text: Column, path: str, max_tokens: int) -> Column:
    """The tokens of a text under the vocabulary at ``path``, in sequences of up to ``max_tokens``.

    Null and empty texts have one sequence without tokens.
    """

    @F.arrow_udf("array<array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = token_encoder(path)
        for texts in batches:
            tokens = [encoder.encode(text.as_py()) for text in texts]
            sizes = [[min(max_tokens, len(ids) - first) for first in range(0, len(ids) or 1, max_tokens)]
                     for ids in tokens]
            sequences = pa.ListArray.from_arrays(np.cumsum([0, *chain.from_iterable(sizes)], dtype=np.int32),
                                                 np.concatenate([np.zeros(0, np.int32), *tokens]))
            yield pa.ListArray.from_arrays(np.cumsum([0, *map(len, sizes)], dtype=np.int32), sequences)

    return encode(text)


def pack(documents: DataFrame, rank_path: str, max_tokens: int = 8192,
         batch_tokens: int = 65_536, buckets: int = 16, filler: int = 0) -> DataFrame:
    """Deal whole documents into batches: one row per sequence.

    Columns: doc_id, piece, first_token, n_tokens, bucket (padded length), batch
    (number within the bucket), tokens (``n_tokens`` token ids, then ``filler`` up
    to the padded length). Documents longer than ``max_tokens`` become several
    sequences that together cover them. Each batch of a bucket holds
    ``batch_tokens // bucket`` sequences, only the bucket's last one fewer.
    Null and empty texts give one row without tokens, bucket or batch. Equal
    lengths share a bucket; repeated rows are dealt separately; an empty table
    gives an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    path = fresh_work_dir(spark, "token-sequences")
    (documents.select("doc_id", F.posexplode(token_sequences(F.col("text"), rank_path, max_tokens))
                      .alias("piece", "tokens"))
     .select("doc_id", F.col("piece").cast("long").alias("piece"),
             F.size("tokens").cast("long").alias("n_tokens"), "tokens")
     .write.parquet(path))
    sequences = spark.read.parquet(path)
    # At most max_tokens + 1 rows, whatever the size of the corpus.
    histogram = sequences.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    filled = [r for r in histogram if r[0] > 0]
    bounds = best_bounds([r[0] for r in filled], [r[1] for r in filled], buckets)
    shards = 1 + sum(r[1] for r in histogram) // SHARD_ROWS
    fitting = F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"),
                       lambda bound: (bound >= F.col("n_tokens")) & (F.col("n_tokens") > 0))
    dealt = (sequences.withColumn("bucket", F.get(fitting, F.lit(0)))
             .withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))))
    # Shards count on from each other, so batches fill up across them.
    earlier = Window.partitionBy("bucket").orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (dealt.where("bucket is not null").groupBy("bucket", "shard").count()
              .select("bucket", "shard",
                      F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")))
    place = F.row_number().over(
        Window.partitionBy("bucket", "shard").orderBy("doc_id", "piece")) - 1
    batch = F.floor((F.col("start") + F.col("place")) / F.floor(F.lit(batch_tokens) / F.col("bucket")))
    missing = (F.coalesce("bucket", "n_tokens") - F.col("n_tokens")).cast("int")
    return (dealt.withColumn("place", place).join(starts, ["bucket", "shard"], "left")
            .select("doc_id", "piece", (F.col("piece") * max_tokens).alias("first_token"), "n_tokens",
                    "bucket", batch.alias("batch"),
                    F.concat("tokens", F.array_repeat(F.lit(filler), missing)).alias("tokens")))
