"""How far the word use of a language's sources differs, and which words set a source apart.

The terms that enough documents of a language hold become sorted vocabularies, kept as
minimal transducers. All texts then stream through these: a term comes out as its ordinal,
so counts, comparisons and ties run on small numbers that sort like the terms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm import transducer
from shopmart.llm.ranks import with_ranks
from shopmart.llm.transducer import Transducer
from shopmart.session import fresh_work_dir

# Runs of letters and of everything beyond ASCII; only A-Z are lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")
# Each byte as part of a term, or as the end of one.
LETTERS = np.frombuffer(bytes(b if TERM.match(bytes([b])) else transducer.END
                              for b in bytes(range(256)).lower()), np.uint8)
# Terms per transducer, and bytes of transducers that a pass over the texts may broadcast.
VOCABULARY_TERMS = 1 << 16
BROADCAST_BYTES = 64 << 20
# Bytes of text that go through a transducer at once, and distinct terms counted before they are handed on.
TEXT_BYTES = 4 << 20
COUNTED_TERMS = 1 << 18
# Shares held at once while a language's sources are compared.
CELLS = 1 << 22


def document_frequencies(documents: DataFrame) -> DataFrame:
    """lang, term and n, the number of the language's documents that hold the term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()

        def handed_on() -> pd.DataFrame:
            frame = pd.DataFrame([(lang, term.decode("utf-8", "replace"), n)
                                  for (lang, term), n in seen.items()], columns=["lang", "term", "n"])
            seen.clear()
            return frame

        for batch in batches:
            for lang, text in zip(batch.lang, batch.text):
                seen.update((lang, term) for term in set(TERM.findall(text.encode().lower())))
                if len(seen) > COUNTED_TERMS:
                    yield handed_on()
        yield handed_on()

    partial = documents.select("lang", "text").mapInPandas(count, "lang string, term string, n long")
    return partial.groupBy("lang", "term").agg(F.sum("n").alias("n"))


def build_vocabularies(terms: DataFrame) -> DataFrame:
    """Transducers of ranked terms (lang, term, rank): lang, first (the rank it starts at), packed."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("rank")
        packed = transducer.build(term.encode() for term in part.term).to_bytes()
        return pd.DataFrame({"lang": part.lang[:1], "first": part["rank"][:1], "packed": [packed]})

    piece = F.floor(F.col("rank") / VOCABULARY_TERMS)
    return terms.groupBy("lang", piece).applyInPandas(build, "lang string, first long, packed binary")


def _chunks(texts: Iterable[str], codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some megabytes of text at a time: normalised bytes, starts of terms, and the code of each one's text."""
    held, size = [], 0
    for end, text in enumerate(texts, 1):
        held.append(text.encode() + b"\n")
        size += len(held[-1])
        if size >= TEXT_BYTES or end == len(codes):
            data = LETTERS[np.frombuffer(b"".join(held), np.uint8)]
            inside = np.concatenate([[False], data != transducer.END])
            starts = np.flatnonzero(inside[1:] & ~inside[:-1])
            text_ends = np.cumsum([len(part) for part in held])
            yield data, starts, codes[end - len(held):end][np.searchsorted(text_ends, starts, "right")]
            held, size = [], 0


def recount(documents: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """lang, source, ordinal and n, the occurrences of each vocabulary term.

    Vocabularies are broadcast up to a bounded size; more of them take further passes.
    """
    spark = documents.sparkSession
    sizes = vocabularies.select("lang", "first", F.octet_length("packed").alias("size")).collect()
    passes, room = [[]], BROADCAST_BYTES
    for lang, first, size in sorted(sizes):
        if size > room and passes[-1]:
            passes.append([])
            room = BROADCAST_BYTES
        passes[-1].append((lang, first))
        room -= size

    def counts(part: list[tuple[str, int]]) -> DataFrame:
        wanted = spark.createDataFrame(part, "lang string, first long")
        shared = spark.sparkContext.broadcast(
            [tuple(row) for row in vocabularies.join(wanted, ["lang", "first"])
             .select("lang", "first", "packed").collect()])

        def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            loaded = {}
            for lang, first, packed in shared.value:
                loaded.setdefault(lang, []).append((first, Transducer.from_bytes(packed)))
            for batch in batches:
                for lang, group in batch.groupby("lang"):
                    codes, sources = pd.factorize(group.source)
                    for data, starts, source in _chunks(group.text, codes):
                        for first, vocabulary in loaded.get(lang, []):
                            ordinals = vocabulary.ordinals(data, starts)
                            hit = ordinals >= 0
                            found, n = np.unique(source[hit] * VOCABULARY_TERMS + ordinals[hit],
                                                 return_counts=True)
                            yield pd.DataFrame({
                                "lang": lang, "source": sources[found // VOCABULARY_TERMS],
                                "ordinal": first + found % VOCABULARY_TERMS, "n": n})

        return documents.select("lang", "source", "text").mapInPandas(
            stream, "lang string, source string, ordinal long, n long")

    paths = []
    for part in passes:
        if part:
            paths.append(fresh_work_dir(spark, "term-counts"))
            (counts(part).groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))
             .write.parquet(paths[-1]))
    if not paths:
        return spark.createDataFrame([], "lang string, source string, ordinal long, n long")
    return spark.read.parquet(*paths)


def share(count: str, total: str, terms: str, prior: int, scale: int) -> Column:
    """The smoothed share of a term as a whole number, exact however large the counts are."""
    return F.expr(f"1 + (cast({count} + {prior} as decimal(38, 0)) * {scale}) div ({total} + {prior} * {terms})")


def _distances(shares: DataFrame) -> DataFrame:
    """Sum of share differences between the sources of a language, per block of terms.

    ``shares`` has lang, block, source, ordinal and share. A row without an ordinal gives
    the share of all other terms and, in ``n``, how many terms the block has.
    """

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        rest = part[part.ordinal < 0].sort_values("source")
        counted = part[part.ordinal >= 0]
        table = np.repeat(rest["share"].to_numpy()[:, None], rest.n.iloc[0], axis=1)
        table[np.searchsorted(rest.source, counted.source), counted.ordinal] = counted["share"]
        apart = [np.abs(table - row).sum(axis=1) for row in table]
        return pd.DataFrame({"lang": part.lang.iloc[0], "source": np.repeat(rest.source, len(rest)),
                             "item": np.tile(rest.source, len(rest)), "value": np.concatenate(apart)})

    return (shares.groupBy("lang", "block")
            .applyInPandas(compare, "lang string, source string, item string, value long")
            .where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(documents: DataFrame, min_documents: int = 30, prior: int = 5,
                      scale: int = 1_000_000_000, top: int = 50) -> DataFrame:
    """Compare each source of a language with the others and with the whole language.

    Only terms in at least ``min_documents`` documents of the language take part. Columns
    are lang, source, part, item, value and rank. Part ``pair`` has every other source of
    the language and the sum of differences between the shares of all terms; part ``term``
    the ``top`` terms that the source uses more than the language does. Shares are smoothed
    by ``prior`` occurrences and count in parts of ``scale``. Equal values are ranked by item.

    Null texts, languages and sources count as empty ones. A source without any term is
    compared as well; a language without terms has differences of 0. Repeated rows count
    as often as they occur; other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                                   for name in ("lang", "source", "text")])

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = fresh_work_dir(spark, f"divergence-{name}")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    terms = with_ranks(document_frequencies(documents).where(F.col("n") >= min_documents)
                       .select("lang", "term"), "lang", ["term"])
    counts = recount(documents, stored(build_vocabularies(terms), "vocabularies"))
    language = Window.partitionBy("lang")
    sources = stored(
        documents.groupBy("lang", "source").agg(F.lit(0).alias("n"))
        .unionByName(counts.select("lang", "source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
        .join(terms.groupBy("lang").agg(F.first("size").alias("terms")), "lang", "left")
        .fillna(0, ["terms"])
        .withColumn("language_total", F.sum("total").over(language))
        .withColumn("block_terms", F.greatest(F.lit(1), F.floor(CELLS / F.count("*").over(language)))), "sources")
    shares = stored(
        counts.withColumn("everywhere", F.sum("n").over(Window.partitionBy("lang", "ordinal")))
        .join(sources, ["lang", "source"])
        .select("lang", "source", "ordinal", "block_terms", share("n", "total", "terms", prior, scale).alias("share"),
                share("everywhere", "language_total", "terms", prior, scale).alias("usual")), "shares")

    blocks = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("terms") / F.col("block_terms")) - 1))
    others = sources.withColumn("block", F.explode(blocks)).withColumn("none", F.lit(0)).select(
        "lang", "block", "source", F.lit(-1).alias("ordinal"),
        F.when(F.col("terms") > 0, share("none", "total", "greatest(terms, 1)", prior, scale)).otherwise(0).alias("share"),
        F.least("block_terms", F.col("terms") - F.col("block") * F.col("block_terms")).alias("n"))
    pairs = _distances(others.unionByName(shares.select(
        "lang", F.floor(F.col("ordinal") / F.col("block_terms")).alias("block"), "source",
        (F.col("ordinal") % F.col("block_terms")).alias("ordinal"), "share", F.lit(0).alias("n"))))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                         F.row_number().over(ranked).alias("rank"))

    leading = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    typical = (shares.where("share > usual")
               .select("lang", "source", "ordinal", (F.col("share") - F.col("usual")).alias("value"))
               .withColumn("place", F.row_number().over(leading)).where(F.col("place") <= top)
               .join(terms.select("lang", F.col("rank").alias("ordinal"), "term"), ["lang", "ordinal"])
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value",
                       F.col("place").alias("rank")))
    return pairs.unionByName(typical)
