"""URL filtering with many glob patterns matched at once by one bit-parallel automaton.

Every pattern is a row of states in a shared bit vector. One step per
character shifts the vector (a literal was read) and keeps the states whose
wildcard accepts the character, for all patterns and a whole batch of URLs
together.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks of gambling, pill, adult, link-farm and ad-tracking hosts.
SPAM_HOST_GLOBS = (
    "*casino*", "*poker*", "*free-bets*",
    "*cheap-pills*", "*viagra*",
    "*.adult-*", "*porn*",
    "*spam-*", "*link-farm*", "*ads-track*",
)


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """Glob patterns as multiword Shift-And masks; a pattern covers the whole text.

    ``*`` stands for any characters but ``/``, ``**`` for any characters.
    """

    def __init__(self, patterns: Sequence[str]):
        starts, finals, literals, loops = [], [], [], []
        bit = 0
        for pattern in patterns:
            starts.append(bit)
            for part in re.findall(rb"\*+|[^*]", pattern.encode(), re.DOTALL):
                if part.startswith(b"*"):
                    loops.append((bit, len(part) > 1))
                else:
                    bit += 1
                    literals.append((bit, part[0]))
            finals.append(bit)
            bit += 1
        self.words = max(1, -(-bit // 64))
        self.finals = finals
        self.start = self._mask(starts)
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        for position, byte in literals:
            self.step[byte] |= self._mask([position])
        for position, crosses_slash in loops:
            accepted = [c for c in range(256) if crosses_slash or c != ord("/")]
            self.stay[accepted] |= self._mask([position])

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << (bit % 64))
        return mask

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """A boolean row per text with one column per pattern."""
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        order = np.argsort(-lengths, kind="stable")
        sizes = lengths[order]
        characters = np.frombuffer(b"".join(data), np.uint8)
        offsets = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(data), 1))
        # Texts are ordered by falling length, so those still running are a prefix.
        running = len(data)
        for i in range(int(sizes[0]) if len(data) else 0):
            while sizes[running - 1] <= i:
                running -= 1
            read = characters[offsets[:running] + i]
            now = state[:running]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (shifted & self.step[read]) | (now & self.stay[read])
        found = np.zeros((len(data), len(self.finals)), bool)
        for column, bit in enumerate(self.finals):
            found[order, column] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule],
               block_globs: Sequence[str] = SPAM_HOST_GLOBS, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every row.

    The longest fitting site rule decides (of equally long ones the first).
    Where none fits, a URL whose host matches a glob in ``block_globs`` is
    blocked and any other allowed. Null URLs and those without ``://`` have an
    empty host and path, fit no rule and are allowed. Columns of ``pages`` named
    like a result column are replaced; repeated rows are judged alike.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.text))
    # A host glob must end at the first slash or, without a path, at the end.
    globs = [rule.glob for rule in ranked]
    globs += [form for glob in block_globs for form in (glob, f"{glob}/**")]
    nothing = len(globs)

    @F.pandas_udf("int")
    def first_match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = GlobAutomaton(globs)
        for batch in batches:
            found = automaton.matches(batch.tolist())
            first = np.where(found.any(axis=1), found.argmax(axis=1), nothing)
            yield pd.Series(first.astype(np.int32))

    rule_texts = F.array(*[F.lit(r.text) for r in ranked], F.lit(None).cast("string"))
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked],
                       *[F.lit("block")] * (len(globs) - len(ranked)), F.lit("allow"))
    hosts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    match = first_match(F.concat(F.lit("."), F.col("host"), F.col("path")))
    judged = hosts.withColumn("rule", match)
    return judged.withColumns({
        "verdict": F.get(verdicts, F.col("rule")),
        "rule": F.get(rule_texts, F.least(F.col("rule"), F.lit(len(ranked)))),
    })
