"""URL filter, vector search, archives, packing and totals. All rows are made up for the tests."""

import base64
import fnmatch
import hashlib
import itertools
import random

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from shopmart.llm import packing, token_totals, topk_search, url_filter, warc
from shopmart.llm.tokenizer import PIECE_PATTERN, _common_pieces, rank_file, token_counter, token_encoder
from shopmart.llm.url_filter import GlobAutomaton, SiteRule
from shopmart.session import fresh_work_dir


def test_automaton_matches_like_single_patterns():
    rng = random.Random(5)
    patterns = ["".join(rng.choice("ab*") for _ in range(rng.randrange(9))) for _ in range(60)]
    texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(12))) for _ in range(200)]
    found = GlobAutomaton(patterns).matches(texts)
    assert found.tolist() == [[fnmatch.fnmatchcase(t, p) for p in patterns] for t in texts]


def test_single_star_stops_at_slashes():
    found = GlobAutomaton(["*.org/**", "a*b"]).matches([".x.org/a/b", ".com/x.org/", "a/b", "a.b"])
    assert found.tolist() == [[True, False], [False, False], [False, False], [False, True]]


def test_longest_site_rule_decides(spark):
    rules = [SiteRule("allow", "org"), SiteRule("block", "example.org", "/es/")]
    cases = {
        "http://A.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.org": ("x.org", "", None, "allow"), "x.org/es/": ("", "", None, "allow"),
        "http://casino.com": ("casino.com", "", None, "block"),
        "http://x.com/casino": ("x.com", "/casino", None, "allow"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    result = url_filter.judge_urls(pages, rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in result} == cases


def test_top_k_matches_brute_force(spark):
    rng = random.Random(1)
    vectors = {i: [rng.choice([-0.5, 0.0, 0.013, 0.25]) for _ in range(6)] for i in range(300)}
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    frame = spark.createDataFrame(list(vectors.items()) + odd, "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v in vectors.items()}
    want = set()
    for q in range(0, 300, 50):
        order = sorted((-int(whole[q] @ whole[c]), c) for c in whole if c != q)[:5]
        want |= {(q, rank, c, -s) for rank, (s, c) in enumerate(order, 1)}
    assert {tuple(r) for r in topk_search.top_k(frame, F.col("vec_id") % 50 == 0).collect()} == want
    assert topk_search.top_k(frame.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip(spark):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    html = {1: big, 2: "small", 3: "small", 4: big, 5: None, 6: "", 7: big, 8: "x" * 1000}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}\n", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    streams, archives = fresh_work_dir(spark, "streams"), fresh_work_dir(spark, "archives")
    warc.write_archives(pages, streams)
    warc.normalize_archives(spark, streams, archives)
    want = {(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
             "revisit" if i in (1, 4) else "response", 7 if i in (1, 4) else None)
            for i, h in html.items()}
    assert {tuple(r) for r in warc.read_archives(spark, archives).collect()} == want


def padding(lengths, counts, bounds):
    return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))


def test_bucket_bounds_waste_least():
    for seed in range(40):
        rng = random.Random(seed)
        lengths = sorted(rng.sample(range(1, 60), 9))
        counts = [rng.randrange(1, 30) for _ in lengths]
        best = min(padding(lengths, counts, [*cut, lengths[-1]])
                   for cut in itertools.combinations(lengths[:-1], 2))
        assert padding(lengths, counts, packing.best_bounds(lengths, counts, 3)) == best


def test_packing_covers_every_token_once(spark):
    texts = {i: "word " * (i * 7 % 90) for i in range(200)} | {500: None, 501: ""}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = packing.pack(frame, rank_file(), max_tokens=32, batch_tokens=128, buckets=4).collect()
    count = token_counter(rank_file()).count
    assert {i: sum(r.n_tokens for r in rows if r.doc_id == i) for i in texts} == {
        i: count(t) for i, t in texts.items()}
    encoder = token_encoder(rank_file())
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert encoder.decode(t for r in pieces for t in r.tokens[:r.n_tokens]) == (text or "")
    assert all(len(r.tokens) == (r.bucket or 0) for r in rows)
    batches = {}
    for r in rows:
        if r.n_tokens:
            assert r.n_tokens <= r.bucket
            batches.setdefault(r.bucket, {}).setdefault(r.batch, []).append(r)
    for bucket, dealt in batches.items():
        assert sorted(dealt) == list(range(len(dealt)))
        assert all(len(dealt[b]) == 128 // bucket for b in list(sorted(dealt))[:-1])


def test_tokens_are_those_of_the_vocabulary():
    with open(rank_file(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("whole", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("It's  a\n\n test, 123 été!", " " * 50, "a" * 500, "x \n y\t\tz  ", "漢字かな" * 9):
        tokens = encoding.encode_ordinary(text)
        assert token_counter(rank_file()).count(text) == len(tokens)
        assert token_encoder(rank_file()).encode(text).tolist() == tokens


def test_the_faster_pattern_cuts_every_common_character_alike():
    # Made-up texts: each character between others that could join it in a piece.
    cut, common = regex.compile(PIECE_PATTERN).findall, _common_pieces()
    for character in map(chr, range(1 << 16)):
        text = f"a{character}1{character} {character}!{character}{character}b's"
        assert common(text) == cut(text)


@pytest.mark.parametrize("character", [" ", "\n", "a", "!"])
def test_a_text_of_one_endless_piece_has_tokens(character):
    encoder, text = token_encoder(rank_file()), character * 2_000_000
    assert encoder.decode(encoder.encode(text)) == text


def test_totals_follow_signed_changes_once(spark):
    path = fresh_work_dir(spark, "totals")
    rows = spark.createDataFrame([("a", "en", 10, 12), ("a", "en", 5, 5), (None, None, 7, None)],
                                 "source string, lang string, tokens long, revised long")
    token_totals.commit_changes(token_totals.additions(rows, "v1"), path, 1)
    revised = token_totals.removals(rows, "v1").union(token_totals.additions(rows, "v1", "revised"))
    for _ in range(2):
        totals = token_totals.commit_changes(revised, path, 2)
    assert {tuple(r) for r in totals.collect()} == {("a", "en", "v1", 2, 17), (None, None, "v1", 1, 0)}
    gone = token_totals.removals(rows.where("source = 'a'"), "v1", "revised")
    assert [tuple(r) for r in token_totals.commit_changes(gone, path, 3).collect()] == [
        (None, None, "v1", 1, 0)]
