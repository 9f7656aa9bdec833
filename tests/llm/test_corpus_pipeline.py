"""Stages of the corpus pipeline on small corpora. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from shopmart import session
from shopmart.llm.tokenizer import rank_file, token_encoder


def lines(seed, count, width=20):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(100_000)}" for _ in range(width)) for _ in range(count)]


def after_line_stage(spark, texts):
    rows = [(i, "\n".join(text), len("\n".join(text))) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    return corpus_pipeline.drop_repeated_lines(spark, docs, "")


def test_near_copies_do_not_survive_the_removal_of_lines(spark):
    original, shared, own = lines(1, 12), lines(2, 2, width=6), lines(3, 6)
    edited = [line + " edited" for line in original[:3]] + original[3:]
    cut = after_line_stage(spark, {1: original, 2: edited + shared, 3: own + shared, 4: original})
    kept = corpus_pipeline.keep_one_of_similar(spark, cut, "").collect()
    assert {r.doc_id: r.text.split("\n") for r in kept} == {1: original, 3: own + shared}


def test_stages_leave_only_what_their_results_are_read_from(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_root", lambda _: str(tmp_path))
    text = lines(1, 12)
    cut = after_line_stage(spark, {1: text, 2: text, 3: lines(2, 6)})
    kept = corpus_pipeline.keep_one_of_similar(spark, cut, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    left = {path.parent.name for path in (tmp_path / "shopmart").glob("*/*")}
    assert left == {"repeated-passages", "near-copies"}


def test_a_text_made_of_several_others_keeps_only_its_own_lines(spark):
    texts = {i: lines(i, 4) for i in (1, 2, 3)}
    own = lines(4, 1)
    cut = after_line_stage(spark, texts | {4: texts[1] + texts[2] + own + texts[3]}).collect()
    assert {r.doc_id: r.text.split("\n") for r in cut} == texts | {4: own}


def test_each_stage_drops_what_it_is_for_and_clashing_columns_do_no_harm(spark, tmp_path):
    own = {i: lines(100 + i, 4) for i in range(400)}
    toxic = {i: text + ["vileword nastyword " * 3] for i, text in own.items() if i % 5 == 1}
    passage, question = lines(1, 3), lines(2, 1, width=40)
    texts = own | toxic | {400: lines(3, 5) + passage, 401: lines(4, 5) + passage, 402: own[2],
                           403: own[3][:3] + [own[3][3] + " edited"], 404: lines(5, 4) + question}
    rows = [(i, "\n".join(text), "en", "web", len("\n".join(text))) for i, text in texts.items()]
    rows += [(500, None, None, None, None), (501, "", "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    for name in ("toxicity", "lines", "removed", "tokens", "bucket", "id"):
        docs = docs.withColumn(name, F.lit("other"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question[0])], "item_id long, text string"
                          ).write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encoder = token_encoder(rank_file())
    left = {r.doc_id: encoder.decode(r.tokens[:r.n_tokens]) for r in packed}
    want = {i: "\n".join(text) for i, text in texts.items() if i not in toxic and i not in (402, 403, 404)}
    assert {i: text for i, text in left.items() if text} == want | {401: "\n".join(texts[401][:5])}
