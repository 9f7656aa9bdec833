"""Text operators against brute force and on odd rows. All texts are made up for the tests."""

import glob
import os
import random

from pyspark.sql import functions as F

from shopmart.llm import decontaminate, jaccard_join, line_dedup, quality_grades, toxicity
from shopmart.llm.membership import possible_matches
from shopmart.session import checkpoint_root

SCHEMA = "doc_id long, text string, component_id string"


def words(seed, count, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(count)]


def shingle_set(text, n):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def brute_groups(texts, n, percent):
    sets = {i: shingle_set(t, n) for i, t in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in texts}


def near_copies():
    texts = {}
    for family in range(8):
        base = words(family, 30 + 40 * family, 60 if family % 2 else 5000)
        for copy in range(7):
            edited = list(base)
            for i in range(copy * len(base) // 250 + copy % 2):
                edited[random.Random(family * 100 + copy * 10 + i).randrange(len(base))] = f"new{i}"
            texts[10 * family + copy] = " ".join(edited)
    texts |= {100: None, 101: "", 102: " \n", 103: "one", 104: "ONE", 105: "one two", 106: texts[0]}
    return texts


def test_similar_groups_match_brute_force(spark):
    texts = near_copies()
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    for n, percent in ((3, 90), (5, 80)):
        rows = jaccard_join.similar_groups(frame, n, percent).collect()
        assert {r[0]: (r[1], r[2]) for r in rows} == brute_groups(texts, n, percent)


def test_similar_groups_of_long_texts_and_of_a_family_below_the_threshold(spark):
    base, long = words(1, 400, 10**6), words(2, 6000, 10**6)
    texts = {}
    for i in range(40):
        rng, edited = random.Random(i), list(base)
        for _ in range(rng.choice([5, 7, 9])):
            edited[rng.randrange(400)] = f"new{rng.randrange(10**6)}"
        texts[i] = " ".join(edited)
    for i in range(12):
        other = words(100 + i, 3000, 10**6)
        texts[100 + i] = " ".join(long[:3000] + other)
        texts[200 + i] = " ".join(long[:3000] + other[:2900] + words(300 + i, 100, 10**6))
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    rows = jaccard_join.similar_groups(frame, 3, 90).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == brute_groups(texts, 3, 90)


def test_similar_groups_of_nothing(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_passage_is_removed_after_its_first_place(spark):
    passage = [" ".join(words(i, 20)) for i in range(5)]
    own = {i: [" ".join(words(100 * i + j, 8)) for j in range(6)] for i in range(1, 6)}
    rows = [(i, "\n".join(own[i][:i] + passage + own[i][i:]), "x") for i in own]
    rows += [(7, None, "x"), (8, "", "x"), (9, "\n".join(own[1]) + "\nend", "x"), (None, "a\nb", "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    result = {r.doc_id: r for r in line_dedup.remove_repeated_lines(frame).collect()}
    assert result[1].text == rows[0][1] and result[1].removed_lines == 0
    for i in range(2, 6):
        left = result[i].text.split("\n")
        assert [line for line in left if line in own[i]] == own[i]
        assert not [line for line in left if line in passage]
    assert result[7].text is None and result[8].text == "" and result[None].text == "a\nb"


def cut(spark, texts):
    frame = spark.createDataFrame([(i, "\n".join(text), "x") for i, text in enumerate(texts)], SCHEMA)
    found = line_dedup.remove_repeated_lines(frame).orderBy("doc_id").collect()
    return [r.text.split("\n") if r.text else [] for r in found]


def test_short_and_blank_lines_are_no_passage(spark):
    texts = [["Yes", "", "first own"], ["Yes", "", "second own"], ["a", "", "", "b"], ["c", "", "", "d"]]
    assert cut(spark, texts) == texts


def test_a_passage_stays_whole_where_its_copies_come_from(spark):
    a, b, c = (" ".join(words(i, 20)) for i in range(3))
    assert cut(spark, [[a, b], [a, b, c], [b, c]]) == [[a, b], [b, c], []]


def test_shared_passages_leave_no_line_behind(spark):
    rng = random.Random(7)
    passages = [[" ".join(words(50 * i + j, 15, 10**6)) for j in range(rng.randint(3, 9))] for i in range(12)]
    texts = []
    for i in range(60):
        text = [f"own {i} {' '.join(words(10_000 + 10 * i + j, 9, 10**6))}" for j in range(6)]
        place = rng.randrange(6)
        texts.append(text[:place] + passages[i % 12] + text[place:])
    expected = texts[:12] + [[line for line in text if line.startswith("own")] for text in texts[12:]]
    assert cut(spark, texts) == expected


def test_a_clashing_column_and_repeated_lines_within_a_text(spark):
    passage = [" ".join(words(i, 20)) for i in range(3)]
    text = "\n".join(passage + ["", "between"] + passage)
    frame = spark.createDataFrame([(1, text, ["kept"], 7)], "doc_id long, text string, lines array<string>, removed int")
    row = line_dedup.remove_repeated_lines(frame).first()
    assert (row.text.split("\n"), row.lines, row.removed) == (passage + ["", "between"], ["kept"], 7)
    assert line_dedup.remove_repeated_lines(frame.limit(0)).isEmpty()


def test_every_removed_line_still_stands_somewhere(spark):
    rows = [(i, "\n".join(f"line {random.Random(i * 50 + j).randrange(12)}" for j in range(15)), "x")
            for i in range(30)]
    frame = spark.createDataFrame(rows, SCHEMA)
    kept = {line for r in line_dedup.remove_repeated_lines(frame).collect()
            for line in r.text.split("\n")}
    assert kept >= {line for _, text, _ in rows for line in text.split("\n")}


def test_benchmark_overlap_tolerates_substitutions(spark):
    item = words(1, 40, 5000)
    changed = [f"other{i}" if i % 9 == 4 else w for i, w in enumerate(item)]
    rows = [(1, " ".join(words(2, 50) + item + words(3, 50)), "x"),
            (2, " ".join(words(4, 30) + changed), "x"), (3, " ".join(words(5, 300)), "x"),
            (4, " ".join(words(6, 20) + item[:7] + words(7, 20)), "x"), (5, None, "x"), (6, "", "x")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)],
                                      "item_id long, text string")
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in decontaminate.find_overlaps(frame, benchmark).collect()}
    assert set(found) == {1, 2}
    assert (found[1].first_word, found[1].last_word, found[1].equal_words) == (50, 89, 40)
    assert found[2].equal_words == sum(a == b for a, b in zip(item, changed))
    assert {r.doc_id for r in decontaminate.drop_contaminated(frame, benchmark).collect()} == {3, 4, 5, 6}


def test_short_benchmark_items_are_found_whole(spark):
    items = {n: words(n, n, 5000) for n in (1, 3, 6, 7, 9)}
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()] + [(0, "")],
                                      "item_id long, text string")
    rows = [(n, " ".join(["before", "it", *item, "after", *item]), "x") for n, item in items.items()]
    rows += [(10 + n, " ".join(["before", *item[1:], "after"]), "x") for n, item in items.items()]
    found = decontaminate.find_overlaps(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {tuple(r) for r in found} == {(n, n, 2, n + 1, n) for n in items}


def brute_segments(scores):
    """Best segment first, then the same on both sides of it."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores))
                for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    after = [(x + b, y + b) for x, y in brute_segments(scores[b:])]
    return brute_segments(scores[:a]) + [(a, b - 1)] + after


def test_maximal_segments_match_their_definition():
    import numpy as np
    for seed in range(200):
        rng = random.Random(seed)
        scores = [rng.uniform(-3, 2) for _ in range(rng.randrange(15))]
        found = toxicity.maximal_segments(np.array(scores))
        assert [(a, b) for a, b, _ in found] == brute_segments(scores)


def labelled(spark):
    rows = [(i, " ".join(words(i, 60) + (["vileword", "nastyword"] * 2 if i % 5 == 0 else [])), "x")
            for i in range(1500)]
    rows += [(2000, None, "x"), (2001, "", "x")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1500)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    return spark.createDataFrame(rows, SCHEMA), labels


def test_toxicity_on_held_out_texts(spark):
    documents, labels = labelled(spark)
    scored = toxicity.score_texts(documents, toxicity.fit(documents, labels))
    rows = scored.where(toxicity.held_out(F.col("doc_id"))).where("doc_id < 1500").collect()
    right = [(r.toxicity.score >= 0.5) == (r.doc_id % 5 == 0) for r in rows]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r.toxicity.score < 0.5 for r in scored.where("doc_id >= 2000").collect())


def test_grades_are_ordered_on_unseen_texts(spark):
    def text(i):
        plain, loud = words(i, 40), [w.upper() + "!!" for w in words(i + 1, 40)]
        return " ".join([loud, plain[:20] + loud[:20], plain][i % 3])

    frame = spark.createDataFrame([(i, text(i), "x") for i in range(600)] + [(900, None, "x")], SCHEMA)
    ratings = frame.where("doc_id < 400").selectExpr("doc_id", "doc_id % 3 as grade")
    graded = quality_grades.grade_texts(frame, quality_grades.fit(frame, ratings, 2), wanted=2)
    rows = graded.where("doc_id between 400 and 599").collect()
    close = [abs(r.quality.expected_grade - r.doc_id % 3) < 0.5 for r in rows]
    assert sum(close) >= 0.95 * len(close)
    assert graded.where("doc_id = 900").first().quality.tail_probability is not None


def test_missing_labels_give_no_grade(spark):
    labels = [(0, 0), (0, None), (1, 1), (1, 0), (1, None), (None, 0), (None, 1), (None, None)]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(labels)], "i int, quality int, toxic int")
    grade = quality_grades.rating(F.col("quality"), F.col("toxic"))
    assert [r[0] for r in frame.orderBy("i").select(grade).collect()] == [0, 0, 1, 2, None, None, None, None]


def test_all_of_a_text_without_spaces_shapes_its_features():
    start = "word" * 30
    one, two = (quality_grades.TextFeatures().of(start + end) for end in ("word" * 30, "7!A?" * 30))
    shape = quality_grades._bucket("shape " + quality_grades.word_shape("7!A?" * 10))
    assert shape in two[0] and shape not in one[0]


def test_texts_are_compared_in_dataframe_functions_only(spark):
    # Made-up texts.
    texts = {1: "One two\tthree\nfour", 2: "one  TWO three four ", 3: "a b", 4: "a b c a b c", 5: " \n", 6: None}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = jaccard_join._shingle_sets(frame, 3)
    assert "Pandas" not in sets._jdf.queryExecution().toString()
    found = {r.doc_id: r.shingles for r in sets.collect()}
    assert {doc: len(shingles) for doc, shingles in found.items()} == {1: 2, 2: 2, 3: 1, 4: 2, 5: 0, 6: 0}
    assert found[1] == found[2]


def test_texts_without_a_match_are_not_moved(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a made-up text").alias("text"))
    rows = rows.unionByName(spark.createDataFrame([(None, "made up, too")], "doc_id long, text string"))
    wanted = spark.range(0, 20_000, 10).select(F.col("id").alias("doc_id"))
    found = possible_matches(rows, wanted, "doc_id")
    ids = {r.doc_id for r in found.collect()}
    assert found.columns == rows.columns and None not in ids
    assert set(range(0, 20_000, 10)) <= ids and len(ids) < 6000
    assert possible_matches(rows, wanted.limit(0), "doc_id").isEmpty()


def test_comparing_pairs_stores_less_than_their_texts(spark):
    # Made-up texts: 2 resembles 1, 3 does not.
    words = [f"word{n}" for n in range(20_000)]
    texts = {1: words, 2: [*words[:-9], "end"], 3: words[::-1]}
    frame = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    root = checkpoint_root(spark).removeprefix("file:")

    def size():
        return sum(os.path.getsize(path) for path in glob.glob(f"{root}/shopmart/*pairs*/**/*.parquet", recursive=True))

    before = size()
    pairs = spark.createDataFrame([(2, 1), (3, 1)], "a long, b long")
    assert [tuple(r) for r in jaccard_join.similar_pairs(pairs, frame).collect()] == [(2, 1)]
    assert size() - before < 50_000
