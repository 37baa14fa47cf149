"""Decontamination, mixing, sharding and quality on made-up rows."""

import random

import pytest

from strata.llm import decontamination, mixing, quality, sharding

QUESTION = "On Monday the farmer Maria has 12 sheep and sells 5 sheep to her neighbour Paul"


def test_leaks_survive_new_values_and_clean_texts_stay(spark):
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short")], "item_id bigint, text string")
    rows = [(1, "Intro. " + QUESTION + " and so on"), (2, QUESTION.replace("Maria", "Julia").replace("12", "30")), (3, "the farmer has some sheep"), (4, None), (5, ""), (6, "too short")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, window string")
    assert {r.doc_id: r["items"] for r in decontamination.leaks(documents, benchmark).collect()} == {1: [1], 2: [1], 6: [3]}
    assert {r.doc_id for r in decontamination.clean_documents(documents, benchmark).collect()} == {3, 4, 5}


def test_slots_must_be_filled_consistently(spark):
    benchmark = spark.createDataFrame([(1, "he has 3 sheep plus 3 goats now")], "item_id bigint, text string")
    documents = spark.createDataFrame([(1, "he has 7 sheep plus 7 goats now"), (2, "he has 7 sheep plus 8 goats now")], "doc_id bigint, text string")
    assert [r.doc_id for r in decontamination.leaks(documents, benchmark).collect()] == [1]


def test_windows_of_many_slots_match_with_their_own_values(spark):
    benchmark = spark.createDataFrame([(1, "2 4 8 16 32 64 128 256 what comes next")], "item_id bigint, text string")
    rows = [(1, "Quiz: 2 4 8 16 32 64 128 256 what comes next?"), (2, "3 5 9 17 33 65 129 257 what comes next"), (3, "1 2 3 4 5 6 7 8 9 10 11 12")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [(r.doc_id, r["items"], r.windows) for r in decontamination.leaks(documents, benchmark).collect()] == [(1, [1], 4)]


def test_short_questions_are_found_as_written(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "Who wrote Faust?"), (3, "?!"), (4, "")], "item_id bigint, text string")
    rows = [(1, "He asked, What is the capital of Peru? Nobody knew"), (2, "What is the capital of Chile?"), (3, "who wrote faust"), (4, "?"), (5, ""), (6, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: (r["items"], r.windows) for r in decontamination.leaks(documents, benchmark).collect()} == {1: ([1], 1), 3: ([2], 1)}


def test_short_questions_are_found_with_other_numbers(spark):
    benchmark = spark.createDataFrame([(1, "What is 12 plus 30 minus 12?"), (2, "Add 3 and 4")], "item_id bigint, text string")
    rows = [(1, "Quiz: what is 13 plus 31 minus 13?"), (2, "What is 13 plus 31 minus 8?"), (3, "add 5 and 6"), (4, "now add 3 and 4")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r["items"] for r in decontamination.leaks(documents, benchmark).collect()} == {1: [1], 4: [2]}


def test_documents_without_id_are_judged_by_their_texts(spark):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string")
    texts = [QUESTION.replace("12", "30"), "a clean text", None]
    documents = spark.createDataFrame([(None, t) for t in texts] + [(5, t) for t in texts], "doc_id bigint, text string")
    assert [r["items"] for r in decontamination.leaks(documents, benchmark).collect()] == [[1], [1]]
    assert sorted(str(r.text) for r in decontamination.clean_documents(documents, benchmark).collect()) == ["None"] * 2 + ["a clean text"] * 2


def test_text_with_a_question_ten_thousand_times(spark):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string")
    documents = spark.createDataFrame([(1, (QUESTION.replace("12", "30") + ". ") * 10_000)], "doc_id bigint, text string")
    found = decontamination.leaks(documents, benchmark).collect()
    assert [(r.doc_id, r["items"]) for r in found] == [(1, [1])] and found[0].windows >= 10_000


def targets(sizes, share=1.5, most=2.0, weights=(5, 2, 1)):
    """Share by weight, fix what is above, and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    fixed, rest = {}, share * sum(sizes.values())
    while left := [s for s in names if s not in fixed]:
        level = rest / sum(weight[s] for s in left)
        over = [s for s in left if level * weight[s] > most * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in left}
        fixed |= {s: most * sizes[s] for s in over}
        rest -= sum(most * sizes[s] for s in over)
    return fixed


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, None if i % 50 == 0 else "w " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", "c", "é", None])) for i in range(2000)]
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, size int")
    found = mixing.mix(documents).collect()
    again = {(r.doc_id, r.copies) for r in mixing.mix(documents.repartition(7)).collect()}
    assert len(found) == len(rows) and {(r.doc_id, r.copies) for r in found} == again
    wanted, source = targets(sizes), {r[0]: r[2] for r in rows}
    taken = dict.fromkeys(wanted, 0)
    for r in found:
        assert r.target == pytest.approx(wanted[source[r.doc_id]]) and 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.copies * r.size
    assert all(abs(taken[s] - wanted[s]) <= 60 for s in wanted)
    assert mixing.mixed_documents(documents).count() == sum(r.copies for r in found)


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "same text"]) if i % 10 == 0 else "é" * rng.randint(0, 300), "s", rng.choice(["en", None])) for i in range(3000)]
    rows += [rows[5]] * 3
    documents = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, source string, lang string, shard int")
    found = sharding.sharded_documents(documents, 6).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((r[0], r[1] or "") for r in rows)
    places, sizes = {}, dict.fromkeys(range(6), 0)
    for r in found:
        places.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 8
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_quality_on_texts_not_seen_in_training(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(800)]
    text = lambda good: " ".join(w if good else w.upper() + "!!" for w in rng.choices(words, k=rng.randint(3, 90)))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows[:400], "doc_id bigint, text string, label int")
    model = quality.train(labelled, labelled.select("doc_id", "label"))
    others = spark.createDataFrame([*rows[400:], (900, None, None), (901, "", None), (902, "word " * 50_000, 1)], "doc_id bigint, text string, score int")
    found = quality.score(others, model, "likely").collect()
    assert len(found) == 203 and all(0 <= r.likely <= 1 for r in found)
    assert sum((r.likely >= 0.5) == r.score for r in found if r.doc_id < 600) >= 195


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, source string, lang string")
    assert mixing.mix(none).count() == 0 and sharding.sharded_documents(none).count() == 0
    assert decontamination.clean_documents(none, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
    assert quality.score(none, quality.train(none, spark.createDataFrame([], "doc_id bigint, label int"))).count() == 0


def test_equal_texts_share_a_shard_if_they_fit(spark):
    rows = [(i, f"{i} " + "x" * 190, "s", "en") for i in range(2000)]
    rows += [(5000 + i, "large " * 1500, "s", "en") for i in range(8)] + [(6000 + i, "y" * 60_000, "s", "de") for i in range(3)]
    found = sharding.sharded_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string"), 6).collect()
    shards, sizes = {}, dict.fromkeys(range(6), 0)
    for r in found:
        shards.setdefault(r.text, set()).add(r.shard)
        sizes[r.shard] += len(r.text) + 8
    # 72 kB of one text fit in a shard of 110 kB, 180 kB of another don't.
    assert len(found) == len(rows) and {t[0]: len(s) for t, s in shards.items() if len(t) > 1000} == {"l": 1, "y": len(shards["y" * 60_000])}
    assert len(shards["y" * 60_000]) > 1
    assert max(sizes.values()) < 1.6 * min(sizes.values())
