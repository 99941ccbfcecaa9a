"""Corpus operators on small tables, odd rows included. All texts are made up for the tests."""

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from hirelens.llm import near_copies, preferences, ring_shards, text_quality


def documents(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, found string")


def shingles(text, size=4):
    words = (text or "").lower().split()
    return {tuple(words[at:at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()


def test_near_copies_equal_all_pairs(spark):
    pick = random.Random(6)
    words = [f"w{n}" for n in range(400)]
    texts = ["", None, "one two", "One  TWO", "one two three"]
    for size in (12, 40, 90):
        base = pick.choices(words, k=size)
        for _ in range(25):
            copy = list(base)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(size)] = pick.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 5
    sets = [shingles(text) for text in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = {row.doc_id: row for row in near_copies.near_copies(documents(spark, enumerate(texts))).collect()}
    assert [found[n].component_id for n in range(len(texts))] == root
    assert [found[n].n_shingles for n in range(len(texts))] == [len(one) for one in sets]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{n}" for n in range(30))
    rows = [(3, text), (1, text), (1, text), (2, "other words"), (None, text), (5, None)]
    kept = near_copies.one_of_each_group(documents(spark, rows))
    assert kept.columns == ["doc_id", "text", "found"]
    assert sorted((row.doc_id or 0) for row in kept.collect()) == [0, 1, 2, 5]


def test_different_texts_with_one_id_are_told_apart(spark):
    texts = [" ".join(f"{name}{n}" for n in range(30)) for name in "abc"]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (2, texts[2]), (2, texts[2]), (3, None), (3, ""), (3, texts[0])]
    kept = [(row.doc_id, row.text or "") for row in near_copies.one_of_each_group(documents(spark, rows)).collect()]
    assert sorted(kept) == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2]), (3, "")])
    found = near_copies.near_copies(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.component_id) for row in found) == [(1, 1), (1, 1), (2, 1), (2, 2), (2, 2), (3, 1), (3, 3), (3, 3)]


def test_texts_of_one_template_open_few_pairs(spark, monkeypatch):
    pick = random.Random(9)
    template, texts = [f"w{n}" for n in range(172)], []
    for number in range(1200):
        text = list(template)
        for place in pick.sample(range(172), 3):
            text[place] = f"new{pick.randrange(10**6)}"
        texts.append(" ".join(text))
    for place in range(0, 1200, 40):  # copies that lack their last words, far from most of the others
        texts.append(" ".join(texts[place].split()[:-2]))
    opened = []
    open_groups = near_copies.open_groups

    def counted(*args):
        pairs = open_groups(*args).checkpoint()
        opened.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_copies, "open_groups", counted)
    found = {row.doc_id: row.component_id for row in near_copies.near_copies(documents(spark, enumerate(texts))).collect()}
    assert opened[0] < 10 * len(texts)  # of 600 times as many pairs
    sets = [shingles(text) for text in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    assert [found[n] for n in range(len(texts))] == root


def test_changes_in_the_same_places_bring_few_texts_together(spark, monkeypatch):
    pick = random.Random(4)
    template, texts = [f"w{n}" for n in range(60)], []
    for _ in range(400):
        text = list(template)
        for place in pick.sample(range(5, 60, 9), 3):
            text[place] = f"new{pick.randrange(3)}"
        texts.append(" ".join(text))
    asking = []
    met = near_copies.met

    def counted(held, percent):
        asking.extend(row["count"] for row in held.where("place < asks").groupBy("b", "key").count().collect())
        return met(held, percent)

    monkeypatch.setattr(near_copies, "met", counted)
    found = {row.doc_id: row.component_id for row in near_copies.near_copies(documents(spark, enumerate(texts))).collect()}
    sets = [shingles(text) for text in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    assert [found[n] for n in range(len(texts))] == root
    assert 0 < max(asking) <= near_copies.LARGE_GROUP


def test_no_documents(spark):
    empty = documents(spark, [(1, "x")]).limit(0)
    assert near_copies.near_copies(empty).count() == 0
    assert text_quality.keep_good_text(empty).count() == 0
    assert ring_shards.assign_shards(empty, "doc_id").count() == 0


def test_shards_are_even_gapless_and_stable(spark):
    ids = spark.range(5003)
    before = {row.id: row for row in ring_shards.assign_shards(ids, "id", 8).collect()}
    sizes = Counter(row.shard for row in before.values())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(row.shard, row.slot) for row in before.values()} == {(s, n) for s, size in sizes.items() for n in range(size)}
    after = {row.id: row.shard for row in ring_shards.assign_shards(ids, "id", 9).collect()}
    assert sum(after[n] != before[n].shard for n in after) < 0.25 * len(after)


def test_sharding_repeated_and_missing_keys(spark):
    rows = documents(spark, [(7, "a")] * 40 + [(None, "b")] * 9 + [(1, None)])
    sizes = Counter(row.shard for row in ring_shards.assign_shards(rows, "doc_id", 4).collect())
    assert sorted(sizes.values()) == [12, 12, 13, 13]


def test_preferences_share_their_prompt(spark):
    common = [(0, "system", "Be brief."), (1, "user", "Hi")]
    rows = [(1, side, *turn) for side in (True, False) for turn in common]
    rows += [(1, True, 2, "assistant", "Hello."), (1, False, 2, "assistant", None), (1, True, 2, "assistant", "Hello.")]
    rows += [(2, side, *common[1]) for side in (True, False)] + [(3, True, *common[0])]
    turns = spark.createDataFrame(rows, "pair_id long, preferred boolean, turn long, role string, text string")
    found = {row.pair_id: row for row in preferences.format_preferences(turns).collect()}
    assert found[1].prompt == "<|system|>\nBe brief.<|end|>\n<|user|>\nHi<|end|>\n"
    assert [(s.text, s.trained) for s in found[1].chosen] == [("<|assistant|>\n", False), ("Hello.<|end|>\n", True)]
    assert [(s.text, s.trained) for s in found[1].rejected] == [("<|assistant|>\n", False), ("<|end|>\n", True)]
    assert [found[n].usable for n in (1, 2, 3)] == [True, False, False]
    assert (found[2].n_prompt_turns, found[3].n_prompt_turns) == (1, 0)


def test_near_copies_need_high_similarity(spark):
    with pytest.raises(ValueError):
        near_copies.near_copies(documents(spark, [(1, "x")]), percent=50)


def test_pipeline_hands_texts_over_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        corpus_pipeline.quality(spark, documents(spark, [(1, "x")]), "")
        found = [row.n for row in spark.range(0, 2500, 1, 1).mapInArrow(sizes, "n long").collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(found) == 2500 and max(found) <= corpus_pipeline.TEXTS_AT_ONCE
