"""Ranked search, source mixing and spelling variants against plain statements of their rules. All texts are made up."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest

from hirelens.llm import ranked_search, source_mix, spelling_variants

ODD_TEXTS = ["", None, " \t\n", "...", "É é ß Straße", "ein_zwei-drei", "x" * 300_000, "word " * 50_000]


def documents(spark, rows):
    """Rows of id, text and source, with columns whose names clash with those of the results."""
    return spark.createDataFrame(
        [(*row, "x", 1, 2) for row in rows], "doc_id long, text string, source string, word string, n long, score long")


def plain_ranking(rows, items, top):
    terms = {key: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
             for key, text in enumerate([text for _, text, _ in rows] + [text for _, text in items])}
    texts = [Counter(terms[key]) for key in range(len(rows))]
    number, length = sum(1 for one in texts if one), sum(sum(one.values()) for one in texts)
    held = Counter(term for one in texts for term in one)
    found = []
    for key, (item, _) in enumerate(items, len(rows)):
        scores = []
        for (doc_id, _, _), one in zip(rows, texts):
            m = 75 + 25 * sum(one.values()) * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[term] + 1))) * (10**9 * one[term] // (1000 * one[term] + 12 * m))
                        for term in terms[key] if one[term])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("task_postings", [200, ranked_search.TASK_POSTINGS])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, task_postings):
    monkeypatch.setattr(ranked_search, "TASK_POSTINGS", task_postings)
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 400)
    pick = random.Random(3)
    words = [f"w{int(pick.paretovariate(0.7))}" for _ in range(4000)]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 5, 5, 40, 300]))) for _ in range(300)] + ODD_TEXTS
    texts += [texts[0]] * 30
    rows = [(number * 7 % 1009, text, None) for number, text in enumerate(texts)] + [(None, texts[3], None)]
    items = [(number, " ".join(pick.choices(words, k=12)).upper()) for number in range(15)] + [(15, None), (16, ""), (17, "nowhere"), (18, texts[0])]
    found = ranked_search.search(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), top=20)
    assert sorted(map(tuple, found.collect())) == plain_ranking(rows, items, 20)


def test_ranking_equals_its_sql(spark, data_root):
    tables = duckdb.connect()
    for name in ("documents", "benchmark"):
        tables.execute(f"CREATE VIEW {name} AS FROM '{data_root}/sf0.01/{name}.parquet'")
    found = ranked_search.search_report(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(tuple, found)) == sorted(tables.execute(ranked_search.RANKED_SEARCH_SQL).fetchall())


def test_no_documents_or_items(spark):
    some, none = documents(spark, [(1, "a b", "s")]), documents(spark, [(1, "a", "s")]).limit(0)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(none, items).count() == 0
    assert ranked_search.search(some, items.limit(0)).count() == 0
    assert spelling_variants.spelling_variants(none).count() == 0
    assert [table.count() for table in source_mix.mix_sources(none)] == [0, 0, 0]


def test_targets_share_the_excess(spark):
    sizes = {"a": 1000, "b": 10, "c": 500, "d": 0, "e": 40, None: 3}
    rows = [(source, size) for source, size in sizes.items()]
    found = {row.source: row.target for row in source_mix.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    weights = dict(zip(sizes, [1, 2, 3, 1, 2, 3]))
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        total = sum(weight for source, weight in weights.items() if source not in capped)
        want = {source: 3 * sizes[source] if source in capped else left * weights[source] / total for source in sizes}
        above = {source for source in sizes if want[source] > 3 * sizes[source]}
        if not above:
            break
        capped |= above
    assert found == pytest.approx(want)


def test_quotas_go_to_the_highest_quotients(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "LEAST_BLOCKS", 300)
    targets = [(0, 5000.0), (1, 2500.0), (2, 2500.0), (3, 17.0), (4, 983.0)]
    quotas = source_mix.shard_quotas(spark.createDataFrame(targets, "place int, target double"), 7).collect()
    given = Counter()
    block_words = 11000 // 300
    for shard in range(-(-round(11000 / block_words) // 7)):
        before = Counter(given)
        for _ in range(min(7, round(11000 / block_words) - 7 * shard)):
            given[max(targets, key=lambda one: (one[1] / (2 * given[one[0]] + 1), -one[0]))[0]] += 1
        found = {row.place: (row.first_block, row.next_block) for row in quotas if row.shard == shard}
        assert found == {place: (before[place], given[place]) for place in given if given[place] > before[place]}


def test_mix_takes_whole_streams_in_order(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "CELL_ROWS", 50)
    pick = random.Random(5)
    rows = [(number, "word " * pick.randrange(60), pick.choice("aaaab")) for number in range(600)] + [(700, "one two", None)] * 40
    rows += [(1000 + number, text, "odd") for number, text in enumerate(ODD_TEXTS[:6])]
    targets, placed, pieces = source_mix.mix_sources(documents(spark, rows), shard_blocks=100)
    placed, sources = placed.collect(), {row.place: row for row in targets.collect()}
    assert Counter((row.doc_id, row.size) for row in placed) == Counter((key, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for key, text, _ in rows)
    taken = defaultdict(list)
    for row in pieces.collect():
        taken[row.place, row.start].append((row.first_word, row.n_words))
    for place, source in sources.items():
        ends = 0
        for row in sorted((row for row in placed if row.place == place and row.size), key=lambda row: row.start):
            assert row.start == ends
            ends += row.size
            assert sum(words for _, words in taken[place, row.start]) <= 3 * row.size
        assert ends == source.source_size
        assert abs(sum(words for key in taken if key[0] == place for _, words in taken[key]) - source.target) <= 6
    again = source_mix.mix_sources(documents(spark, rows[::-1]), shard_blocks=100)[2]
    assert sum(row.n_words for row in again.collect()) == sum(words for one in taken.values() for _, words in one)
    assert again.select("place", "start", "doc_id", "shard").exceptAll(pieces.select("place", "start", "doc_id", "shard")).count() == 0


def plain_variants(rows):
    counts = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda c: c[0].lower(), run)
            drawn = zlib.crc32(f"{doc_id}:{run}".encode())
            if drawn % 97 == 0:
                run = run[:drawn % len(run)] + run[drawn % len(run) + 1:]
            counts[run] += 1
    words = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) + 1 == len(b) and any(a == b[:at] + b[at + 1:] for at in range(len(b)))

    close = {word: [other for other in words if near(word, other)] for word in words}
    forms = {word: min(others, key=lambda other: (-words[other], other)) for word, others in close.items() if others}
    forms = {word: form for word, form in forms.items() if words[form] >= 2 * words[word]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(word, forms.get(word), root(word), n, len(close[word]), words.get(forms.get(word))) for word, n in words.items()}


@pytest.mark.parametrize("part_words, block_words", [(5, 40), (spelling_variants.PART_WORDS, spelling_variants.BLOCK_WORDS)])
def test_variants_equal_comparing_all_words(spark, monkeypatch, part_words, block_words):
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part_words)
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling_variants, "COUNTED_WORDS", 50)
    pick = random.Random(8)
    stems = ["".join(pick.choices("abé", k=pick.randrange(4, 9))) for _ in range(60)] + ["Straßen", "ÀÿÀÿÀ", "aaaaaa", "Ünderway", "ünderway"]
    texts = [" ".join(pick.choices(stems, k=30)) for _ in range(150)] + ODD_TEXTS
    rows = [(number, text, None) for number, text in enumerate(texts)] * 2
    found = spelling_variants.spelling_variants(documents(spark, rows))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    result = list(map(tuple, found.collect()))
    assert len(result) == len(set(result)) and set(result) == plain_variants(rows)
