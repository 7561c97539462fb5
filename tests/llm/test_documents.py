"""Operators on documents against brute-force versions, on small made-up texts
and on the generated tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rungs.llm import chunk_dedup, decontamination, licences, near_duplicates, quality_rules, queries, sharding
from rungs.llm.licence_texts import TEXTS
from rungs.session import new_run_dir
from tests.compare import data_root

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
BYTE_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, extra string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 9))) for _ in range(n)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_root(request.param)


def texts_of(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()


def brute_groups(texts, length=2):
    sets = {}
    for i, text in texts:
        w = SPACED.findall(lower(text))
        sets[i] = {tuple(w[k:k + length]) for k in range(max(len(w) - length + 1, 1))} - {()}
    group, holders, shared = {i: i for i in sets}, defaultdict(list), Counter()
    for i, s in sets.items():
        for shingle in s:
            holders[shingle].append(i)
    for ids in holders.values():
        shared.update(itertools.combinations(sorted(ids), 2))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for (a, b), n in shared.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_equal_all_pairs(spark, folder):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in queries.near_duplicates(spark, folder).collect()}
    assert got == brute_groups(texts_of(spark, folder))


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_of_a_large_group_and_odd_texts(spark, length):
    """150 variants of one text, alike only through it; nulls, blanks and single words."""
    rng = random.Random(5)
    base = made_up_words(rng, 100)
    texts = [" ".join(base)]
    for _ in range(150):
        words = list(base)
        for at in rng.sample(range(0, 98, 2), 5 if length == 2 else 2):
            words[at] = "".join(rng.choices("xyz", k=9))
        texts.append(" ".join(words))
    texts += [None, "", " \n", "One", "oNE", "two", "one two  Three four", "one two three four",
              "four three two one", " ".join(made_up_words(rng, 5000))]
    got = near_duplicates.near_duplicates(documents(spark, texts), shingle_words=length).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == brute_groups(list(enumerate(texts)), length)


def test_near_duplicates_pair_stragglers_with_few_members(spark, monkeypatch):
    """Made-up variants of one text; every fifth is so changed that it is alike
    only to the least changed ones, or to none."""
    rng = random.Random(9)
    base, texts, proposed = [f"w{i}" for i in range(300)], [], []
    for i in range(500):
        words = list(base)
        for at in rng.sample(range(0, 300, 2), rng.randint(2, 6) if i % 5 else rng.randint(10, 15)):
            words[at] = f"e{rng.getrandbits(60)}"
        texts.append(" ".join(words))
    confirmed = near_duplicates.confirmed

    def counted(pairs, *args):
        proposed.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    got = near_duplicates.near_duplicates(documents(spark, texts), shingle_words=2).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == brute_groups(list(enumerate(texts)))
    assert sum(proposed) < 10 * len(texts), proposed


def test_near_duplicates_among_filled_in_templates(spark):
    """Made-up forms, alike to 0.69 by their template; every tenth is a copy of
    the one before with three of nine entries changed, alike to 0.89."""
    rng = random.Random(8)
    template, entries, texts = [f"w{i}" for i in range(100)], range(5, 95, 10), []
    for i in range(3000):
        words = list(template) if i % 10 != 1 else texts[-1].split()
        for at in entries if i % 10 != 1 else rng.sample(entries, 3):
            words[at] = f"e{rng.getrandbits(60)}"
        texts.append(" ".join(words))
    got = near_duplicates.near_duplicates(documents(spark, texts), shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - (i % 10 == 1) for i in range(3000)}


def test_benchmark_passages_equal_a_scan(spark, folder):
    items = defaultdict(set)
    for item, text in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        w = WORDS.findall(lower(text))
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            items[tuple(w[k:k + 10])].add("" if item is None else str(item))
    expected = {}
    for i, text in texts_of(spark, folder):
        w, hit, found = WORDS.findall(lower(text)), set(), set()
        for size in {len(k) for k in items}:
            for k in range(len(w) - size + 1):
                if (window := tuple(w[k:k + size])) in items:
                    hit.update(range(k, k + size))
                    found |= items[window]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = len(w), len(hit), len(found), digest, bool(hit)
    got = {r[0]: tuple(r[1:6]) for r in queries.benchmark_passages(spark, folder).collect()}
    assert got == expected


def test_benchmark_in_blocks_and_short_items(spark, monkeypatch):
    docs = documents(spark, ["say Hello, world again", "a b c d e f g h i j k l", None, "", "é " * 30])
    bench = spark.createDataFrame([(1, "hello WORLD"), (2, "a b c d e f g h i j k"), (3, None), (4, "é é é"),
                                   (4, "é é é")], "item_id long, text string")
    whole = decontamination.benchmark_hits(docs, bench).orderBy("doc_id").collect()
    assert [(r["n_hit"], r["items"]) for r in whole] == [
        (2, ["1"]), (11, ["2"]), (0, []), (0, []), (30, ["4"])]
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)
    assert decontamination.benchmark_hits(docs, bench).orderBy("doc_id").collect() == whole
    left = [r["text"] for r in decontamination.decontaminated(docs, bench).orderBy("doc_id").collect()]
    assert left == ["say again", "l", None, "", ""]
    assert decontamination.benchmark_hits(docs, bench.limit(0)).where("n_hit > 0").isEmpty()


def test_suffixes_are_sorted():
    rng = np.random.default_rng(0)
    text = np.append(rng.integers(0, 4, 300), 0)
    breaks = np.cumsum(text == 0)
    key = np.where(text == 0, breaks, text + breaks[-1]).tolist()
    order = decontamination.sorted_suffixes(text).tolist()
    assert order == sorted(range(len(text)), key=lambda i: key[i:])


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(3)
    pool = made_up_words(rng, 4000)
    some = lambda n: rng.choices(pool, k=n)
    texts = []
    for _ in range(60):
        passage = some(70)
        texts += [" ".join(some(rng.randint(0, 50)) + passage + some(rng.randint(0, 50))) for _ in range(2)]
    texts += [" ".join(some(300)), None, "", " ".join(["same"] * 200)]
    rows = chunk_dedup.deduplicated(documents(spark, texts)).orderBy("doc_id").collect()
    assert all(rows[i]["text"] == texts[i] for i in [*range(0, 120, 2), 120, 121, 122, 123])
    found = [rows[i]["n_repeated_words"] for i in range(1, 120, 2)]
    assert sum(n > 0 for n in found) >= 59 and max(found) <= 75
    assert all(len(r["text"].split()) == len(t.split()) - r["n_repeated_words"]
               for r, t in zip(rows, texts, strict=True) if t)


def test_only_what_an_earlier_document_holds_goes(spark, folder):
    """Every word taken out stands in 20 words that an earlier document has in that order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    first = {}
    texts = {i: (t or "").encode() for i, t in sorted(docs.select("doc_id", "text").collect())}
    for i, text in texts.items():
        w = BYTE_WORDS.findall(text)
        for k in range(len(w) - 19):
            first.setdefault(tuple(w[k:k + 20]), i)
    rows = chunk_dedup.repeated_spans(docs).collect()
    for r in rows:
        n = 0
        for start, stop in r["spans"]:
            w = BYTE_WORDS.findall(texts[r["doc_id"]][start:stop])
            n += len(w)
            held = set()
            for k in range(len(w) - 19):
                if first[tuple(w[k:k + 20])] < r["doc_id"]:
                    held.update(range(k, k + 20))
            assert held == set(range(len(w)))
        assert n == r["n_repeated_words"]
    assert len(rows) > 10


def test_one_word_repeated_stays_if_no_earlier_text_repeats_it_as_often(spark):
    texts = ["same thing", "the same", " ".join(["same"] * 15), " ".join(["same"] * 200)]
    rows = chunk_dedup.deduplicated(documents(spark, texts).withColumns({"_doc_id": F.lit(1), "spans": F.lit(2)}))
    assert {r["doc_id"]: r["text"] for r in rows.collect()} == dict(enumerate(texts))


def test_chunks_resist_insertions():
    words = " ".join(made_up_words(random.Random(1), 400)).encode()
    cuts = []
    for text in (words, b"some more words " + words):
        data = np.frombuffer(text, np.uint8)
        starts, ends, _, _ = chunk_dedup.chunks(data, np.array([0, len(data)]))
        cuts.append({text[a:b] for a, b in zip(starts, ends, strict=True)})
    assert len(cuts[0] - cuts[1]) <= 2


def count_texts(text):
    text = text or ""
    w, seen, repeated, covered = SPACED.findall(text), set(), 0, set()
    for line in text.split("\n"):
        if SPACED.search(line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    for i in range(len(w) - 7):
        if windows[tuple(w[i:i + 8])] > 1:
            covered.update(range(i, i + 8))
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


def test_quality_counts_and_verdicts(spark, folder):
    rows = queries.quality_verdicts(spark, folder).collect()
    assert {r[0]: tuple(r[1:6]) for r in rows} == {i: count_texts(t) for i, t in texts_of(spark, folder)}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_rules_find_planted_thresholds():
    rng = np.random.default_rng(0)
    ratios = {name: rng.random(3000) for name in quality_rules.RATIOS}
    bad = (ratios["capitals"] > 0.8) | ((ratios["digits"] > 0.6) & (ratios["words"] <= 0.2))
    rules = quality_rules.learn_rules(ratios, bad)
    picked = np.logical_or.reduce([quality_rules._holds(rule, ratios) for rule in rules])
    assert (picked == bad).mean() > 0.97
    assert quality_rules.learn_rules(ratios, np.zeros(3000, bool)) == []


def test_licences_in_other_dress(spark):
    texts = ["© 2020 Someone\n\n" + t.replace("license", "licence").upper().replace(" ", "  ") for _, t in TEXTS]
    texts += ["Some words.\nReleased under the MIT Licence", None, "", "Copyright (c) 2021 me", TEXTS[0][1] + " not"]
    rows = licences.matched_licences(documents(spark, texts), licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [r["licence"] for r in rows] == [name for name, _ in TEXTS] + [None] * 5
    assert rows[len(TEXTS)]["notices"] == ["MIT"] and rows[len(TEXTS) + 1]["digest"] is None


def test_long_licences_in_other_dress(spark):
    """Full texts that Debian systems carry, reflowed but for the copyright lines, which name other owners."""
    folder = Path("/usr/share/common-licenses")
    if not folder.is_dir():
        pytest.skip("no licence texts on this machine")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1",
             "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "GFDL-1.3": "GFDL-1.3"}
    texts = []
    for name in names:
        text = re.sub(r"(?mi)^ *Copyright \(c\) .*$", "\n\nCopyright 2031 Someone\n\n", (folder / name).read_text())
        texts.append("\n\n".join(" ".join(part.split()) for part in text.split("\n\n")))
    rows = licences.matched_licences(documents(spark, texts), licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [r["licence"] for r in rows] == list(names.values())


def test_a_filter_on_one_column_skips_most_shards(spark):
    """Made-up sources that all start alike."""
    docs = spark.range(8000).selectExpr(
        "id doc_id", "repeat('x', int(id * 7 % 1000)) text", "concat('l', id % 5) lang",
        "concat('https://site', id * 31 % 40) source", "0 shard")
    axes = sharding.quantised(docs.select("source"), ["source"])
    assert axes.distinct().count() == 40
    path = new_run_dir(spark, "shards")
    sharding.write_shards(docs, sharding.hilbert_shards(docs), path)
    written = spark.read.parquet(path)
    assert written.count() == 8000
    for column in ("source", "lang", "length(text) div 100"):
        ranges = written.selectExpr("shard", f"{column} as v").groupBy("shard").agg(F.min("v").alias("a"), F.max("v").alias("b"))
        read = written.selectExpr(f"{column} as v").distinct().join(ranges, F.col("v").between(F.col("a"), F.col("b")))
        assert read.count() / written.selectExpr(f"{column} as v").distinct().count() < 14


def test_hilbert_shards(spark, folder):
    rows = queries.hilbert_shards(spark, folder).collect()
    texts = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts_of(spark, folder))
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == texts
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert chunk_dedup.deduplicated(none).isEmpty()
    assert licences.matched_licences(none, licences.known_licences(spark)).isEmpty()
    assert quality_rules.text_statistics(none).isEmpty()
