"""Trained operators by held-out accuracy, encodings and archives by exact
round trips."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from rungs.llm import masked_lm, merge_dropout, queries, sharding, toxicity, warc
from rungs.session import new_run_dir
from tests.compare import data_root


def test_hilbert_curve_visits_neighbours(spark):
    cube = spark.range(512).selectExpr("id", "int(id % 8) a", "int(id div 8 % 8) b", "int(id div 64) c")
    rows = sharding.with_hilbert_index(cube, ["a", "b", "c"], 3, "place").orderBy("place").collect()
    assert [r["place"] for r in rows] == list(range(512))
    points = np.array([(r["id"] % 8, r["id"] // 8 % 8, r["id"] // 64) for r in rows])
    assert (np.abs(np.diff(points, axis=0)).sum(axis=1) == 1).all()


def test_archives_store_a_payload_once(spark):
    """Made-up pages, some of which look like archive records themselves."""
    page = "<p>" + "é WARC/1.1\r\n\r\n" * 20
    html = {7: page, 3: page, 9: page, 4: "short", 5: "short", 6: None, 8: "", 2: "x" * 100, 1: "x" * 100}
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a/ {i}\n", h, 0) for i, h in html.items()],
                                  "page_id long, url string, html string, id int")
    path = new_run_dir(spark, "archives")
    warc.write_archives(pages, path, records_per_file=2)
    rows = {int(r["record_id"]): r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(html)
    for i, text in html.items():
        payload = (text or "").encode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    refers = {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"}
    assert refers == {7: "3", 9: "3", 2: "1"}


@pytest.fixture(scope="module")
def table():
    with open(queries.piece_model(), "rb") as file:
        return merge_dropout.MergeTable(file.read())


TEXTS = ["Hello world", "  two  spaces ", "a\nb\tc\n\n d", "é ▁ x", "", "\x00z", " ", "日本語 テキスト 😀",
         "no" * 200, "The quick brown fox. " * 20]


def test_pieces_equal_the_library_without_dropout(table):
    library = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    plain = [t for t in TEXTS if "▁" not in t]
    pieces, counts = table.encode(plain, np.zeros(len(plain), int), 0, 0.0)
    assert [p.tolist() for p in np.split(pieces, np.cumsum(counts)[:-1])] == library.encode(plain)


def test_merges_are_found_mostly_without_a_search(table, monkeypatch):
    searched, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda a, v, *args: searched.append(np.size(v)) or search(a, v, *args))
    left, right = np.divmod(table.pairs, table.size)
    assert (table.find(left, right) == table.merged).all()
    mirrored = [table.merges.get(p, merge_dropout._NEVER) for p in (right * table.size + left).tolist()]
    assert table.find(right, left).tolist() == mirrored
    assert sum(searched) < len(table.pairs) / 5


def test_pieces_vary_by_seed_and_decode(table, monkeypatch):
    variants = np.arange(len(TEXTS)) % 2
    seeds = [table.encode(TEXTS, variants, seed, 0.3) for seed in range(3)]
    assert len({p.tobytes() for p, _ in seeds}) == 3
    assert all(table.decode(*s) == TEXTS for s in seeds)
    monkeypatch.setattr(merge_dropout, "SHORT_WORD", 0)  # every word through its own agenda
    assert table.encode(TEXTS, variants, 1, 0.3)[0].tolist() == seeds[1][0].tolist()


def test_each_occurrence_of_a_word_is_cut_on_its_own(table):
    words = [" international"] * 400
    pieces, counts = table.encode(["".join(words)[1:]] * 2, np.array([1, 2]), 0, 0.1)
    one, other = np.split(pieces, counts[:1])
    assert one.tolist() != other.tolist()
    cuts, ends = set(), np.cumsum(table.lengths[one])
    for cut in np.split(one, np.flatnonzero(ends % len(words[0]) == 0) + 1):
        cuts.add(tuple(cut.tolist()))
    assert len(cuts - {()}) > 5


def test_every_document_decodes(spark):
    rows = queries.sampled_pieces(spark, data_root("odd"))
    assert rows.where("not decodes").isEmpty() and rows.count() == 1000


def test_toxicity_on_held_out_labels(spark):
    folder = data_root("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").select("score", "toxic").toPandas()
    bad, good = (rows.score[rows.toxic == k].to_numpy() for k in (1, 0))
    assert (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2 > 0.95


def test_disguised_words_are_restored(spark):
    """Made-up sentences; the model learns letters from the plain ones."""
    plain = spark.createDataFrame([("you are a stupid idiot and a moron",)] * 50, "text string")
    restore = toxicity.Restorer(toxicity.character_model(plain))
    for written in ("stup1d", "s t u p i d", "1d1ot", "m.o.r.o.n", "stuuuupid"):
        assert toxicity.restored_text(f"you {written} and", restore) in (
            "you stupid and", "you idiot and", "you moron and")


def test_words_disguised_at_their_end_are_restored(spark):
    """Made-up sentences; the sign may be the text's last byte or stand before a mark."""
    plain = spark.createDataFrame([("you are a stupid idiot and those are jerks",)] * 50, "text string")
    restore = toxicity.Restorer(toxicity.character_model(plain))
    assert toxicity.restored_text("you idio7", restore) == "you idiot"
    assert toxicity.restored_text("idio7 and jerk5 are", restore) == "idiot and jerks are"
    texts = [b"an idio7", b"idio7.", b"kill!", b"5", b"a"]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    assert toxicity.disguised_spans(data, bounds)[2].tolist() == [0, 1]


def test_toxicity_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (3, "a" * 9, 5.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, toxic int")
    rows = toxicity.with_toxicity(docs, labels).collect()
    assert len(rows) == 3 and all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.with_toxicity(docs.limit(0), labels).isEmpty()


def test_masked_model_prefers_the_order_it_learned(spark):
    rng = random.Random(2)
    sentence = "the old cat sat on a red mat near my warm house".split()
    docs = [(i, " ".join(sentence * 20)) for i in range(600)]
    mixed = [" ".join(rng.sample(sentence * 20, 240)) for _ in range(5)]
    rows = docs + [(1000 + i, t) for i, t in enumerate(mixed)] + [(2000, None), (2001, "")]
    scores = {r["doc_id"]: r for r in masked_lm.masked_scores(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(scores[0]["mean_log_likelihood"] > scores[1000 + i]["mean_log_likelihood"] + 0.5 for i in range(5))
    assert scores[2000]["log_likelihood"] == 0 and scores[2001]["mean_log_likelihood"] is None


def test_rare_words_are_scored_as_themselves(spark):
    """5,000 made-up words of different frequency; each document's sum is worked out word by word."""
    rng = random.Random(4)
    names = [f"w{i}" for i in range(5000)]
    texts = [" ".join(rng.choices(names, range(1, 5001), k=rng.randint(0, 300))) for _ in range(400)]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate([*texts, None])], "doc_id long, text string")
    word_counts = masked_lm.word_counts(docs)
    vocabulary = masked_lm.Vocabulary(word_counts)
    weights = masked_lm.Network.fresh(vocabulary.counts).weights
    network = masked_lm.Network(weights)

    def numbered(words):
        spelled = pa.array([" ".join(words)])
        return next(masked_lm._hashed_words(spelled))[2] if words else np.zeros(0, np.uint64)

    counts = Counter(w for t in texts for w in t.split())
    place = dict(zip(counts, vocabulary.numbers(numbered(list(counts))).tolist(), strict=True))
    in_place = Counter()
    for w, n in counts.items():
        in_place[place[w]] += n
    assert max(Counter(place.values()).values()) > 1
    expected = []
    for i, text in enumerate([*texts, ""]):
        at = np.array([place[w] for w in text.split()], int)
        near = masked_lm.contexts(at, np.zeros(len(at), int), np.arange(len(at)))
        total = float(network.log_probabilities(near, at).sum()) if len(at) else 0.0
        expected.append((i // 2, len(at), total + sum(math.log(counts[w] / in_place[place[w]]) for w in text.split())))
    got = [tuple(r)[:3] for r in masked_lm.scores(docs, word_counts, vocabulary, weights).collect()]
    for one, other in zip(sorted(got), sorted(expected), strict=True):
        assert one[:2] == other[:2] and one[2] == pytest.approx(other[2], rel=1e-4, abs=1e-6)


def test_probabilities_sum_to_one():
    network = masked_lm.Network.fresh(np.arange(1.0, masked_lm.WORDS + 1))
    context = np.zeros((masked_lm.WORDS, len(masked_lm.SIDES)), int)
    total = np.exp(network.log_probabilities(context, np.arange(masked_lm.WORDS)).astype(float)).sum()
    assert abs(total - 1) < 1e-3
