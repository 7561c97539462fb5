"""Phrases, tokens and terms against plain counts and the tokenizers library.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rungs.llm.collocations import collocations, equal_partitions
from rungs.llm.pair_merges import with_tokens
from rungs.llm.source_divergence import shares, source_divergences

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, term string, rank int"


def _documents(spark, n: int = 300):
    """Texts over few words, with odd ones: null, empty, long, repeated."""
    pick = random.Random(5)
    words = ["the", "The", "old", "Éa", "café", "x'1", "zeta", "--", "\xa0w", "日本"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n"]
    texts = ["".join(pick.choice(words[:k]) + pick.choice(gaps) for _ in range(pick.randrange(40)))
             for k in (pick.randrange(2, 11) for _ in range(n))]
    texts += [None, "", " \t", "one " * 30_000, texts[0], texts[0]]
    rows = [(i, text, pick.choice(["en", "en", None, "xx"]), pick.choice(["a", "b", None, "é"]), "clash", i)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows


def _plain_collocations(rows, least: int, top: int) -> set:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    result = set()
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        gone = {part for p, a in phrases.items() if len(p) == 3 for part in (p[:2], p[1:]) if 2 * a >= found[part]}
        ranked = []
        for p in phrases.keys() - gone:
            a = phrases[p]
            score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result |= {(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], start=1)}
    return result


def test_collocations_equal_plain_counts(spark):
    documents, rows = _documents(spark)
    for least, top in ((10, 2000), (2, 7)):
        got = {tuple(r) for r in collocations(documents, least, top).collect()}
        assert got == _plain_collocations(rows, least, top)
    assert collocations(documents.limit(0)).count() == 0


def test_partitions_are_counted_whatever_their_order():
    rng = np.random.default_rng(3)
    keys = rng.integers(-1, 6, (2, 5_000))
    counts = rng.integers(1, 4, 5_000)
    sizes = np.array([2_000, 1, 2_999])
    owner = np.repeat(np.arange(3), sizes)
    want = Counter()
    for group, a, b, n in zip(owner, *keys, counts, strict=True):
        if a >= 0:
            want[group, a] += n
            if b >= 0:
                want[group, a, b] += n
    got = {}
    for depths, members, totals in equal_partitions(keys, sizes, counts, np.zeros(5_000, bool), 90):
        got |= {(owner[m], *keys[:d, m]): t for d, m, t in zip(depths, members, totals, strict=True)}
    assert got == {key: n for key, n in want.items() if n >= 90}


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, pick = Tokenizer.from_file(path), random.Random(2)
    odd = "aaabb'stremvld  \n\t.,!?#019éÉßẞİΣσς́̀漢字한½٣\x85\xa0\x1c\x00😀ﬁ"
    texts = [None, "", "a" * 3_000, "<|endoftext|>", "x<|startoftext|>'s y", "It's THEY'RE ''s 'lle '", "Ab " * 50_000,
             "".join(map(chr, range(0x3000))), *("".join(pick.choices(odd, k=pick.randrange(60))) for _ in range(3_000))]
    documents = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids long")
    got = {r["doc_id"]: (r["ids"], r["decoded"]) for r in with_tokens(documents, path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), text
    assert with_tokens(documents.limit(0), path).count() == 0


def _plain_divergences(rows, least: int, top: int) -> set:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = set()
    difference = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: found for (of, s), found in counts.items() if of == lang}
        whole = Counter({t: sum(found[t] for found in sources.values()) for t in kept})

        def share(found, t):
            return 1 + 10**9 * (found[t] + 2) // (sum(found[k] for k in kept) + 2 * len(kept))

        for a, found in sources.items():
            pairs = sorted((-sum(difference(share(found, t), share(other, t)) for t in kept), b.encode())
                           for b, other in sources.items() if b != a)
            terms = sorted((-difference(share(found, t), share(whole, t)), t.encode())
                           for t in kept if found[t] and share(found, t) > share(whole, t))[:top]
            for part, items in (("pair", pairs), ("term", terms)):
                result |= {(lang, a, part, item.decode(), -value, rank)
                           for rank, (value, item) in enumerate(items, start=1)}
    return result


@pytest.mark.parametrize("least", [10, 10_000])
def test_divergences_equal_plain_counts(spark, least):
    documents, rows = _documents(spark)
    got = {tuple(r) for r in source_divergences(documents, least, 4).collect()}
    assert got == _plain_divergences(rows, least, 4)


def test_divergences_of_an_empty_table(spark):
    assert source_divergences(_documents(spark, 1)[0].limit(0)).count() == 0


def test_shares_are_exact_for_counts_beyond_a_billion():
    count, total, kept = 7 * 10**14 + 3, 9 * 10**14 + 1, 12_345
    got = shares(np.array([count]), np.array([total]), kept)
    assert got[0] == 1 + 10**9 * (count + 2) // (total + 2 * kept)
