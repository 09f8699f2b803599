"""Ranked search, near fingerprints and vector codes against brute force. All texts are made up."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from etlkit.llm import near_fingerprints, ranked_search, vector_codes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_ranking(docs, items, k):
    terms = [(i, Counter(TERM.findall(lower_ascii(t)))) for i, t in docs]
    terms = [(i, found) for i, found in terms if found]
    texts, length = len(terms), sum(sum(found.values()) for _, found in terms)
    df = Counter(t for _, found in terms for t in found)
    out = set()
    for item, text in items:
        ranked = []
        for i, found in terms:
            size = 50 + 50 * sum(found.values()) * texts // length
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * found[t] // (1000 * found[t] + 20 * size))
                        for t in set(TERM.findall(lower_ascii(text))) if t in found)
            if score > 0:
                ranked.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(ranked)[:k], 1)}
    return out


def test_ranking_equals_scoring_every_posting(spark, stages):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(40)] + ["Ärger", "ärger", "x y", "don't", "Ünder_score"]
    share = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 60), p=share / share.sum()))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "?! --"), (1003, docs[5][1]), (1004, docs[5][1]),
             (1005, "W1 " * 300_000)]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(30)]
    items += [(50, None), (51, "unknown words"), (52, docs[5][1]), (53, "w1"), (53, "w1")]
    tables = (spark.createDataFrame(docs, "doc_id long, text string").withColumn("terms", F.lit("clash"))
              .repartition(3), spark.createDataFrame(items, "item_id int, text string"))
    for k, at_once in ((7, 1000), (50, 10)):
        got = ranked_search.rank_documents(*tables, stages, k=k, items_at_once=at_once)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert {tuple(r) for r in got.collect()} == brute_ranking(docs, items, k)
    assert ranked_search.rank_documents(tables[0].limit(0), tables[1], stages).count() == 0
    assert ranked_search.rank_documents(tables[0], tables[1].limit(0), stages).count() == 0


def test_rare_terms_limit_the_accumulators():
    best = ranked_search.BestDocuments([[0, 1]], k=1)
    scores = best.accumulate([(np.array([3]), np.array([90]), 90),
                              (np.arange(10), np.full(10, 5), 5)], docs=10, least=1)
    assert scores[3] == 95 and scores.sum() == 95


def brute_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", lower_ascii(text))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_equal_brute_force(spark, stages):
    rng = np.random.default_rng(5)
    rows = []
    for family in range(25):
        base = [f"W{family}x{i}" for i in range(150)]
        for _ in range(6):
            words = list(base)
            for at in rng.integers(0, 150, rng.integers(0, 4)):
                words[at] = f"new{rng.integers(1e6)}"
            rows.append((500 - len(rows), "\t\n".join(words)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "Short one"), (904, "short one"), (905, "short ONE"),
             (906, "Ä ä Ä ä"), (None, rows[0][1]), (None, "nowhere else"), (907, "a b c " * 200_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit(1))
    got = near_fingerprints.near_components(df, stages, block=16).collect()
    assert len(got) == len(rows)
    prints = {t: brute_fingerprint(t) for _, t in rows}
    ids = [(i, prints[t]) for i, t in rows if i is not None]
    reach = {i: i for i, _ in ids}
    while True:
        new = {i: min(reach[j] for j, q in ids if (p ^ q).bit_count() <= 3) for i, p in ids}
        if new == reach:
            break
        reach = new
    first = {p: reach[i] for i, p in ids}
    expected = sorted((i or -1, f"{prints[t]:016x}", first.get(prints[t], -1)) for i, t in rows)
    assert sorted((r[0] or -1, r[1], -1 if r[2] is None else r[2]) for r in got) == expected
    assert len({r[2] for r in got}) < len({r[1] for r in got})
    assert near_fingerprints.near_components(df.limit(0), stages).count() == 0


@pytest.mark.parametrize("rows", [50, 10 ** 6, 10 ** 10])
def test_every_near_pair_shares_a_part(rows):
    rng = np.random.default_rng(6)
    values = rng.integers(0, 1 << 63, 2000, dtype=np.uint64)
    # The first twenty bits are nearly always 0, so they tell little apart.
    values &= ~np.uint64((1 << 20) - 1) | np.uint64(1 << 3)
    ones = near_fingerprints.to_bits(values).astype(float)
    both = ones.T @ ones / len(ones)
    one = np.diag(both)
    agree = both ** 2 + 2 * (one - both) ** 2 + (1 - one - one[:, None] + both) ** 2
    plan = near_fingerprints.allot(agree, rows, 3)
    assert sum(free + 1 for _, free in plan) == 4
    for flipped in rng.integers(0, 64, (3000, 3)):
        assert any(len(set(flipped) & set(bits)) <= free for bits, free in plan)


def brute_codes(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, np.floor(4096 * np.array(v, float)).astype(int), label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    ids, labels = [i for i, _, _ in kept], [label for _, _, label in kept]
    books, codes, error = [], [], 0
    for own in np.split(np.array([v for _, v, _ in kept]), parts, axis=1):
        book = own[:entries].copy()
        for _ in range(rounds):
            code = ((own[:, None] - book) ** 2).sum(2).argmin(1)
            for e in set(code):
                book[e] = own[code == e].sum(0) // (code == e).sum()
        distance = ((own[:, None] - book) ** 2).sum(2)
        books.append(book)
        codes.append(distance.argmin(1))
        error = error + distance.min(1)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    total = Counter()
    for label, e in zip(labels, error):
        total[label] += int(e)
    return {(i, "".join(f"{c[n]:02x}" for c in codes), int(error[n]), total[labels[n]], digest)
            for n, i in enumerate(ids)}


def test_codes_equal_comparing_every_entry(spark, stages):
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(0, 0.13, 64).tolist(), int(rng.integers(4))) for i in range(900)]
    rows += [(1000 + i, rows[i][1], None) for i in range(40)]
    rows += [(2000, None, 1), (2001, [], 1), (2002, [None] + [0.1] * 63, 1), (2003, [math.nan] * 64, 2),
             (2004, [math.inf] * 64, 2), (2005, [0.0] * 64, None), (-3, [0.5] * 64, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn(
        "code", F.lit("clash")).repartition(3)
    for some, expected in ((df, rows), (df.filter("vec_id < 5"), [r for r in rows if r[0] < 5])):
        got = vector_codes.compress_vectors(some, stages)
        assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        assert {tuple(r) for r in got.collect()} == brute_codes(expected)
    assert vector_codes.compress_vectors(df.limit(0), stages).count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(df.filter("vec_id = 1").withColumn(
            "embedding", F.slice("embedding", 1, 60)), stages)


def test_grid_cells_rule_out_entries():
    rng = np.random.default_rng(8)
    parts = np.floor(rng.normal(0, 512, (5000, 8))).astype(np.int64)
    cache = vector_codes.CellCache(parts[:16], width=512)
    code, error = cache.nearest(parts)
    every = ((parts[:, None] - parts[:16]) ** 2).sum(2)
    assert (code == every.argmin(1)).all() and (error == every.min(1)).all()
    assert cache.compared < 0.6 * every.size
