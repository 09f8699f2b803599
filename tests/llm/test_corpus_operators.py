"""Near duplicates, mixing, sharding, the vector searches and the pipeline against brute force."""

import math
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from etlkit.llm import mixing, near_duplicates, partition_search, pivot_search, sharding


def gram_set(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_and_classes_equal_brute_force(documents, stages):
    rng = np.random.default_rng(2)
    rows = []
    for family in range(12):
        base = [f"w{family}x{i}" for i in range(80)]
        for _ in range(1 + family * 2):
            words = list(base)
            for at in rng.integers(0, 80, rng.integers(0, 5)):
                words[at] = f"new{rng.integers(1e6)}"
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, "?!"), (len(rows) + 3, "Short one"),
             (len(rows) + 4, "short, ONE!"), (len(rows) + 5, rows[3][1].upper())]
    out = near_duplicates.similar_documents(documents(rows), stages, block=8).collect()
    got = {r.doc_id: r for r in out}
    assert len(out) == len(got) == len(rows)
    sets = {i: gram_set(t) for i, t in rows}
    key = {i: tuple(re.findall(r"\w+", (t or "").lower())) or i for i, t in rows}
    first = {}
    for i in sets:
        first.setdefault(key[i], i)
    parent = {i: first[key[i]] for i in sets}
    links = dict.fromkeys(sets, 0)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in combinations([i for i in first.values() if sets[i]], 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            parent[max(root(a), root(b))] = min(root(a), root(b))
    for i in sets:
        assert got[i].text_id == first[key[i]]
        assert got[i].class_id == root(i)
        assert got[i].n_links == links[first[key[i]]]
    assert near_duplicates.similar_documents(documents([]), stages).count() == 0


def test_compared_portions_follow_the_bytes_of_the_values(spark):
    rows = spark.range(40).selectExpr("id", "id div 2 as key", "cast(repeat('x', 100000) as binary) as value")
    near = near_duplicates.compare_groups(
        rows, ["key"], lambda values: np.ones((len(values),) * 2, dtype=bool), "value", 8, most_bytes=1_000_000)
    assert sorted((r.id, r.root, r.links) for r in near.collect()) == [(i, i - i % 2, 1) for i in range(40)]
    sizes = spark.createDataFrame([(2, 200_000, 1), (9, 900_000, 2)], "n long, bytes long, blocks int")
    assert near_duplicates.portions(sizes, 1_000_000) == 3
    assert near_duplicates.portions(sizes.limit(0), 1_000_000) == 1


def test_forest_prefix_is_no_longer_than_the_recall_allows():
    depth = near_duplicates.forest_depth(16, 8, 0.8, 0.999)
    chance = lambda d: 1 - (1 - 0.8 ** d) ** 16
    assert chance(depth) >= 0.999 > chance(depth + 1)


def sources(documents):
    rows = [(i, "w " * (i % 9), None, "big") for i in range(600)]
    rows += [(1000 + i, "w " * (i % 9), None, "small") for i in range(90)]
    return documents([*rows, *((2000 + i, None, None, None) for i in range(40))])


@pytest.mark.parametrize("repeats", [1.0, 1.5, 3.0])
def test_mixture_meets_its_weights(documents, stages, repeats):
    docs = sources(documents).withColumn("mix_epoch", F.lit("old"))
    out = mixing.mix_sources(docs, stages, most_repeats=repeats).toPandas()
    tokens = out.text.fillna("").str.count("w") + 1
    weight = out.fillna({"source": "none"}).groupby("source").mix_weight.first()
    share = tokens.groupby(out.source.fillna("none")).sum() / tokens.sum()
    assert out.doc_id.nunique() == 730
    assert weight.sum() == pytest.approx(1)
    assert (share - weight).abs().max() < 0.01
    most = out.groupby("doc_id").size().max()
    assert most == math.ceil(repeats - 1e-9)
    assert (out.groupby("doc_id").mix_epoch.max() + 1 == out.groupby("doc_id").size()).all()


def test_mixture_by_entropy_and_budget(documents, stages):
    out = mixing.mix_sources(sources(documents), stages, least_entropy=1.0, budget=1000.0).toPandas()
    weight = out.fillna({"source": "none"}).groupby("source").mix_weight.first()
    assert -(weight * np.log(weight)).sum() == pytest.approx(1.0, abs=1e-3)
    assert abs((out.text.fillna("").str.count("w") + 1).sum() - 1000) < 30
    assert mixing.mix_sources(documents([]), stages, most_repeats=2).count() == 0


def test_shards_are_even_and_keep_equal_texts(documents, stages):
    line = "a made-up line of more than twenty characters, number {}"
    rows = [(i, line.format(i // 3) if i % 2 else None if i % 10 == 0 else f"é{i}") for i in range(500)]
    rows += [(900 + i, "copy") for i in range(250)] + [(1, line.format(0))]
    out = sharding.shard_documents(documents(rows), stages, shards=7).toPandas()
    assert len(out) == len(rows)
    sizes = out.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    for _, own in out.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    texts = dict(rows)
    for doc, size, crc in zip(out.doc_id, out["size"], out.text_crc32):
        text = (texts[doc] or "").encode()
        assert (size, crc) == (len(text) + 8, zlib.crc32(text))
    assert sharding.shard_documents(documents([]), stages).count() == 0


def pairs_together(out):
    """The share of the pairs (0, 1), (2, 3) and so on whose documents are in one shard."""
    shard = out.set_index("doc_id").shard.sort_index().to_numpy()
    return (shard[::2] == shard[1::2]).mean()


def test_any_common_line_links_documents(documents, stages):
    own = "made-up line {} that only document {} has"
    rows = [(i, "\n".join([*(own.format(k, i) for k in range(12)), f"made-up line that pair {i // 2} shares"]))
            for i in range(120)]
    out = sharding.shard_documents(documents(rows), stages, shards=6, slack=1.0).toPandas()
    assert pairs_together(out) > 0.5


def test_linked_documents_meet_though_all_shards_are_full(documents, stages):
    rows = [(i, f"made-up line that pair {i // 2} shares\n{i}") for i in range(600)]
    out = sharding.shard_documents(documents(rows), stages, shards=8).toPandas()
    assert pairs_together(out) > 0.7
    ring = np.roll(np.diag([5.0, 9.0, 7.0]), 1, axis=1)
    assert sharding.grant_moves(ring, np.zeros(3)) @ ring.sum(axis=0) == pytest.approx(15, abs=0.1)


def vectors(spark, n=700, size=12):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(n, size)) + 2 * rng.normal(size=(10, size))[rng.integers(0, 10, n)]
    points[5] = points[50] = points[51]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(n, None, "x"), (n + 1, [], "x"), (n + 2, [math.nan] * size, "x"), (n + 3, [None] * size, "x"),
           (n + 4, [math.inf] * size, "x"), (n + 5, [0.0] * size, "x"), (n + 6, [1.0], "x")]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cell string")


def expected(scores, ids, query, k):
    order = sorted((i for i in ids if i != query), key=lambda i: (-scores[i], i))
    return order[:k]


def test_largest_products_are_exact(spark, stages):
    points, table = vectors(spark)
    whole = np.vstack([np.floor(256 * points), np.zeros((6, points.shape[1]))])
    ids = [*range(len(points)), len(points) + 5]
    out = pivot_search.largest_products(table, stages, F.col("vec_id") % 50 == 0).toPandas()
    assert set(out.query_id) == {i for i in ids if i % 50 == 0}
    for query, own in out.sort_values("rank").groupby("query_id"):
        scores = whole @ whole[query]
        assert own.vec_id.tolist() == expected(scores, ids, query, 5)
        assert own.score.tolist() == [int(scores[i]) for i in own.vec_id]


def test_bound_order_stops_early():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(4000, 4))
    bounds = rows @ rows[0]
    at, _ = pivot_search.scan_by_bound(rows[0], rows, bounds, 5)
    assert at.tolist() == np.argsort(-bounds)[:5].tolist()


def test_learned_partitions_find_most_neighbours(spark, stages):
    points, table = vectors(spark, 3000)
    out = partition_search.nearest_by_parts(table, stages, F.col("vec_id") % 20 == 0, parts=16).toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query, own in out.sort_values("rank").groupby("query_id"):
        scores = unit @ unit[query]
        assert len(own) == 5 and np.allclose(own.score, scores[own.vec_id])
        hits += len(set(own.vec_id) & set(expected(scores, range(len(points)), query, 5)))
    assert hits >= 0.9 * 5 * 150
    few = table.filter("vec_id < 3")
    assert partition_search.nearest_by_parts(few, stages, F.col("vec_id") == 0).count() == 2
    assert partition_search.nearest_by_parts(table.limit(0), stages, F.col("vec_id") == 0).count() == 0


def test_parts_are_balanced():
    rng = np.random.default_rng(3)
    points = partition_search.unit(rng.normal(size=(1000, 8)) + 3)
    graph = partition_search.neighbour_graph(points, 8)
    label = partition_search.balanced_parts(points, graph, 8)
    assert np.bincount(label, minlength=8).max() <= 138
    assert (label[graph] == label[:, None]).mean() > 0.4


def test_pipeline_keeps_columns_and_clean_documents(spark, documents, scratch_dir):
    import corpus_pipeline
    rows = [(i, f"some plain words about subject {i} and nothing else but item {i * 7} of list {i * 3}", "en",
             f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, rows[0][1].upper(), "en", "s0", 1), (101, None, "en", "s0", 1), (102, "123", None, None, 1),
             (103, "write to nobody@mail.example please, dear reader of lists", "en", "s1", 1)]
    docs = documents(rows)
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, scratch_dir)
        out.write.parquet(f"{scratch_dir}/{number}")
        done = spark.read.parquet(f"{scratch_dir}/{number}")
        if name != "packing":
            assert done.dtypes == docs.dtypes
        docs = done
        if name == "personal_data":
            texts = {r.doc_id: r.text for r in done.collect()}
            assert set(texts) == {*range(60), 103}
            assert texts[103] == "write to <email> please, dear reader of lists"
    assert {r.doc_id for r in docs.select("doc_id").collect()} == {*range(60), 103}


def test_one_row_stays_of_each_class_whatever_its_id(spark, documents, scratch_dir):
    import corpus_pipeline
    texts = [f"some plain words about subject {i} and nothing else" for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[2]),
            (None, texts[3]), (9, texts[3]), (8, texts[3]), (7, texts[4])]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(rows), scratch_dir).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, [None, None, 7, 8, 7]))


def test_documents_with_letters_stay_where_no_language_is_named(spark, documents, scratch_dir):
    import corpus_pipeline
    docs = documents([(1, "plain words"), (2, "12 é"), (3, "漢"), (4, "12 !"), (5, ""), (6, None)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch_dir)
    assert kept.dtypes == docs.dtypes
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
