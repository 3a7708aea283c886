"""Vector links and chat snapshots on small made-up rows."""

import numpy as np

from tempora.llm.chat_snapshots import format_chats
from tempora.llm.embedding_graph import BLOCK, SHARDS_EACH, audit_recall, pruned_neighbours, search, similar_vectors


def test_vector_links(spark):
    r = np.random.default_rng(4)
    base = r.normal(size=(300, 16))
    crowd = base[0] + 0.12 * r.normal(size=(150, 16))
    rows = [(i, x.tolist(), 1) for i, x in enumerate(np.vstack([base, crowd, base[5:9]]))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, [], 0)]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, id int")
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(axis=1) - 1
    result = similar_vectors(df)
    got = {row["vec_id"]: row for row in result.collect()}
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() and audit_recall(df, result) >= 0.9
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _, _ in odd)
    assert got[len(rows) - 1]["component_id"] == 8
    assert similar_vectors(df.limit(0)).count() == 0


def test_links_between_large_groups(spark):
    r = np.random.default_rng(8)
    one, other = np.eye(32)[0], np.eye(32)[0] * 0.96 + np.eye(32)[1] * 0.28
    for noise in (0, 0.002):
        groups = np.vstack([v + noise * r.normal(size=(100, 32)) for v in (one, other)])
        x = np.vstack([groups, r.normal(size=(600, 32))])
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = {row["vec_id"]: row for row in similar_vectors(df).collect()}
        assert all(got[i]["n_links"] == 199 and got[i]["component_id"] == 0 for i in range(200))


def test_equal_vectors_are_one_node(spark):
    """A hundred thousand copies of one vector, beside others."""
    rows = spark.range(100_000).selectExpr("id as vec_id", "array(3D, 4D, 0D) as embedding")
    near, far = (200_000, [3.0, 4.1, -0.0]), (200_001, [0.0, 0.0, 2.0])
    shorter = (200_002, [6.0, 8.0])
    both = rows.unionByName(spark.createDataFrame([near, far, shorter], rows.schema))
    got = similar_vectors(both).groupBy("n_links", "component_id", "kept").count().collect()
    assert sorted(tuple(r) for r in got) == [(0, 200_001, True, 1), (100_001, 0, False, 100_001), (100_001, 0, True, 1)]


def test_recall_over_many_overlapping_shards(spark):
    """Enough vectors for more than ten centres; each group is spread widely
    enough to reach over the borders of shards."""
    r = np.random.default_rng(21)
    middles = r.normal(size=(700, 24))
    x = np.vstack([m + 0.19 * r.normal(size=(9, 24)) for m in middles])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert len(x) * SHARDS_EACH // (2 * BLOCK) + 1 > 10
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    links = (x @ x.T >= 0.95).sum(axis=1) - 1
    found = np.array([row["n_links"] for row in similar_vectors(df).orderBy("vec_id").collect()])
    assert links.sum() > 5000 and (found <= links).all() and found.sum() >= 0.97 * links.sum()


def test_search_finds_all_in_range():
    r = np.random.default_rng(9)
    middles = r.normal(size=(12, 24))
    x = np.vstack([m + s * r.normal(size=(60, 24)) for m in middles for s in (0.15, 0.25)] + [middles[:3]] * 30)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    lists = pruned_neighbours(x, 0.95)
    for i in range(len(x)):
        assert search(x, lists, [i], x[i], 0.95).tolist() == np.flatnonzero(x @ x[i] >= 0.95).tolist()


def test_snapshots_collapse(spark):
    # The conversations are made up for the test.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>"), (None, None)]
    logs = {1: talk[:2], 2: talk, 3: talk[:3], 4: talk, 5: [("user", "hi"), ("assistant", "other")], 6: [("assistant", "hi")], 7: [("user", "m")] * 2500}
    rows = [(c, t, role, text, "x") for c, turns in logs.items() for t, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    got = {(r["conv_id"], r["part"]): r for r in format_chats(df).collect()}
    assert sorted(got) == [(2, 0), (5, 0), (6, 0), (7, 0), (7, 1), (7, 2)]
    assert got[2, 0]["text"].endswith("<|im_start|>user\nbye < |im_end|><|im_end|>\n<|im_start|>unknown\n<|im_end|>\n")
    assert sum(got[7, p]["n_turns"] for p in range(3)) == 2500
    assert format_chats(df.limit(0)).count() == 0
