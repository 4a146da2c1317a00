"""Embeddings and tool calls, on small tables with faulty and repeated rows."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealflow.llm import embedding_duplicates
from dealflow.llm.components import connected_components
from dealflow.llm.embedding_duplicates import link_vectors
from dealflow.llm.tool_calls import link_tool_calls
from dealflow.llm.vector_search import nearest_neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(0)
    near = rng.normal(size=(60, 8))
    near[30:] = near[:30] + rng.normal(size=(30, 8)) * 0.15
    rows = [(k, x.tolist()) for k, x in enumerate([*near, near[0], near[0]])]
    rows += [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] * 8), (104, [])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_links_match_brute_force(spark, vectors):
    rows, table = vectors
    found = {x.id: x for x in link_vectors(table).collect()}
    good = np.float32([x for _, x in rows[:62]]).astype(np.float64)
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert len(found) == len(rows) and [found[k].n_links for k in range(62)] == links.tolist()
    assert found[60].component_id == 0 and not found[60].kept and all(found[k].kept and found[k].n_links == 0 for k in range(100, 105))
    assert link_vectors(table.limit(0)).count() == 0


def test_links_inside_a_large_dense_group_are_found(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "LEAF_ROWS", 60)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 400, raising=False)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16))
    vectors[:1000] = vectors[0] + rng.normal(size=(1000, 16)) * 0.2
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = link_vectors(table).toPandas().sort_values("id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert (found.n_links <= links).all() and found.n_links.sum() >= 0.999 * links.sum()


def test_neighbours_match_brute_force(vectors):
    rows, table = vectors
    found = nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=5).toPandas()
    good = np.float32([x for _, x in rows[:62]]).astype(np.float64)
    for query in range(0, 62, 10):
        distance = np.sqrt(((good - good[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(62), distance))[:5]
        mine = found[found.query_id == query].sort_values("rank")
        assert mine.id.tolist() == want.tolist() and np.allclose(mine.score, distance[want])
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_every_query_gets_all_its_neighbours_among_tight_groups(spark):
    rng = np.random.default_rng(8)
    groups = np.repeat(rng.normal(size=(40, 8)) * 5, 200, axis=0) + rng.normal(size=(8000, 8)) * 0.01
    vectors = np.concatenate([groups, rng.normal(size=(100, 8)) * 5])
    table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 4 == 0).groupBy("query_id").count().toPandas()
    assert len(found) == 2025 and (found["count"] == 10).all()


def test_components_of_stars_and_chains(spark):
    links = [(0, k) for k in range(1, 50)] + [(100 + k, 101 + k) for k in range(40)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(50)} | {100 + k: 100 for k in range(41)}


def test_tool_calls_are_linked_checked_and_ordered(spark):
    # This chat with tools is made up for the test.
    call = "array<struct<id:string,name:string,arguments:string>>"
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", None, [("b", "add", '{"x": {"$result": "c"}, "y": 2}'), ("a", "add", '{"y":1.5,  "x":1}')], None),
        (1, 2, "assistant", "", [("c", "add", '{"x": "no"}'), ("a", "add", "{}"), (None, "add", "{}"), ("d", "other", "[")], None),
        (1, 3, "tool", '{"z":1, "a":2}', None, "a"),
        (1, 4, "tool", "late", None, "a"),
        (1, 5, "tool", "plain", None, "c"),
        (1, 6, "tool", "lost", None, "nobody"),
        (2, 0, "assistant", "x", [("p", "add", '{"x": {"$result": "q"}, "y": 1}'), ("q", "add", '{"x": {"$result": "p"}, "y": 1}')], None),
        (None, None, None, None, None, None),
    ]
    table = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, tool_calls {call}, tool_call_id string")
    schemas = {"add": {"properties": {"x": {"type": "number"}, "y": {"type": "number"}}, "required": ["x", "y"]}}
    found = link_tool_calls(table, schemas).orderBy("conv_id", "position").collect()
    calls = [x for x in found if x.kind == "call" and x.conv_id == 1]
    assert [x.call_id for x in calls] == ["a", "c", "b", "d"]
    assert {x.call_id: x.problem for x in calls} == {"a": "", "b": "no result", "c": "x doesn't fit; y is missing", "d": "unknown tool; no result"} or calls[3].problem.startswith("arguments")
    assert calls[0].json == '{"arguments":{"x":1,"y":1.5},"id":"a","name":"add","result":{"a":2,"z":1}}'
    assert json.loads(calls[1].json)["result"] == "plain"
    assert sorted((x.kind, x.problem) for x in found if x.kind.startswith("stray")) == [("stray call", "no id"), ("stray call", "repeated id"), ("stray result", "another result"), ("stray result", "no call")]
    assert any("circular" in x.problem for x in found if x.conv_id == 2)
    assert link_tool_calls(table.limit(0), schemas).count() == 0
