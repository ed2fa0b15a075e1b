"""Operators on keys that span several tasks, against brute force on made-up rows."""

import datetime
import random

import numpy as np
import pytest

from rowcraft.operators.neighbours import nearest_neighbours
from rowcraft.operators.page_rank import page_ranks
from rowcraft.operators.ranges import exact_quantiles
from rowcraft.plans.events import EVENT_USER_COUNTS_SQL, event_lead_ins, event_user_counts_job
from tests.oracle import rows_of_df, rows_of_sql

START = datetime.datetime(2024, 1, 1)


@pytest.fixture
def many_tasks(spark):
    """Keep small shuffles from being put together, so that a key does span several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def lead_in(event, events):
    number, user, kind, time = event
    earlier = [e for e in events if None not in (user, kind, time, e[1], e[2], e[3])
               and e[1] == user and e[2] != kind and e[3] < time]
    best = max(earlier, key=lambda e: (e[3], e[0] if e[0] is not None else -1, e[2]), default=(None,) * 4)
    return (*event, best[0], best[2], best[3])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_lead_ins_equal_brute_force(many_tasks, seed):
    pick = random.Random(seed)
    events = []
    for number in range(500):
        # One user has most events, in long runs of one type with equal times.
        kind = "view" if pick.random() < (0.97 if seed > 1 else 0.5) else pick.choice(["buy", "View", None])
        events.append((pick.choice([number, number // 2, None]), pick.choice([1, 1, 1, 1, 2, None]), kind,
                       pick.choice([None, *[START + datetime.timedelta(seconds=pick.randrange(150))] * 30])))
    rows = many_tasks.createDataFrame(events, "event_id long, user_id long, event_type string, ts timestamp_ntz")
    expected = [lead_in(e, events) for e in events]
    assert sorted(rows_of_df(event_lead_ins(rows)), key=str) == sorted(expected, key=str)


def test_user_counts_are_close_to_exact(spark, odd_dir):
    found = {tuple(r[:3]): r[3:] for r in rows_of_df(event_user_counts_job(spark, odd_dir))}
    exact = {tuple(r[:3]): r[3:] for r in rows_of_sql(odd_dir, EVENT_USER_COUNTS_SQL)}
    assert found.keys() == exact.keys()
    assert all(found[k][0] == n and abs(found[k][1] - users) <= 0.05 * users for k, (n, users) in exact.items())


def test_quantiles_equal_sorting(many_tasks):
    pick = random.Random(6)
    rows = [(pick.choice(["a", "a", "a", "b", None]), pick.choice([None, -1.5, *range(90)])) for _ in range(3000)]
    rows += [("single", 2.5)]
    table = many_tasks.createDataFrame([(k, None if v is None else float(v)) for k, v in rows], "key string, value double")
    found = {r.key: tuple(r)[1:] for r in exact_quantiles(
        table, "key", "value", {"p5": 5, "p50": 50, "p95": 95, "p100": 100}, "n").select(
        "key", "n", "p5", "p50", "p95", "p100").collect()}
    for key in ("a", "b", "single"):
        values = sorted(v for k, v in rows if k == key and v is not None)
        assert found.pop(key) == (len(values), *[values[-(-len(values) * p // 100) - 1] for p in (5, 50, 95, 100)])
    assert not found


def dense_ranks(links, pages):
    share = np.zeros((len(pages), len(pages)))
    for a, b in links:
        share[pages.index(b), pages.index(a)] = 1
    out = share.sum(axis=0)
    share = np.where(out > 0, share / np.maximum(out, 1), 1 / len(pages))
    return np.linalg.solve(np.eye(len(pages)) - 0.85 * share, np.full(len(pages), 0.15 / len(pages))), out


def test_page_ranks_equal_a_dense_solution(spark):
    # A cycle, a long chain, a page that all link to and that links to all, one that links to itself.
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("self", "self"), *[(f"n{i}", f"n{i + 1}") for i in range(30)]]
    links += [(f"n{i}", "hub") for i in range(0, 30, 2)] + [("hub", f"n{i}") for i in range(30)]
    rows = [*links, *links[:5], ("alone", None), (None, "a"), (None, None)]
    found = {r.page: r for r in page_ranks(spark.createDataFrame(rows, "source string, target string")).collect()}
    pages = sorted({p for link in rows for p in link if p})
    ranks, out = dense_ranks(set(links), pages)
    assert sorted(found) == pages and abs(sum(r.rank for r in found.values()) - 1) < 1e-9
    for page, rank, n in zip(pages, ranks, out):
        assert abs(found[page].rank / rank - 1) < 1e-4 and found[page].links_out == n
        assert found[page].links_in == sum(b == page for _, b in set(links))
    assert page_ranks(spark.createDataFrame([], "source string, target string")).count() == 0


def test_neighbours_of_copies_and_odd_vectors(spark):
    made = np.random.default_rng(5).normal(size=(60, 6))
    vectors = [*made.tolist(), *[made[0].tolist()] * 15, None, [], [0.0] * 6, [float("nan")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0],
               [1.0, 2.0], [2.0, 4.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(rows, "vec_id", "embedding", k=10).orderBy("vec_id", "rank").collect():
        found.setdefault(r.vec_id, []).append((r.neighbour_id, r.similarity))
    whole = np.array(vectors[:75])
    whole = whole / np.linalg.norm(whole, axis=1, keepdims=True)
    near = whole @ whole.T - 3 * np.eye(75)
    assert set(found) == {*range(75), 80, 81}
    for i in range(75):
        assert len({n for n, _ in found[i]}) == 10
        assert np.allclose([s for _, s in found[i]], np.sort(near[i])[::-1][:10], atol=1e-5)
    assert [n for n, _ in found[70]] == [0, *range(60, 69)] and found[80][0][0] == 81 and len(found[80]) == 1
