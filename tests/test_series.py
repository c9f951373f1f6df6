"""Change points, lead and lag, and incidents against plain Python on small made-up series."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from voxtally.operators.anomalies import alert_transitions
from voxtally.operators.incidents import alert_runs
from voxtally.operators.series import cause_lead_lag, change_points, cut_days

DAY = dt.date(2026, 8, 1)


def enriched(spark, volumes: dict[tuple[str, str], list[int]]):
    """Feedback with the given numbers of rows per day for each product and cause."""
    rows = [(p, c, dt.datetime(2026, 8, 1, i % 24) + dt.timedelta(days=d)) for (p, c), counts in volumes.items() for d, n in enumerate(counts) for i in range(n)]
    return spark.createDataFrame(rows, "product string, root_cause string, created_at timestamp_ntz")


def cheapest(counts: list[int]) -> tuple[int, ...]:
    """The best cuts by trying every set of them."""
    days = len(counts)

    def cost(cuts: tuple[int, ...]) -> float:
        edges = [0, *cuts, days]
        sums = [(sum(counts[a:b]), b - a) for a, b in zip(edges, edges[1:])]
        return sum(-2 * s * math.log(s / n) for s, n in sums if s) + 3 * math.log(days) * len(cuts)

    every = [cuts for k in range(days) for cuts in itertools.combinations(range(1, days), k)]
    least = min(map(cost, every))
    return min((cuts for cuts in every if cost(cuts) <= least + 1e-6), key=lambda cuts: (len(cuts), cuts))


def test_cuts_equal_the_best_of_all_divisions():
    draw = np.random.default_rng(8)
    series = [[5] * 9, [0] * 6, [7], [0, 0, 0, 9, 9, 9], [9, 0, 9], [1, 1, 30, 30, 1, 1, 1], [40, 0, 0, 40, 0, 0, 40]]
    series += [np.repeat(draw.integers(0, 60, 3), 3).tolist() for _ in range(40)] + [draw.integers(0, 40, 9).tolist() for _ in range(40)]
    found = [tuple(cut_days(np.array(counts, float))) for counts in series]
    assert found == [cheapest(counts) for counts in series]
    assert len(set(map(len, found))) > 3


def test_planted_level_shift_is_dated(spark):
    level = [4, 5, 4, 5, 4, 5, 4, 5, 4, 5] + [25, 24, 25, 24, 25, 24]
    found = change_points(enriched(spark, {("p", "billing"): level, ("q", "billing"): [3] * 16, ("p", ""): [0] * 15 + [1]})).collect()
    assert [tuple(r) for r in found] == [("p", "billing", dt.date(2026, 8, 11), 4.5, 24.5)]
    assert change_points(enriched(spark, {})).count() == 0


def test_follower_three_days_later(spark):
    lead = [1, 7, 2, 9, 4, 4, 8, 1, 0, 5, 6, 3, 2, 9]
    follow = [2, 2, 2, *lead[:-3]]
    found = {(r.leader, r.follower, r.lag_days): r.correlation for r in cause_lead_lag(enriched(spark, {("p", "a"): lead, ("q", "b"): follow, ("q", "c"): [2] * 14})).collect()}
    assert len(found) == 7 * 3 * 2
    assert found["a", "b", 3] == pytest.approx(1)
    for lag in range(1, 8):
        assert found["a", "c", lag] is None and found["c", "a", lag] is None
        assert found["b", "a", lag] == pytest.approx(np.corrcoef(follow[:-lag], lead[lag:])[0, 1])


def test_two_days_give_all_pairs_without_correlation(spark):
    found = cause_lead_lag(enriched(spark, {("p", "a"): [1, 2], ("p", "b"): [2, 1]})).collect()
    assert len(found) == 14 and {r.correlation for r in found} == {None}
    assert cause_lead_lag(enriched(spark, {})).count() == 0


def history(spark, days: dict[int, str]):
    rows = [("billing", DAY + dt.timedelta(days=d), "ANOMALY - investigate" if f == "!" else "normal", 9, float(d)) for d, f in days.items()]
    return spark.createDataFrame([*rows, ("other", DAY + dt.timedelta(days=12), "normal", 1, 0.0)], "root_cause string, as_of_day date, flag string, n_last_48h long, z_score double")


def test_runs_end_on_normal_and_silent_days(spark):
    runs = alert_runs(history(spark, {1: "!", 2: "!", 3: ".", 4: "!", 6: "!", 7: "!"})).collect()
    assert sorted((r.first_day.day, r.last_day.day, r.peak_z) for r in runs) == [(2, 3, 2.0), (5, 5, 4.0), (7, 8, 7.0)]


def test_silence_switches_an_alert_off(spark):
    found = alert_transitions(history(spark, {1: ".", 2: "!", 3: "!", 6: "!", 7: ".", 9: ".", 12: "!"})).collect()
    assert sorted((r.as_of_day.day, (r.previous_flag or "-")[0], r.flag[0], r.n_last_48h) for r in found) == [
        (3, "n", "A", 9), (5, "A", "n", None), (7, "-", "A", 9), (8, "A", "n", 9), (13, "-", "A", 9)]
