"""Rises in withdrawals, against the detector run bucket by bucket over made-up amounts."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from buffercast.operators import change_points

T0 = datetime(2025, 3, 5, 22)


def rises(amounts):
    """(changed_from, detected_at, ended_at, peak, excess) of one series, {time: amount} on every bucket."""
    alike = defaultdict(list)
    for t, amount in amounts.items():
        alike[t.hour, t.weekday() > 4].append(amount)
    above = {t: a - sum(alike[t.hour, t.weekday() > 4]) / len(alike[t.hour, t.weekday() > 4]) for t, a in amounts.items()}
    spread = math.sqrt(sum(d * d for d in above.values()) / len(above))
    found, run, score = [], [], 0.0
    for t, d in [*above.items(), (None, -math.inf)]:
        score = max(0.0, score + d / spread - 0.5)
        if score > 0:
            run.append((t, d, score))
        elif run:
            if max(s for *_, s in run) > 5:
                found.append((run[0][0], next(t for t, _, s in run if s > 5), run[-1][0],
                              max(s for *_, s in run), sum(d for _, d, _ in run)))
            run = []
    return found


def series(seed, days):
    """Amounts with some slow runs, a few of them over midnight."""
    rng = random.Random(seed)
    amounts, extra = {}, 0
    for i in range(96 * days):
        if rng.random() < 0.01:
            extra = rng.choice([0, 0, 2, 5])
        amounts[T0 + timedelta(minutes=15 * i)] = rng.expovariate(1) + extra
    return amounts


@pytest.mark.parametrize("factor", [1.0, 2.0])
def test_days_apart_give_the_rises_of_one_pass(spark, factor):
    made = {f"LE{i}": series(i, days) for i, days in enumerate((1, 9, 30, 21, 14, 28))}
    rows = [(t, entity, "CHF", a * factor) for entity, amounts in made.items() for t, a in amounts.items()]
    rows += [(T0 + timedelta(days=i), "LE_FLAT", "CHF", 0.0) for i in range(3)]
    totals = spark.createDataFrame(rows, "timestamp timestamp, entity string, currency string, withdrawal_amount_m double")
    got = defaultdict(list)
    for r in change_points.outflow_change_points(totals).orderBy("changed_from").collect():
        got[r.entity].append((r.changed_from, r.detected_at, r.ended_at, r.peak_score, r.excess_m))
    want = {entity: found for entity, amounts in made.items() if (found := rises(amounts))}
    assert sum(map(len, want.values())) > 10 and set(got) == set(want)
    for entity, found in want.items():
        assert [r[:3] for r in got[entity]] == [r[:3] for r in found]
        assert [r[3] for r in got[entity]] == pytest.approx([r[3] for r in found])
        assert [r[4] for r in got[entity]] == pytest.approx([r[4] * factor for r in found])
