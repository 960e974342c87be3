"""Chunked sessionisation equals a brute-force pass, including sessions across chunk edges.

The withdrawals are made up for the test: one hot client with thousands of rows and
a few small clients, with pauses of exactly 30 minutes placed on hour boundaries.
"""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from buffercast.operators.analytics import chunk_sessions, withdrawal_run_sessions

T0 = datetime(2025, 3, 10, 7, 50)


def brute_force(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (client, currency), g in pdf.sort_values("booked_at").groupby(["client_id", "currency"]):
        start = 0
        times = list(g["booked_at"])
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > timedelta(minutes=30):
                s = g.iloc[start:i]
                if len(s) >= 10:
                    out.append((client, currency, s["booked_at"].min(), s["booked_at"].max(),
                                len(s), float(s["withdrawal_amount_m"].fillna(0).sum()),
                                s["entity"].nunique()))
                start = i
    return pd.DataFrame(out, columns=["client_id", "currency", "session_start", "session_end",
                                      "n_withdrawals", "total_m", "n_entities"])


def test_sessions_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows, wid = [], 0
    t = T0
    for _ in range(3000):
        t += timedelta(seconds=int(rng.integers(1, 400)))
        if rng.random() < 0.01:
            t += timedelta(minutes=45)
        wid += 1
        rows.append((wid, t, f"LE{wid % 3}", "CHF", 1, float(rng.normal(1, 0.2))))
    # A pause of exactly 30 minutes that straddles an hour edge keeps one session.
    edge = datetime(2025, 3, 12, 8, 45)
    for k in range(12):
        wid += 1
        stamp = edge + timedelta(minutes=k) if k < 6 else edge + timedelta(minutes=29 + k)
        rows.append((wid, stamp, "LE1", "EUR", 2, None if k == 3 else 2.0))
    for k in range(9):
        wid += 1
        rows.append((wid, edge + timedelta(minutes=3 * k), "LE2", "EUR", 3, 1.0))
    pdf = pd.DataFrame(rows, columns=["withdrawal_id", "booked_at", "entity", "currency",
                                      "client_id", "withdrawal_amount_m"])
    df = spark.createDataFrame(pdf.astype({"withdrawal_amount_m": "float64"}),
                               "withdrawal_id bigint, booked_at timestamp, entity string, "
                               "currency string, client_id bigint, withdrawal_amount_m double")
    got = withdrawal_run_sessions(df).toPandas()
    want = brute_force(pdf)
    key = ["client_id", "currency", "session_start"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want) and len(want) > 5
    assert (got["n_withdrawals"].to_numpy() == want["n_withdrawals"].to_numpy()).all()
    assert (got["n_entities"].to_numpy() == want["n_entities"].to_numpy()).all()
    assert np.allclose(got["total_m"], want["total_m"])
    assert (pd.to_datetime(got["session_end"]).to_numpy()
            == pd.to_datetime(want["session_end"]).to_numpy()).all()
    eur = got[got["client_id"] == 2]
    assert len(eur) == 1 and int(eur["n_withdrawals"].iloc[0]) == 12
    assert (got["client_id"] != 3).all()


def test_top_clients_break_ties_by_client_id(spark):
    from buffercast.operators.analytics import top_clients_by_withdrawals
    # Made up for the test: one omnibus client and many equal-sized clients.
    rows = [(i, T0, "LE1", "USD", 999, 5.0) for i in range(2000)]
    rows += [(10_000 + c, T0, "LE1", "USD", c, 7.0) for c in range(30)]
    rows += [(20_000, T0, "LE1", "USD", 500, -3.0), (20_001, T0, "LE1", "USD", 500, None)]
    df = spark.createDataFrame(rows, "withdrawal_id bigint, booked_at timestamp, entity string, "
                                     "currency string, client_id bigint, "
                                     "withdrawal_amount_m double")
    got = [(r.rank, r.client_id, r.net_m, r.n_withdrawals)
           for r in top_clients_by_withdrawals(df).orderBy("rank").collect()]
    assert got[0] == (1, 999, 10000.0, 2000)
    assert [c for _, c, _, _ in got[1:]] == list(range(9))
    assert len(got) == 10


def test_only_one_row_per_chunk_is_put_in_order(spark):
    """A client that withdraws from 50 entities at once; the pause before the last chunk ends a session."""
    rows = [(1, "CHF", chunk, f"LE{e}", chunk * 100 + e, chunk * 100 + e) for chunk in (0, 1, 3) for e in range(50)]
    chunks = spark.createDataFrame(rows, "client_id long, currency string, chunk long, entity string, t0 long, t1 long")
    assert sorted(r[2:] for r in chunk_sessions(chunks, 100).collect()) == [(0, 0), (1, 0), (3, 3)]
