"""Markov removal effects against a direct construction from per-visitor paths."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import data_root
from touchline import jobs


def absorption_probability(counts, removed=None, rounds=2000):
    """Probability of conversion from 'start', by walking all paths step by step."""
    out = {}
    for (a, _), n in counts.items():
        out[a] = out.get(a, 0) + n
    here, converted = {"start": 1.0}, 0.0
    for _ in range(rounds):
        after = {}
        for (a, b), n in counts.items():
            if a != removed and a in here:
                after[b] = after.get(b, 0.0) + here[a] * n / out[a]
        converted += after.pop("conversion", 0.0)
        after.pop("null", None)
        here = after
    return converted


PAID = "('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')"


def _paths(data_dir: str) -> list[tuple[list[str], bool]]:
    con = duckdb.connect()
    for t in ("sessions", "leads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    rows = con.execute(
        f"""
        WITH t AS (SELECT DISTINCT * FROM sessions WHERE medium IN {PAID} AND visit_date IS NOT NULL)
        SELECT visitor_id,
               list(concat_ws('/', coalesce(source, '(none)'), coalesce(medium, '(none)'))
                    ORDER BY visit_date, concat_ws('/', coalesce(source, '(none)'), coalesce(medium, '(none)'))) AS chans,
               EXISTS (SELECT 1 FROM leads AS l WHERE l.visitor_id = t.visitor_id AND l.status_id = 142) AS won
        FROM t GROUP BY visitor_id
        """
    ).fetchall()
    out = []
    for _, chans, won in rows:
        merged = [c for i, c in enumerate(chans) if i == 0 or chans[i - 1] != c]
        out.append((merged, won))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_markov_matches_direct_chain(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    counts: dict[tuple[str, str], int] = {}
    for merged, won in _paths(data_dir):
        states = ["start", *merged, "conversion" if won else "null"]
        for a, b in zip(states, states[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    base = absorption_probability(counts)
    channels = sorted({s for p in counts for s in p} - {"start", "conversion", "null"})
    effects = {c: 1 - absorption_probability(counts, c) / base for c in channels}
    got = {r["channel"]: (r["removal_effect"], r["share"]) for r in jobs.markov_attribution(spark, data_dir).collect()}
    assert set(got) == set(effects)
    total = sum(effects.values())
    for c, e in effects.items():
        assert got[c][0] == pytest.approx(e, rel=1e-9, abs=1e-12)
        assert got[c][1] == pytest.approx(e / total, rel=1e-9, abs=1e-12)
