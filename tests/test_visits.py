"""Visits against a plain Python version and rows worked out by hand."""

import os
from collections import defaultdict
from datetime import timedelta

import pytest

from cartwheel.operators import visits
from cartwheel.operators.visits import infer_visits
from cartwheel.plans.tables import EventTables

MIDNIGHT = 12 * 60      # minutes from the base time of the made-up events to the next day


def test_visits_equal_a_plain_walk(spark, data_root):
    fact = EventTables.from_folder(spark, os.path.join(data_root, "sf0.001"), ("fact_events",)).fact
    users, sessions = defaultdict(list), defaultdict(int)
    for r in fact.collect():
        users[r.user_id].append(r)
        sessions[r.user_session] += 1
    expected = {}
    for user, events in users.items():
        visits = []
        for r in sorted(events, key=lambda r: r.event_time):
            if not visits or r.event_time - visits[-1][-1].event_time > timedelta(minutes=30):
                visits.append([])
            visits[-1].append(r)
        for i, visit in enumerate(visits, 1):
            names = {r.user_session for r in visit}
            bought = [r.price or 0 for r in visit if r.event_type == "purchase"]
            expected[user, i] = (visit[0].event_time, visit[-1].event_time, len(visit), len(bought), pytest.approx(sum(bought)), len(names),
                                 len(names) == 1 and sessions[visit[0].user_session] == len(visit))
    found = infer_visits(fact).collect()
    assert len(found) == len(expected)
    assert {(r.user_id, r.visit_no): (r.visit_start, r.visit_end, r.n_events, r.n_purchases, r.revenue, r.n_sessions, r.matches_session)
            for r in found} == expected
