"""A fact that is written once for several reports keeps sessions together."""
from cartwheel.plans.tables import EventTables
from tests.events import event, raw_frame
from tests.test_plans import plan_of

# Made up for the tests: a copy, a session of two users over midnight, a shared user, prices 0.0 and -0.0, and an empty session id.
ROWS = [event("a", 1, "view"), event("a", 1, "view"), event("a", 1, "cart", 5), event("a", 2, "view", 800, user=2),
        event("b", 2, "view", 1, user=2, price=0.0), event("b", 2, "view", 1, user=2, price=-0.0),
        event("b", 2, "purchase", 900, user=2), event("", 3, "view", 3, user=3, brand=None, code="")]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_what_is_grouped_by_session_needs_no_shuffle_of_its_own(spark):
    shared = EventTables(raw_frame(spark, ROWS), write_once=("fact_events",))
    for table in (shared.sessions, shared.pairs):
        assert "Exchange" not in plan_of(table)
