"""Reports without a fixed output: checked against the reports they are drawn from."""

import datetime as dt

import pytest

from cartwheel.operators import products, questions
from cartwheel.plans import jobs
from cartwheel.plans.tables import EventTables, input_table


def test_every_question_gets_one_answer(spark, sf001):
    q = input_table(spark, sf001, "analyst_questions")
    answered = jobs.answer_questions(spark, sf001)
    routed = {r["question_id"]: r["intent"] for r in questions.route_questions(q).collect()}
    rows = answered.collect()
    assert len(rows) == q.count() == len(routed)
    assert {r["question_id"]: r["intent"] for r in rows} == routed
    fixed = {"empty", "unsupported", "no_match"}
    assert all(r["headline"] for r in rows if r["intent"] in fixed)


def test_category_sample_is_distinct_present_codes(spark, sf001):
    raw_codes = {r[0] for r in jobs.union_event_files(spark, sf001).select("category_code").distinct().collect()
                 if r[0] is not None}
    sample = [r[0] for r in jobs.category_sample(spark, sf001).collect()]
    assert len(sample) == min(20, len(raw_codes)) == len(set(sample))
    assert set(sample) <= raw_codes


def test_route_handles_null_questions(spark):
    # made-up questions for the test
    df = spark.createDataFrame([(1, None), (2, "　"), (3, "FUNNEL?")], "question_id long, question string")
    got = {r[0]: r[1] for r in questions.route_questions(df).collect()}
    assert got == {1: "empty", 2: "empty", 3: "funnel_dropoff"}


def test_every_intent_has_an_answer_without_gaps(spark):
    """Also where the log holds one event only, so that most reports are empty."""
    from cartwheel.operators import questions
    from tests.events import event, raw_frame
    intents = {"empty", "no_match", *(name for name, _ in questions.INTENT_PATTERNS)}
    for rows in ([event("s", 1, "view")], [event("s", 1, "cart"), event("s", 1, "purchase", 5)]):
        found = questions.answers(EventTables(raw_frame(spark, rows))).collect()
        assert {r["intent"] for r in found} == intents and len(found) == len(intents)
        assert all(r["headline"] and r["caveat"] and "null" not in r["headline"] for r in found)
