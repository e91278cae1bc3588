"""Hand-worked cases of bursts, spreading news, circles, similar numbers and joined sources; all rows are made up."""

import datetime as dt
import json

import pytest

from callweave.operators import circles, similarity
from callweave.operators.circles import circle_labels
from callweave.operators.distances import earliest_times, hops_from
from callweave.operators.similarity import similar_sets
from callweave.plans import documents, reports, sources_compared
from callweave.plans.call_patterns import busiest_windows
from callweave.session import cut_lineage
from callweave.streaming.reports import current_reports, damaged_deliveries, ingest_deliveries
from callweave.streaming.topics import parse_call_events

DAY = dt.datetime(2017, 2, 3)
at = lambda minutes: DAY + dt.timedelta(minutes=minutes)


def test_bursts_cross_hours_and_midnight(spark):
    calls = [(1, 5, at(-30)), (1, 6, at(-10)), (1, 6, at(5)), (1, 7, at(29.9)), (1, 8, at(30)), (1, 8, at(30)), (1, 9, at(89)),
             (2, 2, at(0)), (3, 4, at(0)), (3, 5, at(60))]
    got = busiest_windows(spark.createDataFrame(calls, "src long, dst long, ts timestamp_ntz")).collect()
    # Number 1 calls 5, 6 and 7 from -30 on, and 6, 7 and 8 from -10 on: the earlier start counts.
    assert sorted(map(tuple, got)) == [(1, 3, at(-30)), (2, 1, at(0)), (3, 1, at(0))]
    wide = busiest_windows(spark.createDataFrame(calls, "src long, dst long, ts timestamp_ntz"), minutes=120).collect()
    assert sorted(map(tuple, wide)) == [(1, 5, at(-30)), (2, 1, at(0)), (3, 2, at(0))]


def test_news_needs_an_earlier_call(spark):
    calls = [(1, 2, at(5)), (2, 3, at(5)), (3, 2, at(9)), (3, 4, at(8)), (4, 5, at(9)), (1, 4, at(20)), (6, 7, at(1))]
    seeds = spark.createDataFrame([(1, at(0))], "id long, at timestamp_ntz")
    got = earliest_times(spark.createDataFrame(calls, "a long, b long, ts timestamp_ntz"), seeds).collect()
    assert sorted(map(tuple, got)) == [(1, at(0)), (2, at(5)), (3, at(9)), (4, at(20))]


def test_distances_along_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(3, 3), (50, 51)], "src long, dst long")
    seeds = spark.createDataFrame([(0,), (8,)], "seed long")
    got = sorted(map(tuple, hops_from(edges, seeds).collect()))
    assert got == sorted([(s, i, abs(i - s)) for s in (0, 8) for i in range(10)])
    assert hops_from(edges, seeds.limit(0)).count() == 0


def test_circles_split_at_a_bridge(spark):
    clique = lambda first: [(a, b) for a in range(first, first + 5) for b in range(a + 1, first + 5)]
    edges = spark.createDataFrame(clique(10) + clique(20) + [(14, 20), (20, 14), (7, 7)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in [*range(10, 15), *range(20, 25), 7]], "id long")
    got = dict(map(tuple, circle_labels(edges, vertices).collect()))
    assert got == {7: 7} | {i: 10 for i in range(10, 15)} | {i: 20 for i in range(20, 25)}


@pytest.mark.parametrize("min_common,min_similarity", [(1, 0.3), (3, 0.5), (2, 0.8), (5, 0.1)])
def test_similar_sets_match_all_pairs(spark, min_common, min_similarity):
    sets = {i: {1, 2} | {3 + (i * k) % 23 for k in range(i % 9)} for i in range(70)} | {100: set(range(40))}
    rows = spark.createDataFrame([(i, m) for i, s in sets.items() for m in s], "id long, member long")
    expected = [(a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a in sets for b in sets if a < b]
    expected = [r for r in expected if r[2] >= min_common and r[3] >= min_similarity]
    assert sorted(map(tuple, similar_sets(rows, min_common, min_similarity).collect())) == sorted(expected)


def test_similar_sets_ignore_null_ids_and_members(spark):
    rows = [(i, m) for i in (1, 2) for m in range(4)] + [(2, 9)]
    empty = [(None, 0), (None, 1), (None, 2), (None, None), (1, None), (3, None)]
    of = lambda some: [*map(tuple, similar_sets(spark.createDataFrame(some, "id long, member long"), 3, 0.5).collect())]
    assert of(rows + empty) == of(rows) == [(1, 2, 4, 0.8)]
    assert of(empty) == of([]) == []


def test_contact_book_entries_need_owner_and_phone(spark):
    books = [json.dumps({"owner": "1", "contacts": [{"phone": "2", "name": "a"}, {"phone": "2"}, {"name": "b"}, {"phone": "2", "name": "a"}]}),
             json.dumps({"contacts": [{"phone": "3"}]}), json.dumps({"owner": "4"}), '{"owner": "5", "contacts": [{"phone": "6"}', "[]"]
    docs = spark.createDataFrame([("contact_book", b) for b in books] + [("device", books[0])], "collection string, body string")
    got = sources_compared.contact_book_entries(docs).collect()
    assert sorted(map(repr, map(tuple, got))) == ["('1', '2', 'a')", "('1', '2', None)"]


@pytest.mark.parametrize("tail,readable", [("", True), (" junk", False), (' {"a": 1}', False), ("\n", True)])
def test_every_job_takes_whole_json_with_repeated_names(spark, tail, readable):
    """The repeated name is valid; what follows the value is not."""
    body = '{"call_id": 1, "call_id": 7, "cell_phone": "138", "code": 3, "phone": "138", "x": null, "x": null}' + tail
    events = spark.createDataFrame([("t", 0, 0, body.encode())], "topic string, `partition` int, `offset` long, value binary")
    good, bad = parse_call_events(events)
    assert [r["call_id"] for r in good.collect()] == ([7] if readable else []) and bad.count() == (not readable)
    rows = spark.createDataFrame([("r", DAY, body)], "report_id string, received_ts timestamp_ntz, body string")
    assert [r["r"]["code"] for r in reports.parsed_reports(rows, reports.report_schema("_id", envelope=True)).collect()] == [3] * readable
    assert reports.quarantined_reports(rows).count() == (not readable)
    docs = spark.createDataFrame([("user_profile", "d", body)], "collection string, doc_id string, body string")
    assert documents.typed_profiles(docs).first()["phone"] == ("138" if readable else None)
    assert documents.documents_to_json(docs).first()["document"]


def test_report_ingest_restarts_and_ignores_order(spark, scratch):
    rows = [("a", at(3), '{"v": 2}'), ("a", at(1), '{"v": 1}'), ("a", at(9), "{"), ("a", at(3), '{"v": 1}'), ("b", at(2), ""), ("c", at(5), "{} {}")]
    late = [("b", at(1), "[]"), ("a", at(2), '{"v": 9}')]
    schema = "report_id string, received_ts timestamp_ntz, body string"
    for part in (rows, late, []):
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        ingest_deliveries(spark.readStream.schema(schema).parquet(f"{scratch}/in"), f"{scratch}/out")
    assert sorted(map(tuple, current_reports(spark, f"{scratch}/out").collect())) == [
        ("a", 5, 1, at(1), at(3), '{"v": 2}'), ("b", 2, 1, at(1), at(1), "[]"), ("c", 1, 1, at(5), None, None)]
    assert sorted(r["body"] for r in damaged_deliveries(spark, f"{scratch}/out").collect()) == ["", "{", "{} {}"]


@pytest.mark.parametrize("max_rounds", [9, 10])
def test_circles_that_take_turns_end_early(spark, monkeypatch, max_rounds):
    """Two sides that call only each other swap their labels in every round."""
    left, right = [1, 5, 6, 7], [2, 3, 4]
    near = {**{a: [a, *right] for a in left}, **{b: [b, *left] for b in right}}
    expected = {i: i for i in near}
    for _ in range(max_rounds):
        votes = {i: [expected[k] for k in near[i]] for i in near}
        expected = {i: min(v, key=lambda x: (-v.count(x), x)) for i, v in votes.items()}
    stored = []
    monkeypatch.setattr(circles, "cut_lineage", lambda df: (stored.append(df), cut_lineage(df))[1])
    edges = spark.createDataFrame([(a, b) for a in left for b in right], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in near], "id bigint")
    assert dict(map(tuple, circle_labels(edges, vertices, max_rounds).collect())) == expected
    assert len(set(expected.values())) == 2 and len(stored) < 7


@pytest.mark.parametrize("most,rows", [
    # 60 sets share the last five of ten members, a third of all that two of them hold.
    (0, [(i, m) for i in range(60) for m in [*range(1000 + 5 * i, 1005 + 5 * i), *range(5)]]),
    # Lines over a grid of 11 by 11 points: two share one point at most, and 2420 pairs share an early one.
    (24, [(11 * slope + start, 11 * x + (slope * x + start) % 11) for slope in range(11) for start in range(11) for x in range(11)])])
def test_sets_that_share_too_little_are_no_candidates(spark, monkeypatch, most, rows):
    candidates = []

    def stored(df):
        df = cut_lineage(df)
        if df.columns[:2] == ["a", "b"]:
            candidates.append(df.count())
        return df

    monkeypatch.setattr(similarity, "cut_lineage", stored)
    assert similar_sets(spark.createDataFrame(rows, "id bigint, member bigint"), 3, 0.5).count() == 0
    assert len(candidates) == 1 and candidates[0] <= most
