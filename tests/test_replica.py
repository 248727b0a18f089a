"""The replicated activities table against changes applied one by one, on made-up events."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from sluice.plans import replica
from sluice.sinks.landing import fresh_folder
from sluice.sinks.replica import ReplicatedTable
from sluice.sources.archive import Archive
from tests.archive_builder import T0, build, page

HOUR = dt.timedelta(hours=1)


def _event(number, published, changed, activity, action, data, lead="lead_f"):
    text = data if data is None or isinstance(data, str) else json.dumps(data)
    return (number, "org_a", T0 + published * HOUR, T0 + changed * HOUR, "activity", activity, lead, action, text)


def _fetched(number, hour, *records):
    return (number, 1, "lead_a", 0, 1, 200, None, page(list(records)), T0 + hour * HOUR)


def _one_by_one(responses, events):
    """What the table has to hold, by applying each change in order."""
    received, now = {}, {}
    for r in sorted(responses, key=lambda r: (r[8], r[0])):
        for record in json.loads(r[7])["data"]:
            received[record["id"]] = r[8]
            now[record["id"]] = {"lead_id": r[2], **record}
    once = {}
    for e in events:
        key = (e[1], *e[3:])
        once[key] = min(e, once.get(key, e), key=lambda e: e[0])
    for number, _, _, changed, _, key, lead, action, data in sorted(once.values(), key=lambda e: (e[3], e[0])):
        if key in received and changed <= received[key]:
            continue
        if action == "deleted":
            now.pop(key, None)
            continue
        data = json.loads(data) if data and data.strip().startswith("{") else None
        if data is not None and action == "created":
            now[key] = {"lead_id": lead, **data}
        elif data is not None and key in now:
            now[key] |= data
    return now


def _current(table):
    rows = table.read().collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: json.loads(r.record) for r in rows}


def test_each_kind_of_change(spark):
    responses = [_fetched(1, 0, {"id": "a", "note": "x"}, {"id": "b", "n": 1.5}, {"id": "gone"}), _fetched(2, 5, {"id": "b", "n": 2})]
    events = [
        _event(1, 1, 1, "a", "updated", {"note": None, "lead_id": "lead_b", "Note": "own key", "": [1]}),
        _event(2, 4, 4, "b", "updated", {"n": 9}),  # Received later, so already in the record.
        _event(3, 6, 6, "gone", "deleted", None),
        _event(4, 7, 7, "gone", "updated", {"n": 1}),
        _event(5, 8, 8, "new", "created", " {\"id\": \"new\"}\n"),
        _event(6, 9, 9, "new", "updated", "[1]"),
        _event(7, 9, 9, "new", "created", "not json"),
        _event(8, 9, 9, "never", "updated", {"n": 1}),
    ]
    folder = build(spark, activity_responses=responses, event_feed=events)
    got = {r.id: r for r in replica.replicate_activities(spark, folder).collect()}
    assert {k: json.loads(r.record) for k, r in got.items()} == {
        "a": {"id": "a", "note": None, "lead_id": "lead_b", "Note": "own key", "": [1]},
        "b": {"id": "b", "n": 2, "lead_id": "lead_a"},
        "new": {"id": "new", "lead_id": "lead_f"},
    } == _one_by_one(responses, events)
    assert got["a"].lead_id == "lead_b" and got["new"].status is None


def test_late_repeated_and_tied_changes(spark):
    rng = random.Random(5)
    events = []
    for number in range(400):
        changed, key = rng.randrange(12), rng.choice("abcdefgh")
        action = rng.choice(["updated"] * 5 + ["created", "deleted"])
        data = None if action == "deleted" else {rng.choice("xyz"): rng.randrange(3)}
        events.append(_event(number, changed + rng.choice([0, 0, 40]), changed, key, action, data))
    events += [_event(1000 + e[0], 90, 0, *e[5:6], *e[7:])[:3] + e[3:] for e in rng.sample(events, 150)]
    responses = [_fetched(1, 3, {"id": "a"}, {"id": "b", "x": 7})]
    a = Archive(spark, build(spark, activity_responses=responses, event_feed=events))
    table = ReplicatedTable(spark, fresh_folder(spark, "test"))
    replica.follow(table, a, days=1)
    want = _one_by_one(responses, events)
    assert _current(table) == want and want
    table.apply(replica.feed_changes(a.events), table.reaches())
    table.fold()
    assert _current(table) == want


def test_goes_on_after_a_stop(spark, monkeypatch):
    events = [_event(n, 24 * n, 24 * n, f"a{n}", "created", {"id": f"a{n}"}) for n in range(4)]
    a = Archive(spark, build(spark, event_feed=events))
    root = fresh_folder(spark, "test")
    applied, add = [], ReplicatedTable.apply

    def stop_at_third(table, changes, reaches):
        if len(applied) == 2:
            changes.write.parquet(f"{root}/changes/unfinished")
            raise InterruptedError
        applied.append(reaches)
        add(table, changes, reaches)

    with monkeypatch.context() as m:
        m.setattr(ReplicatedTable, "apply", stop_at_third)
        with pytest.raises(InterruptedError):
            replica.follow(ReplicatedTable(spark, root), a, days=1)
    table = ReplicatedTable(spark, root)
    assert table.reaches() == applied[-1] and len(_current(table)) < 4
    replica.follow(table, a, days=1)
    assert sorted(_current(table)) == ["a0", "a1", "a2", "a3"]


def test_empty_tables(spark):
    assert replica.replicate_activities(spark, build(spark)).collect() == []
