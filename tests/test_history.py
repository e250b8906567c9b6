"""Change history, profiles merged from deliveries, and matching without a key, on made-up rows and the order table."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from dqengine.operators import matching
from dqengine.operators.growing_profile import PERCENTILES, profile_deliveries, profile_so_far
from dqengine.operators.history import add_versions, change_history
from dqengine.operators.matching import match_rows
from dqengine.plans import history
from tests.compare import assert_same

DAY = [dt.datetime(2024, 1, d) for d in range(1, 31)]


def test_order_history_matches_reference_sql(spark, sf001):
    assert_same(history.order_history(spark, sf001), history.ORDER_HISTORY_SQL, sf001)


def test_late_versions_find_their_place(spark):
    schema = "id string, at timestamp, state string, price double"
    rows = [("a", DAY[1], "new", 1.0), ("a", DAY[2], "new", 1.0), ("a", DAY[5], "new", 1.0), ("a", DAY[5], "new", 1.0),
            ("b", DAY[1], None, None), ("b", DAY[2], None, None), ("c", DAY[1], "new", 2.0)]
    late = [("a", DAY[3], "sent", 1.5), ("b", DAY[4], None, 3.0), ("d", DAY[4], "new", None)]
    first = change_history(spark.createDataFrame(rows, schema), "id", "at", ["state", "price"])
    assert {(r.id, r.version_no, r.deliveries) for r in first.collect()} == {("a", 1, 3), ("b", 1, 2), ("c", 1, 1)}

    both = add_versions(first, spark.createDataFrame(late, schema), "id", "at", ["state", "price"])
    found = {(r.id, r.version_no): (r.valid_from, r.valid_to, r.deliveries, r.changed, r.state, r.price) for r in both.collect()}
    assert found == {
        ("a", 1): (DAY[1], DAY[3], 2, [], "new", 1.0), ("a", 2): (DAY[3], DAY[5], 1, ["price", "state"], "sent", 1.5),
        ("a", 3): (DAY[5], None, 1, ["price", "state"], "new", 1.0), ("b", 1): (DAY[1], DAY[4], 2, [], None, None),
        ("b", 2): (DAY[4], None, 1, ["price"], None, 3.0), ("c", 1): (DAY[1], None, 1, [], "new", 2.0), ("d", 1): (DAY[4], None, 1, [], "new", None)}
    again = add_versions(both, spark.createDataFrame(late + rows, schema), "id", "at", ["state", "price"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, both.collect()))


def test_merged_profiles_describe_all_rows_so_far(spark):
    rng = random.Random(2)
    rows = []
    for n, file in enumerate(["f2", "f1", "f3", "f4"]):
        for i in range([40, 3000, 1, 2000][n]):
            common = rng.choice(["often", None, f"rare {rng.randrange(3000)}"])
            rows.append((file, DAY[n], common, rng.choice([None, rng.gauss(n, 10)]), None, f"{file}-{i}"))
    table = spark.createDataFrame(rows, "file string, at timestamp, word string, size double, nothing double, id string")
    found = {(r.delivery, r.column_name): r for r in profile_so_far(profile_deliveries(table, "file", "at")).collect()}
    assert len(found) == 4 * 6
    for n, file in enumerate(["f2", "f1", "f3", "f4"]):
        so_far = [r for r in rows if r[1] <= DAY[n]]
        for i, name in enumerate(table.columns):
            values = [r[i] for r in so_far if r[i] is not None]
            got = found[file, name]
            assert (got.delivery_no, got.row_count, got.non_null) == (n + 1, len(so_far), len(values))
            assert abs(got.distinct_count - len(set(values))) <= max(1, 0.1 * len(set(values)))
            if name in ("file", "word", "id"):
                counts = Counter(values)
                assert counts[got.top_value] >= max(counts.values()) - 0.01 * len(values)
            else:
                assert got.top_value is None
            if name != "size":
                assert got.min is None and got.median is None
                continue
            assert (got.min, got.max) == (min(values), max(values))
            for p, share in PERCENTILES.items():
                assert abs(sorted(values).index(got[p]) + 1 - share * len(values)) <= 0.01 * len(values) + 1


def test_rows_without_a_key_find_their_changed_versions(spark):
    rng = random.Random(4)
    names = [f"c{i}" for i in range(10)]
    schema = "id string, " + ", ".join(f"{c} {'int' if i % 2 else 'string'}" for i, c in enumerate(names))
    before = {f"r{n}": [rng.choice([None, rng.randrange(60)]) if i % 2 else rng.choice([None, f"v{rng.randrange(60)}"]) for i in range(10)] for n in range(600)}
    for n in range(100, 140):
        before[f"r{n}"] = before["r100"]
    after = {}
    for n, (label, row) in enumerate(before.items()):
        edited = list(row)
        if n % 3 == 0 and not 100 <= n < 140:
            for i in rng.sample(range(10), 1 + n % 2):
                edited[i] = 99 if i % 2 else "edited"
        after[label] = edited
    del after["r120"], before["r1"]

    def table(rows):
        listed = [(k, *v) for k, v in rows.items()]
        rng.shuffle(listed)
        return spark.createDataFrame(listed, schema)

    pairs = match_rows(table(before), table(after), "id", names).collect()
    assert Counter(r.label_before for r in pairs if r.label_before) == Counter(before.keys())
    assert Counter(r.label_after for r in pairs if r.label_after) == Counter(after.keys())
    for r in pairs:
        if r.label_before is None or r.label_after is None:
            assert r.changed is None
        else:
            assert r.changed == [c for c, b, a in zip(names, before[r.label_before], after[r.label_after], strict=True) if b != a] and len(r.changed) <= 5
    contents = [Counter(map(tuple, rows.values())) for rows in (before, after)]
    assert sum(r.changed == [] for r in pairs) == sum((contents[0] & contents[1]).values())
    edited = [k for k in before if k in after and before[k] != after[k]]
    itself = {r.label_before for r in pairs if r.label_before == r.label_after}
    assert sum(k in itself for k in edited) >= 0.95 * len(edited)

    empty = table(before).limit(0)
    assert match_rows(empty, empty, "id", names).isEmpty()
    assert {(r.label_before, r.changed) for r in match_rows(empty, table(after), "id", names).collect()} == {(None, None)}


def test_contents_that_stand_once_are_paired_without_numbers(spark, monkeypatch):
    numbered = []
    monkeypatch.setattr(matching, "_numbered", lambda rows, number=matching._numbered: numbered.append(rows.count()) or number(rows))
    before = [("a", "x", 1), ("b", "y", 2), ("c", None, 3), ("d", "z", 4), ("e", "z", 4)]
    after = [("f", "x", 1), ("g", "y", 2), ("h", None, 3), ("i", "z", 4), ("j", "z", 4)]
    tables = [spark.createDataFrame(rows, "id string, text string, number long") for rows in (before, after)]
    pairs = {(r.label_before, r.label_after) for r in match_rows(*tables, "id", ["text", "number"]).collect()}
    assert {("a", "f"), ("b", "g"), ("c", "h")} < pairs and len(pairs) == 5
    assert numbered == [4]
