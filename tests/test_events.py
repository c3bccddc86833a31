"""Property bags of entities: flattened, and replayed. All events are made up for the tests."""

import json
import random

from prizeflow.operators.events import current_properties, flatten_properties

SCHEMA = "event string, entity_type string, entity_id string, event_id string, properties string, event_time string, creation_time string"


def test_flattening_keeps_json_values(spark):
    rows = [("$set", "u", "1", "a", '{"s": "x y", "n": null, "o": {"k": [1, 2]}, "s": "last"}', "", ""), ("$set", "u", "1", "b", "[1]", "", ""), ("$set", "u", "1", "c", "{bad", "", "")]
    found = {(r.event_id, r.key): r.value for r in flatten_properties(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {("a", "s"): '"last"', ("a", "n"): "null", ("a", "o"): '{"k":[1,2]}'}


def replayed(rows):
    """The properties after applying all events one by one."""
    readable = lambda t: "" if t == "junk" else t
    state = {}
    for event, kind, entity, event_id, properties, at, created in sorted(set(rows), key=lambda r: (r[5], readable(r[6]), r[3] or "", r[0], r[4])):
        if event not in ("$set", "$unset", "$delete") or at == "junk":
            continue
        if event == "$delete":
            state = {k: v for k, v in state.items() if k[:2] != (kind, entity)}
            continue
        try:
            given = json.loads(properties)
        except ValueError:
            continue
        for key, value in given.items() if isinstance(given, dict) else ():
            state.pop((kind, entity, key), None)
            if event == "$set":
                state[kind, entity, key] = (json.dumps(value), at[:19].replace("T", " "))
    return state


def test_current_properties_equal_a_replay(spark):
    rng = random.Random(8)
    pick = rng.choice
    times = [f"2024-01-01T10:00:{s:02}.000Z" for s in range(12)] + ["junk"]
    bags = ['{"a": 1}', '{"a": "x", "b": null}', '{"b": 2, "c": 3}', "{}", "[1]", "{bad", '{"c": true}']
    rows = [(pick(["$set", "$set", "$set", "$unset", "$delete", "view"]), pick("uv"), pick("123"), pick([None, "e1", "e2"]), pick(bags), pick(times), pick(times)) for _ in range(300)]
    found = current_properties(spark.createDataFrame(rows + rows[:90], SCHEMA).repartition(5)).collect()
    assert {(r.entity_type, r.entity_id, r.key): (r.value, str(r.set_at)[:19]) for r in found} == replayed(rows) and found
