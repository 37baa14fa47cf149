"""Document rules: equivalence, projection, merge, emptiness and redaction."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import strategies as st
from strata.functions.udfs import  PERSON_REDACTIONS, _parse_feed_line

EQUIVALENCE = [
    ('{"a":1,"b":[2,1]}', '{"b":[1,2],"a":1}', True),
    ('{"a":[{"x":[2,1]},{"x":[3]}]}', '{"a":[{"x":[3]},{"x":[1,2]}]}', True),
    ('{"a":[1,1]}', '{"a":[1]}', False),
    ('{"a":1}', '{"a":1.0}', True),
    ('{"a":1e2}', '{"a":100}', True),
    ('{"a":1}', '{"a":"1"}', False),
    ('{"a":[]}', '{"a":null}', True),
    ('{"a":{}}', '{"a":[]}', True),
    ('{"a":{"b":{}}}', '{"a":null}', False),
    ('{"k":1,"a":null}', '{"k":1}', False),
    ('{"a":[{},true]}', '{"a":[null,true]}', True),
    ('{"a":true}', '{"a":1}', False),
    ('{"a":"x\\u00e9"}', '{"a":"xé"}', True),
]


PROJECTION = [
    ('{"a":{"x":1,"y":null},"b":2}', ["/a"], {"a": {"x": 1, "y": None}}),
    ('{"a":null,"b":2}', ["/a", "/b"], {"b": 2}),
    ('{"a":{"y":1}}', ["/a/x"], {"a": {}}),
    ('{"a":[{"x":1,"y":2},{"y":3},7,null]}', ["/a/x"], {"a": [{"x": 1}, {}]}),
    ('{"a":[[{"x":1}],[5]]}', ["/a/x"], {"a": [[{"x": 1}], []]}),
    ('{"a":5}', ["/a/x"], {}),
    ('{"a":{"x":1,"y":2}}', ["/a", "/a/x"], {"a": {"x": 1}}),
    ('{"a":{"x":1,"y":2}}', ["/a/x", "/a"], {"a": {"x": 1}}),
    ('{"a":1}', ["/a", "/a"], {"a": 1}),
    ('{"A":1,"a":2}', ["a"], {"a": 2}),
]


MERGE = [
    ({"a": {"x": 1}, "b": 1}, {"a": {"y": 2}}, {"a": {"x": 1, "y": 2}, "b": 1}),
    ({"a": [1, 2]}, {"a": [3]}, {"a": [3]}),
    ({"a": {"x": 1}}, {"a": None}, {"a": None}),
    ({"a": {}}, {"a": {}}, {"a": {}}),
]


def test_redaction_looks_through_arrays():
    # Made-up sensitive values for the test.
    line = json.dumps({"type": "record", "data": {
        "personid": "U1",
        "personBasic": [{"ssn": "000-00-0000", "names": []}, [{"sexualOrientation": "x", "k": 1}]],
        "studentInfo": {"finAid": {"amount": 1}, "finAidReceived": None, "gpa": 3.5},
        "other": {"ssn": "kept"},
    }})
    reason, pid, data, redacted, fp, sensitive = _parse_feed_line(line, PERSON_REDACTIONS)
    assert reason is None and pid == "U1"
    assert json.loads(redacted) == {
        "personid": "U1", "personBasic": [{"names": []}, [{"k": 1}]],
        "studentInfo": {"gpa": 3.5}, "other": {"ssn": "kept"},
    }
    assert sorted(sensitive) == sorted([
        "personBasic/ssn", "personBasic/sexualOrientation", "studentInfo/finAid", "studentInfo/finAidReceived"])
    assert json.loads(data)["personBasic"][0]["ssn"] == "000-00-0000"


@pytest.mark.parametrize("line,reason", [
    ("", "blank"), ("   \t", "blank"), ('{"type":"record","data":{"personid":"U1"', "malformed"),
    ('[1,2]', "not_record"), ('{"type":"RECORD","data":{"personid":"U1"}}', "not_record"),
    ('{"type":"progress"}', "not_record"), ('{"type":"record","data":{"personid":""}}', "no_id"),
    ('{"type":"record","data":{"personid":7}}', "no_id"), ('{"type":"record","data":[]}', "no_id"),
    ('{"type":"record","data":{"personid":"  "}}', None),
    ('{"type":"other","type":"record","data":{"personid":"U1"}}', None),
])
def test_feed_line_reasons(line, reason):
    assert _parse_feed_line(line, PERSON_REDACTIONS)[0] == reason


def test_raw_data_text_is_kept():
    line = '{"type": "record", "data": {"personid": "U1", "x": 16.0}}'
    assert _parse_feed_line(line, PERSON_REDACTIONS)[2] == '{"personid": "U1", "x": 16.0}'


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-5, 5) | st.text(max_size=3),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=3), inner, max_size=4),
    max_leaves=20,
)


def _shuffle(value, rng):
    if isinstance(value, list):
        items = [_shuffle(v, rng) for v in value]
        rng.shuffle(items)
        return items
    if isinstance(value, dict):
        keys = list(value)
        rng.shuffle(keys)
        return {k: _shuffle(value[k], rng) for k in keys}
    return value
