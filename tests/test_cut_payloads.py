"""Flights recovered from payloads that were cut off."""

import json
import os
import tempfile

from aerotrace.functions.cut_payloads import whole_flights


def test_every_cut_of_a_payload_keeps_its_whole_flights():
    # An envelope made up for the test, with all kinds of values, and nested keys named like the list.
    flights = ['{"flight_id": 1, "airline": "\u00c5 \\"]}\\\\", "flights": [{"x": 1}]}', "null", "-1.5e+3", "{}", "true", '["a", {"b": []}]', '{"flight_id": 2, "current_location": {"latitude": 1.0}}']
    head = '{"source": {"flights": [{"no": 1}]}, "observed_at": "2025-03-01T00:00:30", "flights": ['
    payload = (head + ", ".join(flights) + '], "end": 0.5}').encode()
    ends, at = [], len(head.encode())
    for flight in flights:
        at += len(flight.encode())
        ends.append(at)
        at += 2
    for cut in range(1, len(payload)):
        envelope, positions = whole_flights(payload[:cut])
        assert positions == [i for i in (0, 3, 6) if ends[i] <= cut], payload[:cut]
        assert json.loads(envelope)["flights"] == [json.loads(flights[i]) for i in positions]
        assert json.loads(envelope)["observed_at"] == ("2025-03-01T00:00:30" if cut >= head.index(', "flights": [', 60) else None)
    assert whole_flights(payload) is None


def test_other_junk_gives_nothing():
    start = b'{"flights": [{"flight_id": 1}'
    junk = [b" oops", b",]", b"}", b",,", b', "a": 1', b", tru,", b", 01", b", \xff", b', "\xff"', b', "\n"', b', "\\x', b", nul1", b", 1.e", b", {1", b", {,", b', "\\\xc3', b", \xc3", b"]}", b"]} x", b", NaN"]
    assert [end for end in junk if whole_flights(start + end)] == []
    more = [b"", b" ", b",", b', "\xc3', b", -", b", 1.", b", 1e", b", 1.5E-", b", fals", b', "\\u00', b', "\\', b"]", b"], ", b'], "a', b'], "a" ', b'], "a": ']
    assert [end for end in more if not whole_flights(start + end)] == []
    assert [whole_flights(text) for text in (b"", b"  ", b"[{", b"null", b"{}")] == [None] * 5
