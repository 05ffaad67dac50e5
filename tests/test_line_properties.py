"""The alert-line parser against a plain left-to-right reading of the line format, on random lines."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterflow.operators import alerts as ops
from tests.rows import landed


def fields_by_hand(line: str) -> list[str | None]:
    """Split at commas outside double quotes (a quote toggles), then clean each field."""
    pieces, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            pieces.append("".join(current))
            current = []
        else:
            current.append(ch)
    pieces.append("".join(current))
    out = []
    for piece in pieces:
        text = piece.strip(" ")
        if len(text) >= 2 and text[0] == '"' and text[-1] == '"':
            text = text[1:-1].strip(" ").replace('""', '"')
        out.append(text or None)
    return out


lines = st.text(alphabet=['"', ",", " ", "\t", "a", "B", "é"], max_size=24)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines, min_size=1, max_size=25))
def test_quote_aware_fields_match_hand_parsing(spark, batch):
    # Random lines made up for the test; the time field is prepended so most parse.
    values = [f'"2024-01-01 00:00:0{i % 10}", {body}' for i, body in enumerate(batch)]
    parsed = ops.parse_alerts(landed(spark, [v.encode() for v in values])).orderBy("msg_offset").collect()
    for value, row in zip(values, parsed):
        expected = (fields_by_hand(value) + [None] * 4)[:4]
        assert [row.level, row.code, row.message] == expected[1:], value
        assert row.timestamp == dt.datetime(2024, 1, 1, 0, 0, int(value[19]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fields=st.lists(st.tuples(lines, lines, lines), min_size=1, max_size=10))
def test_encoded_lines_parse_back(spark, fields):
    # Random field values made up for the test, written as alerts and parsed back.
    rows = []
    for i, (level, code, message) in enumerate(fields):
        rows.append(f'"2024-01-01 00:00:{i:02d}", "{level.replace(chr(34), chr(34) * 2)}", '
                    f'"{code.replace(chr(34), chr(34) * 2)}", "{message.replace(chr(34), chr(34) * 2)}"')
    source = landed(spark, [r.encode() for r in rows])
    once = ops.parse_alerts(source, ()).orderBy("timestamp").collect()
    back = landed(spark, [r.value.encode() for r in ops.alert_lines(source).collect()])
    again = ops.parse_alerts(back, ()).orderBy("timestamp").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in once]
