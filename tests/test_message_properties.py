"""The reading-message decoder against Python's own JSON reading of the same rules, on random messages."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterflow.operators.messages import decode_readings
from tests.rows import landed

FIELDS = ["num_pce", "arf_type_releve", "date_debut_consommation", "date_fin_consommation",
          "volume_brut", "volume_converti", "energie"]
NUMBERS = {"arf_type_releve", "volume_brut", "volume_converti", "energie"}
DATES = {"date_debut_consommation", "date_fin_consommation"}
DATE_SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z")


def parse_date(value) -> dt.datetime | None:
    if not (isinstance(value, str) and DATE_SHAPE.fullmatch(value)):
        return None
    try:
        return dt.datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return None


def decoded_by_hand(raw: bytes | None) -> tuple:
    try:
        doc = json.loads(raw.decode("utf-8"))
    except (AttributeError, UnicodeDecodeError, ValueError):
        return (None,) * 7
    if not isinstance(doc, dict):
        return (None,) * 7
    out = []
    for name in FIELDS:
        value = doc.get(name)
        if name in NUMBERS:
            ok = isinstance(value, (int, float)) and not isinstance(value, bool)
            out.append(float(value) if ok else None)
        elif name in DATES:
            out.append(parse_date(value))
        else:
            out.append(value if isinstance(value, str) else None)
    return tuple(out)


scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-10**12, max_value=10**12),
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
    st.text(alphabet="0123456789,.-aé ", max_size=6),
    st.sampled_from(["2024-03-01T06:00:00.000Z", "2024-03-01 06:00:00", "2024-02-30T06:00:00.000Z", "NaN"]),
    st.lists(st.integers(), max_size=2),
)
messages = st.dictionaries(st.sampled_from(FIELDS + ["source"]), scalars, max_size=8).map(
    lambda d: json.dumps(d).encode()
)
odd = st.sampled_from([None, b"", b"[1]", b'{"num_pce":"1"', b"\xff\xfe{}", b'{"num_pce":"1"} x', b"null"])


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(st.one_of(messages, odd), min_size=1, max_size=30))
def test_decoder_matches_hand_decoding(spark, batch):
    # Random messages made up for the test.
    rows = decode_readings(landed(spark, batch)).collect()
    assert [tuple(r) for r in rows] == [decoded_by_hand(raw) for raw in batch]
