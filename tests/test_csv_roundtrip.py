"""Round trip: records written as CSV lines by Python's csv module parse back to the same fields."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowcraft.sources.csv_lines import all_strings, parse_csv_lines

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"xyzé9.-')), max_size=8)
RECORD = st.lists(FIELD, min_size=3, max_size=3).filter(lambda r: any(f.strip() for f in r))


def csv_line(record):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(record)
    return out.getvalue()


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(RECORD, min_size=1, max_size=25))
def test_csv_lines_round_trip(spark, records):
    lines = spark.createDataFrame([(i, csv_line(r)) for i, r in enumerate(records)], "line_id bigint, line string")
    parsed = parse_csv_lines(lines, all_strings(["a", "b", "c"]), keep=["line_id"], mode="drop_malformed")
    got = {r.line_id: (r.a, r.b, r.c) for r in parsed.collect()}
    expected = {i: tuple(f if f != "" else None for f in r) for i, r in enumerate(records)}
    assert got == expected
