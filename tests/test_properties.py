"""Property tests: generated rows, a handful of Spark runs per property."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loomwork.functions.masking import mask_email, mask_phone

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Text with the characters that matter to delimited files: separators, quotes,
# backslashes, line breaks, surrounding spaces and non-ASCII letters.
TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,|"\\\n\r\tÜ😀;#')), max_size=12),
)
ROWS = st.lists(st.tuples(st.integers(-5, 5), TEXT, TEXT), min_size=1, max_size=25)


@SLOW
@given(values=st.lists(TEXT, min_size=1, max_size=30))
def test_masks_keep_length_and_ends(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", mask_phone("s").alias("p"), mask_email("s").alias("e")).collect()
    for r in got:
        if r.s is None:
            assert (r.p, r.e) == ("No Value", "No Email")
            continue
        assert len(r.p) == len(r.s)
        if len(r.s) > 2:
            assert r.p[0] == r.s[0] and r.p[-1] == r.s[-1] and set(r.p[1:-1]) <= {"*"}
        assert sum(ch != "*" for ch in r.e) <= sum(ch != "*" for ch in r.s)


KEYS = st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=60)
