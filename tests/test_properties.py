"""Property tests: parsers against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelmine.sources.text import classify_rating_lines, parse_basket_lines
from tests.helpers import lines_df

# Random, made-up lines mixing valid and malformed fields.
FIELD = st.sampled_from(["", " ", "1", "01", "200", "0200", " 7", "a", "x y", "3.5", "-1", "1e3", "NaN", "2004-03-01", "99999999999999"])
LINE = st.builds(
    lambda fs, cr: ",".join(fs) + ("\r" if cr else ""),
    st.lists(FIELD, min_size=0, max_size=7),
    st.booleans(),
)


def basket_of(line: str):
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return None
    fields = re.sub(",+$", "", body).split(",")
    return fields[0], fields[1:]


def reason_of(line: str):
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return "blank"
    f = body.split(",")
    if len(f) < 4:
        return "too_few_fields"
    if not re.fullmatch(r"[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*", f[2]):
        return "bad_rating"
    if not re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", f[3]) or not -(2**63) <= int(f[3]) < 2**63:
        return "bad_epoch"
    return None


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, min_size=1, max_size=40))
def test_basket_parsing_matches_rules(spark, lines):
    got = {r.line_id: (r.basket_id, list(r.items)) for r in parse_basket_lines(lines_df(spark, lines)).collect()}
    want = {i + 1: basket_of(s) for i, s in enumerate(lines) if basket_of(s) is not None}
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, min_size=1, max_size=40))
def test_rating_line_reasons_match_rules(spark, lines):
    got = {r.line_id: r.reason for r in classify_rating_lines(lines_df(spark, lines)).collect()}
    want = {i + 1: reason_of(s) for i, s in enumerate(lines)}
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False).filter(lambda x: x != 0), min_size=1, max_size=60))
def test_double_text_rules(spark, values):
    from reelmine.functions.text import java_double_text

    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, s in df.select("v", java_double_text("v").alias("s")).collect():
        assert float(s) == v
        mantissa = s.split("E")[0]
        assert "." in mantissa and mantissa.split(".")[1] != ""
        assert ("E" in s) == (abs(v) < 1e-3 or abs(v) >= 1e7)
        digits = mantissa.replace("-", "").replace(".", "").lstrip("0").rstrip("0")
        shortest = repr(v).split("e")[0].replace("-", "").replace(".", "").lstrip("0").rstrip("0")
        assert len(digits) <= len(shortest)
