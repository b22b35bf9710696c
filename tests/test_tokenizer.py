import pytest

from clickshare.functions.tokens import validate_index
from clickshare.operators.logs import digit_tokens, lines_containing, select_fields, tokenize

from tests.conftest import lines_df

# Log lines made up for the test, covering every separator rule.
CASES = [
    ("a b  c", ["a", "b", "c"]),
    ("a\t\tb", ["a", "b"]),
    (" a b", ["", "a", "b"]),
    ("a b  ", ["a", "b"]),
    ("a;b c", ["a", "b", "c"]),
    ("a; b", ["a", "", "b"]),
    ("a ; b", ["a", "", "", "b"]),
    ("a b;;", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    (";", []),
    ("a\xa0b c", ["a\xa0b", "c"]),
    ("a\N{IDEOGRAPHIC SPACE}b", ["a\N{IDEOGRAPHIC SPACE}b"]),
    ("a;\N{LINE SEPARATOR}", ["a", "\N{LINE SEPARATOR}"]),
    ("a Tab3,4", ["a", "Tab3,4"]),
    ("a\x0bb\x0cc\rd\ne", ["a", "b", "c", "d", "e"]),
    ("Café １２", ["Café", "１２"]),
]


def test_tokens_match_the_positional_rules(spark):
    df = tokenize(lines_df(spark, [c[0] for c in CASES]))
    got = {r.value: (r.tokens, r.n_tokens) for r in df.collect()}
    for line, expected in CASES:
        assert got[line] == (expected, len(expected)), repr(line)


def test_select_fields_drops_short_lines_and_keeps_repeats(spark):
    df = lines_df(spark, ["101 d01 110 Tab3,4", "101 d01 110 Tab3,4", "9 d07", "", "  "])
    rows = [tuple(r) for r in select_fields(df, 0, 3, on_error="drop").collect()]
    assert sorted(rows) == [("101", "Tab3,4"), ("101", "Tab3,4")]
    assert sorted(tuple(r) for r in select_fields(df, 0, 0, on_error="drop").collect()) == sorted(
        [("101", "101"), ("101", "101"), ("9", "9"), ("", "")])


def test_select_fields_fail_mode_raises(spark):
    df = lines_df(spark, ["101 d01 110 Tab3,4", "9 d07"])
    with pytest.raises(Exception):
        select_fields(df, 0, 3).collect()


@pytest.mark.parametrize("bad", [-1, "x", "1.5", True, None, "-2"])
def test_bad_indexes_are_rejected_before_reading(bad):
    with pytest.raises(ValueError):
        validate_index(bad)


def test_digit_token_filter(spark):
    df = lines_df(spark, ["16 -1 1.5 ; x", "１ 7"])
    got = sorted(tuple(r) for r in digit_tokens(df).collect())
    # ' ; ' gives two empty tokens (positions 3 and 4); full-width digits fail
    assert got == sorted([("16", 0), ("", 3), ("", 4), ("7", 1)])


def test_marker_filter_splits_input_exactly(spark):
    lines = ["a;b", "a b", "x;", "", "A;"]
    df = lines_df(spark, lines)
    yes = [r.value for r in lines_containing(df, ";").collect()]
    no = [r.value for r in lines_containing(df, ";", negate=True).collect()]
    assert sorted(yes + no) == sorted(lines)
    assert sorted(yes) == ["A;", "a;b", "x;"]


def test_failing_selection_fails_whatever_is_used_of_it(spark):
    df = lines_df(spark, ["1 2 3 4", "1 2"])
    chosen = select_fields(df, 0, 3)
    for use in (lambda: chosen.select("attr").collect(), chosen.count,
                lambda: chosen.groupBy("attr").count().collect()):
        with pytest.raises(Exception, match="fewer than 4 tokens"):
            use()
    assert select_fields(lines_df(spark, ["1 2 3 4"]), 0, 3).count() == 1
