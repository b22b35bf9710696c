from pyspark.sql import functions as F

from clickshare.functions.jsonfields import field_text, nested_field_text
from clickshare.operators import reports as report_ops
from clickshare.sources import clicks, reports
from clickshare.sources.reports import classify_report

from tests.conftest import lines_df

# Extension documents made up for the test, including broken ones.
DOCS = {
    '{"a":"x"}': ("x", None),
    '{"a":7}': ("7", None),
    '{"a":true}': ("true", None),
    '{"a":null}': (None, None),
    '{"b":"x"}': (None, None),
    '[1]': (None, None),
    'nope': (None, None),
    "{'a':'x'}": (None, None),
    '{a:"x"}': (None, None),
    '{"a":"x"': (None, None),
    '{"a":{"b":"y"}}': (None, "y"),
    '{"a":{"b":5}}': (None, "5"),
    '{"a":"c12"}': ("c12", None),
    '{"a":[1]}': (None, None),
    '{"a":"\\u00e9\\/"}': ("é/", None),
    '{"6.0.1":"v","a":"w"}': ("w", None),
    # numbers keep their characters, also beside strings that hold digits and quotes
    '{"a":1.50}': ("1.50", None),
    '{"a": 1e3 }': ("1e3", None),
    '{"x":"1.0\\"2","a":-0.0,"y":[3,4]}': ("-0.0", None),
    '{"x":7,"a":{"b":1.0}}': (None, "1.0"),
    '{"a":12345678901234567890123}': ("12345678901234567890123", None),
    # nothing may follow the document but white space
    '{"a":"x"} \n': ("x", None),
    '{"a":"x"} junk': (None, None),
    '{"a":"x"}]': (None, None),
    '{"a":"x"}{"a":"y"}': (None, None),
    '{"a":"x"},{"a":"y"}': (None, None),
    '{"a":"x"},0]': (None, None),
    '{"a":{"b":"y"}} 1': (None, None),
}


def test_lenient_top_level_and_nested_fields(spark):
    df = spark.createDataFrame([(d,) for d in DOCS] + [(None,)], "ext string")
    got = {r.ext: (r.top, r.nested) for r in df.select(
        "ext", field_text("ext", "a").alias("top"), nested_field_text("ext", "a", "b").alias("nested")).collect()}
    for doc, expected in DOCS.items():
        assert got[doc] == expected, doc
    assert got[None] == (None, None)


def test_dotted_key_is_literal(spark):
    df = spark.createDataFrame([('{"sdk.ver":"3.2.1","sdk":{"ver":"no"}}',)], "ext string")
    assert df.select(field_text("ext", "sdk.ver")).first()[0] == "3.2.1"


def test_repeated_key_gives_one_of_its_values(spark):
    df = spark.createDataFrame([('{"ch":"feed","ch":"push"}',)], "ext string")
    assert df.select(field_text("ext", "ch")).first()[0] in ("feed", "push")
    nested = spark.createDataFrame([('{"geo":{"city":"c1","city":"c2"},"ch":"x"}',)], "ext string")
    assert nested.select(nested_field_text("ext", "geo", "city")).first()[0] in ("c1", "c2")


def test_strict_channel(spark):
    rows = [(1, '{"ch":"feed"}'), (2, '{"ch":"feed","ch":"push"}'), (3, '{"ch":6}'), (4, None),
            (5, "{'ch':'push'}"), (6, '{"ch":"x"'), (7, '{"ab":"A","ab":"B","ch":" Feed "}'), (8, '{"ch":null}'),
            (9, '{"ch":"feed"}{"ch":"push"}')]
    df = spark.createDataFrame(rows, "click_id long, ext string")
    got = {r.click_id: r.ch for r in clicks.strict_channel(df).collect()}
    assert got == {1: "feed", 2: None, 3: None, 4: None, 5: None, 6: None, 7: " Feed ", 8: None, 9: None}


def test_report_classification():
    assert classify_report('{"A":{"x":"0.5","y":"0.5"}}') == (None, "A", [
        {"attr": "x", "share_text": "0.5"}, {"attr": "y", "share_text": "0.5"}])
    assert classify_report("") == ("malformed", None, None)
    assert classify_report('{"A":{"x":"0.5"') == ("malformed", None, None)
    assert classify_report('{"A":{"x":NaN}}') == ("malformed", None, None)
    assert classify_report("[1]") == ("shape", None, None)
    assert classify_report('{"A":{},"B":{}}') == ("shape", None, None)
    assert classify_report('{"A":"x"}') == ("shape", None, None)
    assert classify_report('{"A":{"x":"1","x":"2"}}') == ("repeated_key", None, None)
    assert classify_report('{"A":{"x":0.5}}') == ("non_string_share", None, None)
    assert classify_report('{"A":{}}') == (None, "A", [])


def test_report_operators(spark):
    # stored report lines made up for the test
    lines = ['{"A":{"y":"0.75","x":"0.25"}}', '{"B":{}}', '{"C":{"x":"NaN"}}', '{"D":{"x":"abc"}}',
             '{"E":{"k\\/1":"1.0"}}', "", '{"F":{"x":1}}', '{"G":{"\\ud800":"1.0"}}']
    parsed = reports.parse_reports(lines_df(spark, lines))
    valid = reports.valid_reports(parsed)
    text = {r.app_id: r.entries for r in report_ops.report_entry_text(valid).collect()}
    assert text == {"A": "x\t0.25,y\t0.75,", "B": "", "C": "x\tNaN,", "D": "x\tabc,", "E": "k/1\t1.0,"}
    checks = {r.app_id: (r.n_entries, r.share_sum, r.ok) for r in report_ops.share_sum_check(valid).collect()}
    assert checks["A"] == (2, 1.0, True) and checks["B"] == (0, 0.0, False)
    assert checks["D"] == (1, None, False) and checks["C"][2] is False
    quarantine = sorted((r.value, r.reason) for r in reports.report_quarantine(parsed).collect())
    assert quarantine == [("", "malformed"), ('{"F":{"x":1}}', "non_string_share"),
                          ('{"G":{"\\ud800":"1.0"}}', "malformed")]


def test_app_diff_statuses(spark):
    lines = ['{"A":{"x":"0.5","y":"0.5"}}', '{"B":{"x":"1.0"}}', '{"C":{"x":"1.0"}}', '{"C":{"x":"1.0"}}',
             '{"D":{"x":"1.0"}}']
    valid = reports.valid_reports(reports.parse_reports(lines_df(spark, lines)))
    fresh = spark.createDataFrame([("A", "x", "0.5"), ("A", "y", "0.5"), ("B", "x", "0.5"), ("B", "z", "0.5"),
                                   ("C", "x", "1.0"), ("E", "x", "1.0")], "app_id string, attr string, share_text string")
    got = {r.app_id: r.status for r in report_ops.app_diff(valid, fresh).collect()}
    assert got == {"A": "same", "B": "changed", "C": "ambiguous", "D": "removed", "E": "added"}


def test_ext_fields_flatten(spark):
    df = spark.createDataFrame([(1, '{"ch":"feed","ab":"A","geo":{"city":"c1","prov":"p2"},"sdk.ver":"3.2.1"}'),
                                (2, '{"geo":"c12","ab":7}')], "click_id long, ext string")
    got = {r.click_id: (r.ch, r.ab, r.city, r.prov, r.sdk_ver) for r in clicks.ext_fields(df).collect()}
    assert got == {1: ("feed", "A", "c1", "p2", "3.2.1"), 2: (None, "7", None, None, None)}
    assert df.select(F.count("*")).first()[0] == 2


def test_strict_nested_field(spark):
    from clickshare.functions.jsonfields import require, strict_nested_field_text

    docs = ['{"a":{"b":"y"}}', '{"a":{"b":5}}', '{"a":"x"}', '{"a":{"b":"y"},"a":{"b":"z"}}', "{'a':{'b':'y'}}", None]
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    got = {r.doc: r.v for r in df.select("doc", strict_nested_field_text("doc", "a", "b").alias("v")).collect()}
    assert got == {docs[0]: "y", docs[1]: None, docs[2]: None, docs[3]: None, docs[4]: None, None: None}
    import pytest as _pytest
    with _pytest.raises(Exception):
        df.select(require(strict_nested_field_text("doc", "a", "b"), "no string at a.b")).collect()


def test_digit_rows_filter(spark):
    from clickshare.operators.logs import rows_with_digits

    df = spark.createDataFrame([("16",), ("",), ("-1",), ("1.5",), ("16\n",), ("x\t3",), ("１６",)], "v string")
    assert sorted(r.v for r in rows_with_digits(df, "v").collect()) == ["", "16"]
    assert len(rows_with_digits(df, "v", negate=True).collect()) == 5
