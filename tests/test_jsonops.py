"""DataFrame JSON operators in strict and lenient mode (documents made up for the test)."""

import pytest

from clickshare.operators.jsonops import extract_field, extract_nested_field, flatten_object


def one(spark, doc):
    return spark.createDataFrame([(doc,)], "doc string")


@pytest.mark.parametrize("doc,key,strict_value,lenient_value", [
    ('{"a":"x"}', "a", "x", "x"),
    ('{"6.0.1":"x"}', "6.0.1", "x", "x"),
    ('{"a":7}', "a", None, "7"),
    ('{"a":null}', "a", None, None),
    ('{"b":"x"}', "a", None, None),
    ("[1]", "a", None, None),
    ("nope", "a", None, None),
    ('{"a":"x","a":"z"}', "a", None, "any"),
    ("{a:x}", "a", None, None),
])
def test_extract_field(spark, doc, key, strict_value, lenient_value):
    df = one(spark, doc)
    if strict_value is None:
        with pytest.raises(Exception):
            extract_field(df, "doc", key).collect()
    else:
        assert extract_field(df, "doc", key).first().value == strict_value
    got = extract_field(df, "doc", key, strict=False).first().value
    assert got in ("x", "z") if lenient_value == "any" else got == lenient_value


def test_extract_nested_field(spark):
    assert extract_nested_field(one(spark, '{"a":{"b":"y"}}'), "doc", "a", "b").first().value == "y"
    with pytest.raises(Exception):
        extract_nested_field(one(spark, '{"a":"x"}'), "doc", "a", "b").collect()
    assert extract_nested_field(one(spark, '{"a":"x"}'), "doc", "a", "b", strict=False).first().value is None


def test_flatten_object(spark):
    assert flatten_object(one(spark, '{"a":{"q":"2","p":"1"}}'), "doc", "a").first().entries == "p\t1,q\t2,"
    assert flatten_object(one(spark, '{"a":{}}'), "doc", "a").first().entries == ""
    with pytest.raises(Exception):
        flatten_object(one(spark, '{"a":{"b":5}}'), "doc", "a").collect()
    assert flatten_object(one(spark, '{"a":{"b":5}}'), "doc", "a", strict=False).first().entries == "b\t5,"
    rows = flatten_object(one(spark, '{"a":{"Tab3,4":"0.75","Phone5,2":"0.25"}}'), "doc", "a", as_rows=True)
    assert [(r.key, r.value) for r in rows.collect()] == [("Phone5,2", "0.25"), ("Tab3,4", "0.75")]


def test_rendered_reports_read_back(spark, small_tables):
    from pyspark.sql import functions as F

    from clickshare.plans import logshare

    log = spark.read.parquet(f"{small_tables}/click_log.parquet")
    texts = {(r.app_id, r.attr): r.share_text for r in logshare.share_text_rows(log).collect()}
    report = logshare.direct_report(log)
    # the object key is the app itself, so each report is flattened on its own; five apps suffice here
    some = sorted(report.collect())[:5]
    for r in some:
        one_report = spark.createDataFrame([(r.app_id, r.json)], "app_id string, json string")
        rows = {e.key: e.value for e in flatten_object(one_report, "json", r.app_id, as_rows=True).collect()}
        assert rows == {attr: text for (a, attr), text in texts.items() if a == r.app_id}
    app, attr = sorted(texts)[0]
    one_report = report.filter(F.col("app_id") == app)
    assert extract_nested_field(one_report, "json", app, attr).first().value == texts[(app, attr)]
