"""JSON queries over the real tables against plain-Python versions of the same rules."""

import json
import math
from collections import Counter

import duckdb
import pytest

from clickshare.plans import catalog


def _reject(name):
    raise ValueError(name)


def _load(doc, pairs=False):
    if doc is None:
        return None
    try:
        if pairs:
            return json.loads(doc, object_pairs_hook=lambda p: ("obj", p), parse_constant=_reject)
        return json.loads(doc, parse_constant=_reject)
    except ValueError:
        return None


def _scalar_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def lenient(doc, *path):
    obj = _load(doc)
    for key in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(key)
    return _scalar_text(obj)


def strict_channel(doc):
    obj = _load(doc, pairs=True)
    if not (isinstance(obj, tuple) and obj[0] == "obj"):
        return None
    values = [v for k, v in obj[1] if k == "ch"]
    return values[0] if len(values) == 1 and isinstance(values[0], str) else None


def _rows(folder, sql):
    return duckdb.sql(sql.replace("{f}", folder)).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_extension_readers_match_python(spark, folder):
    clicks = _rows(folder, "SELECT click_id, received_ts, ext, app_id FROM '{f}/app_clicks.parquet'")
    want_sdk = Counter((c, lenient(e, "sdk.ver")) for c, _, e, _ in clicks)
    assert Counter(tuple(r) for r in catalog.extract_json_field(spark, folder).collect()) == want_sdk
    want_city = Counter((c, lenient(e, "geo", "city")) for c, _, e, _ in clicks)
    assert Counter(tuple(r) for r in catalog.extract_nested_field(spark, folder).collect()) == want_city
    want_fields = Counter((c, t, lenient(e, "ch"), lenient(e, "ab"), lenient(e, "geo", "city"),
                           lenient(e, "geo", "prov"), lenient(e, "sdk.ver")) for c, t, e, _ in clicks)
    got_fields = Counter(tuple(r) for r in catalog.click_ext_fields(spark, folder).collect())
    assert got_fields == want_fields
    want_strict = Counter((c, strict_channel(e)) for c, _, e, _ in clicks if strict_channel(e) is not None)
    assert Counter(tuple(r) for r in catalog.extract_channel_strict(spark, folder).collect()) == want_strict


def test_channel_report_matches_python(spark, folder):
    clicks = _rows(folder, "SELECT app_id, ext FROM '{f}/app_clicks.parquet'")
    counts = Counter((a, lenient(e, "ch")) for a, e in clicks if a is not None and lenient(e, "ch") is not None)
    totals = Counter()
    for (a, _), n in counts.items():
        totals[a] += n
    got = {r.app_id: json.loads(r.json)[r.app_id] for r in catalog.channel_share_report(spark, folder).collect()}
    assert set(got) == set(totals)
    for (a, ch), n in counts.items():
        assert float(got[a][ch]) == n / totals[a]


def test_event_k_matches_python(spark, folder):
    events = _rows(folder, "SELECT event_id, props FROM '{f}/events.parquet'")
    want = Counter((i, lenient(p, "k")) for i, p in events)
    assert Counter(tuple(r) for r in catalog.events_props_k_extract(spark, folder).collect()) == want


def _python_reports(folder):
    lines = [r[0] for r in _rows(folder, "SELECT value FROM '{f}/report_lines.parquet'")]
    valid, bad = [], []
    for line in lines:
        obj = _load(line, pairs=True)
        if obj is None or line == "":
            bad.append((line, "malformed"))
            continue
        if not (isinstance(obj, tuple) and obj[0] == "obj") or len({k for k, _ in obj[1]}) != 1:
            bad.append((line, "shape"))
            continue
        members = obj[1]
        if any(not (isinstance(v, tuple) and v[0] == "obj") for _, v in members):
            bad.append((line, "shape"))
            continue
        inner = members[0][1][1]
        if len(members) > 1 or len({k for k, _ in inner}) != len(inner):
            bad.append((line, "repeated_key"))
            continue
        if any(not isinstance(v, str) for _, v in inner):
            bad.append((line, "non_string_share"))
            continue
        valid.append((members[0][0], inner))
    return valid, bad


def test_report_queries_match_python(spark, folder):
    valid, bad = _python_reports(folder)
    entries = Counter((app, k, v) for app, inner in valid for k, v in inner)
    assert Counter(tuple(r) for r in catalog.flatten_report_entries(spark, folder).collect()) == entries
    texts = Counter((app, "".join(f"{k}\t{v}," for k, v in sorted(inner, key=lambda kv: kv[0].encode())))
                    for app, inner in valid)
    assert Counter(tuple(r) for r in catalog.flatten_report_text(spark, folder).collect()) == texts
    assert Counter(tuple(r) for r in catalog.report_parse_quarantine(spark, folder).collect()) == Counter(bad)

    def as_double(text):
        try:
            return float(text)
        except ValueError:
            return None

    got = Counter()
    for r in catalog.report_share_sum_check(spark, folder).collect():
        got[(r.app_id, r.n_entries, None if r.share_sum is None else round(r.share_sum, 9), r.ok)] += 1
    want = Counter()
    for app, inner in valid:
        values = [as_double(v) for _, v in inner]
        total = None if any(v is None for v in values) else sum(values)
        ok = total is not None and not math.isnan(total) and abs(total - 1.0) <= 1e-9
        want[(app, len(inner), None if total is None else round(total, 9), ok)] += 1
    # NaN never equals itself: compare NaN sums by their text
    def norm(c):
        return Counter({(a, n, "NaN" if isinstance(s, float) and math.isnan(s) else s, o): m
                        for (a, n, s, o), m in c.items()})

    assert norm(got) == norm(want)


def test_drift_and_diff_match_python(spark, folder):
    valid, _ = _python_reports(folder)
    per_app = Counter(app for app, _ in valid)
    fresh = {(r.app_id, r.attr): (r.share, r.share_text) for r in catalog.format_share_text(spark, folder).collect()}
    stored = {}
    for app, inner in valid:
        if per_app[app] == 1:
            for k, v in inner:
                try:
                    stored[(app, k)] = float(v)
                except ValueError:
                    stored[(app, k)] = None
    drift = {(r.app_id, r.attr): (r.old_share, r.new_share, r.delta)
             for r in catalog.report_vs_fresh_drift(spark, folder).collect()}
    assert set(drift) == set(stored) | set(fresh)
    for pair, (old, new, delta) in drift.items():
        want_old = stored.get(pair)
        if want_old is not None and math.isnan(want_old):
            assert old is not None and math.isnan(old)
        else:
            assert old == want_old
        assert new == (fresh[pair][0] if pair in fresh else None)
    diff = {r.app_id: r.status for r in catalog.report_app_diff(spark, folder).collect()}
    fresh_apps = {}
    for (app, attr), (_, text) in fresh.items():
        fresh_apps.setdefault(app, {})[attr] = text
    for app in set(per_app) | set(fresh_apps):
        if per_app[app] > 1:
            want = "ambiguous"
        elif per_app[app] == 0:
            want = "added"
        elif app not in fresh_apps:
            want = "removed"
        else:
            inner = dict(next(i for a, i in valid if a == app))
            want = "same" if inner == fresh_apps[app] else "changed"
        assert diff[app] == want, app
