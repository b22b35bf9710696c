"""Randomized checks: tokenizer against a plain-Python emulation, and report invariants."""

import random
import re
import tempfile

from clickshare.operators.logs import tokenize
from clickshare.plans import jobs, logshare

from tests.conftest import bag, lines_df

ALPHABET = [" ", "  ", "\t", ";", "; ", " ; ", "\n", "\r", "\x0b", "\x0c", "a", "b", "7", "Kite5,1", "\xa0", "　",
            "é", "１", " ", '"', "\\", "/"]


def java_split_tokens(line):
    """Whitespace runs to ';', then a Java-style split: no match keeps the line, trailing empties go."""
    joined = re.sub(r"[ \t\n\x0b\x0c\r]+", ";", line)
    if ";" not in joined:
        return [joined]
    parts = joined.split(";")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def random_lines(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_tokenizer_matches_emulation_on_random_lines(spark):
    # random lines made up for the test
    lines = random_lines(11, 3000)
    got = {r.value: list(r.tokens) for r in tokenize(lines_df(spark, lines)).collect()}
    for line in lines:
        assert got[line] == java_split_tokens(line), repr(line)


def random_log(seed, n):
    rng = random.Random(seed)
    apps = ["4410", "88", "0100153", "100153", "", "9"]
    models = ["Kite5,1", "Lumen", "M3", "", "Sora　Pro", "ｋ"]
    seps = [" ", "\t", ";", "; ", " ; ", "   "]
    out = []
    for _ in range(n):
        fields = [rng.choice(apps), "d%d" % rng.randint(0, 30), "110", rng.choice(models), "8.0", "1", "0"]
        cut = rng.choice([7, 7, 7, 3, 2, 1, 5])
        line = rng.choice(seps).join(fields[:cut])
        if rng.random() < 0.1:
            line = rng.choice(seps) + line
        if rng.random() < 0.1:
            line += rng.choice(seps)
        out.append(line)
    return out


def test_direct_and_staged_reports_agree_whatever_the_partitioning(spark):
    # a click log made up for the test, with hot apps, shifted and short lines
    lines = random_log(5, 4000)
    log = lines_df(spark, lines)
    direct = bag(logshare.direct_report(log).collect())
    work = tempfile.mkdtemp(prefix="random-staged-")
    assert bag(jobs.run_staged_report_from_log(spark, log, work, f"{work}/report").collect()) == direct
    reordered = lines_df(spark, list(reversed(lines))).repartition(7)
    assert bag(logshare.direct_report(reordered).collect()) == direct
    assert bag(logshare.direct_report(log.unionAll(log)).collect()) == direct
    counts = logshare.attribute_counts(log).collect()
    expected = {}
    for line in lines:
        tokens = java_split_tokens(line)
        if len(tokens) >= 4:
            expected[(tokens[0], tokens[3])] = expected.get((tokens[0], tokens[3]), 0) + 1
    assert {(r.app_id, r.attr): r.clicks for r in counts} == expected
