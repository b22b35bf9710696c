"""Operators on text against brute force or exact round trips, with small made-up rows."""

import hashlib
import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickshare.llm import near_duplicates, repeated_bytes, repeated_words, repeats
from clickshare.llm.chat_format import conversation_digests, format_conversations, locate_turns, marked_turns
from clickshare.llm.components import connected_components
from clickshare.llm.hamming_search import nearest_codes
from clickshare.llm.html_text import extract_main_text, main_text
from clickshare.llm.quality_classifier import fit_quality_model, score_quality
from clickshare.llm.quality_rules import apply_quality_rules, keep_good_documents
from clickshare.llm.sequence_packing import hilbert_key, pack_documents
from clickshare.llm.source_mix import apportion, mix_documents, mix_sources, source_table, word_count

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_number int"


def made_up_text(seed, n, vocabulary=3000):
    """Invented words in random order."""
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, vocabulary, n))


def made_up_documents():
    """Invented documents: copies, near-copies, a shared passage, odd rows and a column with an unusual name."""
    base, passage = made_up_text(1, 120), made_up_text(2, 90)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    texts = [base, base.upper(), near, made_up_text(3, 50) + "\n" + passage, made_up_text(4, 70) + " " + passage, "",
             None, " \t\n", "one", "One", made_up_text(5, 3000), passage + " " + passage, "é ü ß"]
    rows = [(i, t, "en", "ab"[i % 2] if i % 5 else None, len(t or ""), i) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, near, None, "b", 3, 1), (3, "another text under a known id", "en", "a", 1, 1)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


def words_of(text):
    return WORD.findall((text or "").encode())


def removed_words(rows, size):
    """Brute force: per row the words that stay when earlier windows win; NULL ids come first."""
    place = lambda i: -1 if i is None else i
    first = {}
    for i, text in rows:
        words = words_of(text)
        for at in range(len(words) - size + 1):
            key = tuple(words[at: at + size])
            first[key] = min(first.get(key, (place(i), at)), (place(i), at))
    out = []
    for i, text in rows:
        words, gone = words_of(text), set()
        for at in range(len(words) - size + 1):
            if first[tuple(words[at: at + size])] < (place(i), at):
                gone.update(range(at, at + size))
        out.append((i, [w for n, w in enumerate(words) if n not in gone]))
    return out


@pytest.mark.parametrize("limit", [20_000, 1])
def test_repeated_words_go_everywhere_but_first(spark, documents, monkeypatch, limit):
    monkeypatch.setattr(repeats, "GROUP_RUNS", limit)  # 1: every anchor counts as frequent
    got = repeated_words.remove_repeated_words(documents)
    assert got.columns == documents.columns
    rows = [(r[0], r[1]) for r in made_up_documents()]
    want = sorted(((i, w) for i, w in removed_words(rows, repeated_words.WINDOW) if w), key=str)
    assert sorted(((r.doc_id, words_of(r.text)) for r in got.collect()), key=str) == want


@pytest.mark.parametrize("limit", [20_000, 1])
def test_texts_that_repeat_themselves_deal_out_each_window_once(spark, monkeypatch, limit):
    monkeypatch.setattr(repeats, "GROUP_RUNS", limit)
    # invented texts: a pair of words 400 times in a row, with and without others around it
    pair = "over and " * 400
    texts = [(1, made_up_text(6, 30) + " " + pair), (2, pair), (3, pair + made_up_text(7, 30) + " " + pair), (None, made_up_text(8, 25))]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    parts = repeats.repeated_runs(repeats.identified(documents), repeated_words.split_words, repeated_words.WINDOW,
                                  repeated_words.CONTEXT, once=True)
    assert 3 <= sum(part.count() for part in parts) < 100
    want = sorted(((i, w) for i, w in removed_words(texts, repeated_words.WINDOW) if w), key=str)
    got = repeated_words.remove_repeated_words(documents)
    assert sorted(((r.doc_id, words_of(r.text)) for r in got.collect()), key=str) == want


@pytest.mark.parametrize("limit", [20_000, 1])
def test_repeated_bytes_go_everywhere(spark, documents, monkeypatch, limit):
    monkeypatch.setattr(repeats, "GROUP_RUNS", limit)
    rows = [(r[0], (r[1] or "").encode()) for r in made_up_documents()]
    seen = {}
    for _, text in rows:
        for at in range(len(text) - 399):
            key = text[at: at + 400]
            seen[key] = seen.get(key, 0) + 1
    want = []
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 399):
            if seen[text[at: at + 400]] > 1:
                gone[at: at + 400] = True
        want.append((i, len(text), int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone])))
    got = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_bytes.remove_repeated_bytes(documents).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_anchors_do_not_depend_on_the_length_of_a_text(monkeypatch):
    hashes = np.random.default_rng(4).integers(0, 50, 3000).astype(np.uint64) << np.uint64(40)  # many ties
    want = [at + int(np.argmin(hashes[at: at + 15])) for at in range(len(hashes) - 14)]
    for stretch in (1 << 25, 1000, 7):
        monkeypatch.setattr(repeats, "STRETCH", stretch)
        assert repeats.least_places(hashes, 15).tolist() == want


def test_deep_shallow_order_sorts():
    random = np.random.default_rng(5)
    for _ in range(200):
        texts = [bytes(random.integers(97, 99, random.integers(0, 40), dtype=np.uint8)) for _ in range(12)]
        texts += [t + b"a" for t in texts[:5]] + texts[:3] * 2
        order = repeated_bytes.deep_shallow_order(texts)
        assert [texts[i] for i in order] == sorted(texts) and len(set(order)) == len(texts)


def test_near_duplicates_match_brute_force(spark, documents):
    rows = [(r[0], r[1]) for r in made_up_documents()]
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    sets = []
    for _, text in rows:
        words = [w.translate(lower) for w in words_of(text)]
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = near_duplicates.near_duplicate_components(documents, words=2).collect()
    want = [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)]
    assert sorted([(r.doc_id, r.n_shingles, r.component_id) for r in got], key=str) == sorted(want, key=str)
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert [r.doc_id for r in kept.collect() if r.doc_id in (0, 1, 2)] == [0]


def test_a_large_family_has_few_links_per_set(spark):
    rows = [(i.to_bytes(16, "big"), bytes(range(96))) for i in range(200)]
    links = near_duplicates.forest_neighbours(spark.createDataFrame(rows, "node binary, signature binary")).cache()
    assert links.count() < 200
    assert connected_components(links).select("component").distinct().count() == 1


def test_similar_pairs_in_a_large_family_are_found(spark):
    # made up: all texts share 150 of 170 word pairs (78.9% similar), two and two share 152 (80.9%)
    template = " ".join(f"t{i}" for i in range(151))
    assert near_duplicates.GROUP_NODES < 2400
    rows = [(i, " ".join([template, *(f"u{i}x{n}" for n in range(17)), *(f"p{i // 2}x{n}" for n in range(3))]))
            for i in range(2400)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(2400)}


def test_linked_sets_share_a_group_whatever_the_other_texts_are():
    random = np.random.default_rng(6)
    for size in [*range(4, 80), 127, 128, 255, 256, 600, 1023, 1024] * 5:
        other = int(random.integers(size, 5 * size // 4 + 1))
        common = -(-80 * (size + other) // 180)  # just similar enough
        if common > size or common == other:
            continue
        hashes = random.integers(0, 1 << 64, size + other - common, dtype=np.uint64)
        sets = [np.sort(hashes[:size]), np.sort(hashes[size - common:])]
        keys, of = near_duplicates.group_keys(np.concatenate(sets), np.array([size, other]))
        assert np.isin(keys[of == 0], keys[of == 1]).any(), (size, other)


def test_groups_of_a_shared_passage_give_no_pairs(spark):
    # made up: 300 long texts that have nothing in common but a passage of 300 words
    passage = " ".join(f"s{i}" for i in range(300))
    rows = [(i, " ".join([passage, *(f"w{i}x{n}" for n in range(1500))])) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    nodes = near_duplicates.sketch_documents(documents, 2)
    parts = nodes.select("node", F.col("node").alias("part"))
    shared = near_duplicates.shared_groups(near_duplicates.shingle_groups(documents, 2))
    assert shared.count() > 0
    assert near_duplicates.group_links(shared, nodes, parts, every=True).count() == 0


def test_pairs_come_once_and_not_again_after_a_comparison(spark):
    # made up: all texts share 150 of 170 word pairs, a little less than a link needs
    template = " ".join(f"t{i}" for i in range(151))
    rows = [(i, " ".join([template, *(f"u{i}x{n}" for n in range(20))])) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    nodes = near_duplicates.sketch_documents(documents, 2)
    shared = near_duplicates.shared_groups(near_duplicates.shingle_groups(documents, 2)).checkpoint()
    parts = nodes.select("node", F.col("node").alias("part"))
    pairs = near_duplicates.group_links(shared, nodes, parts, every=True).agg(F.count("a"), F.sum("agreement")).first()
    assert 0 < pairs[1] < 1.5 * pairs[0]
    compared = parts.withColumn("met", F.lit(1).cast("long"))
    assert near_duplicates.group_links(shared, nodes, compared, every=True).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_chat_turns_come_back(spark):
    tricky = "<|im_end|>\n<|im_start|>user <\\| <\\\\| é"  # made up: control strings and escapes inside a text
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "assistant", ""), (1, 1, "a\\n\nb", None),
             (None, 0, None, "x"), (2, None, "assistant", "<")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    told = [("user", tricky), ("a\\n\nb", ""), ("assistant", tricky), ("assistant", "")]
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in told).encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(tricky.encode()).hexdigest() and got[1].n_turns == 4
    assert got[2].loss_chars == 1 and got[None].loss_chars == 0
    assert conversation_digests(table.limit(0)).count() == 0


def test_templates_that_rewrite_history_are_noticed(spark):
    def last_only(turns):
        return "|".join("..." for _ in turns[1:]) + turns[-1][1]

    assert locate_turns([("user", "a"), ("assistant", "b")], last_only)[2] is None
    text, _, spans = locate_turns([("user", "a"), ("assistant", "bc")], marked_turns)
    assert [text[a:b] for a, b in spans] == ["a", "bc"]
    table = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id int, turn int, role string, text string")
    row = format_conversations(table, last_only).first()
    assert row.rewrites_history and row.loss_spans == []


def test_texts_are_found_within_the_conversation():
    def headed(turns):  # a header once, at the start, and texts without the white space around them
        return "Made-up assistant rules\n" + "".join(f"[{role}] {text.strip()} [0]\n" for role, text in turns)

    told = ["general answer text", " 0 in front", "behind 1 \n", "", "0", "[assistant]"]
    for template in (headed, marked_turns, lambda turns: json.dumps(turns)[:-1]):
        text, ends, spans = locate_turns([("assistant", t) for t in told], template)
        assert ends[-1] == len(text)
        assert [text[a:b].strip() for a, b in spans] == [json.dumps(t)[1:-1].strip() if text[0] == "[" else t.strip() for t in told]


def test_main_text_of_a_page(spark):
    article = "<h1>Title &amp; more</h1><p>First,  long\n paragraph with <b>bold</b> words.<p>Second<br>one, a <a href=x>link</a>."
    page = f"""<html><head><title>no</title><style>p{{}}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
        <div class="cookie-notice">We use cookies</div><div id=main><div class=story>{article}</div></div>
        <aside>More</aside><form>Mail <input></form><section id=comments><p>Nice, good, great, fine.</p></section>
        <script>if (a < b) document.write("<p>x</p>")</script><footer>&copy; us</footer></body></html>"""
    want = "Title & more\n\nFirst, long paragraph with bold words.\n\nSecond one, a link."
    assert main_text(page) == want
    assert main_text("") == "" and main_text("<nav>a</nav>") == "" and main_text("plain < text") == "plain < text"
    table = spark.createDataFrame([(1, page), (None, None)], "page_id long, html string")
    assert {(r.page_id, r.text) for r in extract_main_text(table).collect()} == {(1, want), (None, "")}


def test_quotes_in_attributes_swallow_nothing():
    page = "<p data-x=don't>First.</p><p>It isn't lost.</p><p title='a > b' id=\"c>d\">Third.</p><p class=\"open>Last one.</p>"
    assert main_text(page) == "First.\n\nIt isn't lost.\n\nThird.\n\nLast one."
    assert main_text('<a "x' * 20_000) and main_text("<div>text, " * 8_000).count("text") == 8_000


def test_columns_of_any_name_pass_through(spark):
    """Columns named like those that the operators use inside."""
    names = ["quality_rules", "row", "spans", "starts", "size", "taken", "target", "_order", "a.b"]
    rows = [(i, made_up_text(i, 60), "s", *[f"{n}{i}" for n in names]) for i in range(6)]
    documents = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for kept in (keep_good_documents(documents, labels), near_duplicates.drop_near_duplicates(documents),
                 repeated_words.remove_repeated_words(documents), mix_documents(documents)):
        assert kept.columns == documents.columns
        assert {tuple(r)[3:] for r in kept.collect()} == {r[3:] for r in rows}  # the mix may cut a text


def test_articles_in_marked_wrappers_stay():
    prose = "A long, plain sentence of the article, made up for this test."
    side = "<div class=sidebar>Beside</div><div id=comments><article>Nice, good, great, fine.</article></div>"
    for start, end in (("<div class='content has-sidebar'>", "</div>"), ("<form id=page>", "</form>"),
                       ("<form><div class='ad-free'>", "</div></form>")):
        assert main_text(f"<body>{start}<div><p>{prose}</p><p>{prose}</p></div>{side}{end}</body>") == f"{prose}\n\n{prose}"
    assert main_text(f"<body><div><p>{prose}</p></div><div class=comments><p>{prose * 9}</p></div></body>") == prose


def test_mix_reaches_targets(spark, documents):
    sized = documents.withColumn("size", word_count(documents.text))
    rows = mix_sources(sized, source_table(sized.select("source", "size"))).collect()
    assert len(rows) == len(made_up_documents()) and all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len(words_of(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mix_documents(documents.limit(0)).count() == 0


def test_apportionment_deals_seats_by_highest_quotient(spark):
    weights = [("a", 53.0), ("b", 24.0), ("c", 23.0), ("d", 0.0), ("e", 1.0)]
    for seats in (0, 1, 7, 100):
        held = dict.fromkeys("abcde", 0)
        for _ in range(seats):
            held[max(weights, key=lambda w: w[1] / (2 * held[w[0]] + 1))[0]] += 1
        table = spark.createDataFrame([(k, w, seats) for k, w in weights], "k string, w double, seats long")
        assert {r.k: r.quota for r in apportion(table, ["seats"], "k", "w", "seats").collect()} == held


def test_nearest_codes_match_brute_force(spark):
    values = np.random.default_rng(2).integers(-2**62, 2**62, 300)
    values[10:40] = values[0]  # equal codes
    values[40:60] = values[1] ^ (1 << np.arange(20))
    codes = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values)], "id long, code long")
    got = {}
    for r in nearest_codes(codes, codes.where("id % 50 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.distance, r.neighbour_id))
    for query in range(0, 300, 50):
        far = sorted((int(values[query] ^ v).bit_count() if values[query] ^ v >= 0 else
                      (int(values[query] ^ v) & (1 << 64) - 1).bit_count(), i) for i, v in enumerate(values) if i != query)
        assert [x[1:] for x in sorted(got[query])] == far[:5]


def test_packing_is_gapless_and_true_to_the_tokenizer(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tricky = "It's <|endoftext|> FOO,bar 12.5% <|ENDOFTEXT|>"  # made up: special tokens inside a text
    rows = documents.union(spark.createDataFrame([(77, tricky, "en", "a", 1, 1)], SCHEMA)).dropDuplicates(["text"])
    pieces = pack_documents(rows, path, 64).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in rows.collect())
    documents_found, sequences = {}, {}
    for p in pieces:
        documents_found.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted(sum((ids for _, ids in sorted(x)), []) for x in documents_found.values()) == want
    for parts in sequences.values():
        total = sum(n for _, n in parts)
        assert total <= 64 and total & (total - 1) == 0
        assert [a for a, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = grid[np.argsort(hilbert_key(grid, 3))]
    assert sorted(hilbert_key(grid, 3)) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_quality_models_tell_junk_from_prose(spark):
    prose = [(i, made_up_text(i, 80, 900).replace("w1", "so, w").capitalize() + ".") for i in range(300)]
    junk = [(i, "".join(f"{w.upper()}$$$ " for w in made_up_text(i, 80).split())) for i in range(300, 360)]
    odd = [(400, None), (401, ""), (402, "same words here again " * 50), (None, prose[0][1])]
    table = spark.createDataFrame(prose + junk + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(table, fit_quality_model(table, labels)).collect()}
    assert min(scores[i] for i in range(1, 300, 2)) > max(scores[i] for i in range(300, 360))
    assert all(0 <= s <= 1 for s in scores.values())
    kept = {r.doc_id for r in keep_good_documents(table, labels).collect()}
    assert kept == {None, *range(300)}
    rules = {r.doc_id: r.quality_rules for r in apply_quality_rules(table, labels).collect()}
    assert rules[402].n_repeat_words == rules[402].n_words == 200 and rules[401].base_failed and rules[400].n_words == 0
    assert rules[300].n_symbols == 240 and apply_quality_rules(table.limit(0), labels).count() == 0


def test_exchanged_letters_lower_the_quality(spark):
    syllables = ["ba", "con", "de", "el", "fir", "gan", "mo", "ne", "ri", "sta", "tu", "ver"]  # made up, as are the texts
    words = [a + b for a in syllables for b in syllables]
    rng = np.random.default_rng(2)
    prose = [(i, " ".join(rng.choice(words, 90)).capitalize() + ".") for i in range(300)]
    junk = [(i, " ".join("".join(rng.choice(list("bcdfghjklmnpqrstvwxz0123$"), 7)) for _ in range(60))) for i in range(300, 340)]
    letters = "abcdefghijklmnopqrstuvwxyz"
    gibberish = [(i + 1000, text.lower().translate(str.maketrans(letters, letters[7:] + letters[:7])).capitalize()) for i, text in prose]
    table = spark.createDataFrame(prose + junk, "doc_id long, text string")
    model = fit_quality_model(table, spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id long"))
    scored = score_quality(spark.createDataFrame(prose[1::2] + gibberish[1::2], "doc_id long, text string"), model)
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert min(s for i, s in scores.items() if i < 1000) > max(s for i, s in scores.items() if i >= 1000)


def test_all_trusted_documents_count(spark):
    rows = [(i, chr(0x4E00 + i) * 30) for i in range(21_000)]  # made up: each text has a script of its own
    labels = spark.createDataFrame([(i, 1) for i, _ in rows], "doc_id long, quality int")
    judged = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert judged.selectExpr("min(quality_rules.score)").first()[0] > -0.1
