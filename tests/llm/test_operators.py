"""Every operator against a plain version or an exact round trip, over small rows made up here."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import chat, components, decontamination, language, line_dedup, mixing, pseudonyms, quality, similarity_join, warc
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, words int, id long, size int, component int"
SHARED = "A line of text that many documents have in common."


def prose(seed: int, n: int) -> list[str]:
    """Made-up words."""
    r = random.Random(seed)
    return ["".join(r.choice(["ba", "ne", "lo", "Tri", "é", "su"]) for _ in range(r.randint(1, 4))) for _ in range(n)]


def near_copies(seed: int, n: int, edits: int) -> list[str]:
    base, r = prose(seed, 120), random.Random(seed)
    out = []
    for i in range(n):
        words = list(base)
        for _ in range(r.randint(0, edits)):
            words[r.randrange(len(words))] = f"w{r.randrange(40)}"
        if i % 5 == 0:
            del words[r.randrange(len(words)):][:2]
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = " ".join(prose(3, 20_000))
    odd = [None, "", " \n\t", "one", "ONE two", "one  two", "!!! ???", long, long.upper(), f"{SHARED}\n\n{SHARED}"]
    lined = [f"{' '.join(prose(i, 8))}\n  {SHARED.upper() if i % 2 else SHARED}\t\n{' '.join(prose(i + 50, 60))}" for i in range(8)]
    return odd + lined + near_copies(1, 45, 7) + near_copies(2, 5, 3) + [" ".join(prose(1, 120))] * 12


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", 0, "x", 1, 2, 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_conversations_read_back(spark):
    tricky = r"<|end|> <\|start|> <| <\\| \ <"  # made up to look like control strings
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "assistant", None), (1, 3, "assistant", "b"), (1, 4, None, "c"),
             (2, 0, "assistant", "x" * 50_000), (2, 0, "assistant", "x" * 50_000), (None, None, "a<|b", "")]
    df = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("pieces", F.lit(1)))
    got = {r.conv_id: r for r in df.select("*", chat.read_turns(F.col("formatted")).alias("turns"),
                                           chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    for conv in (1, 2, None):
        assert [tuple(t) for t in got[conv].turns] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert got[1].learned == tricky + "b" and got[1].formatted.count(chat.START) == 3
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).isEmpty()


def test_mix_meets_targets(spark, documents):
    rows = mixing.mix(documents, F.size(F.split(F.coalesce("text", F.lit("")), " ")), block_words=2, shard_words=3_000).select(
        "row.source", "row.doc_id", "size", "source_size", "target", "taken").collect()
    assert len(rows) == documents.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - total) < 1e-3
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own) and own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 4


def test_quotas_go_to_highest_quotients(spark):
    shares = [(0, i, float(s), 23) for i, s in enumerate([100, 57, 57, 30, 3, 0, 1])]
    got = mixing.apportion(spark.createDataFrame(shares, "g int, party int, share double, seats int"), ["g"], "party", "share", "seats")
    want = [0] * len(shares)
    for _ in range(23):
        want[max(range(len(want)), key=lambda i: (shares[i][2] / (2 * want[i] + 1), -i))] += 1
    assert [r.quota for r in got.orderBy("party").collect()] == want


def test_mixed_documents_end_at_their_last_word(spark, documents):
    rows = mixing.mixed_documents(documents).collect()
    assert rows and all(len(r.text.split()) == r.words for r in rows)


def test_languages_held_out(spark):
    alphabets = {"aa": "abcde  ", "bb": "cdefg  ", "cc": "éèàbc  "}
    r = random.Random(5)
    rows = [(i, "".join(r.choice(alphabets[lang]) for _ in range(200)), lang) for i, lang in enumerate(list(alphabets) * 40)]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 %", "aa"), (902, "abc", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(df.where("doc_id % 3 <> doc_id % 2"))
    got = {x.doc_id: x for x in df.select("doc_id", "lang", language.predicted_language(model, F.col("text")).alias("p")).collect()}
    assert sum(got[i].p.lang_pred == lang for i, _, lang in rows) >= 0.95 * len(rows)
    assert got[900].p.lang_pred == got[901].p.lang_pred == language.UNKNOWN and all(0 <= x.p.score <= 1 for x in got.values())
    assert language.fit_language_model(df.limit(0)).predict("abc") == (language.UNKNOWN, 0.0)


def test_shared_lines(documents, texts):
    got = line_dedup.drop_shared_lines(documents.unionByName(documents.where("doc_id = 12"))).select("row.doc_id", "n_lines", "n_dropped", "kept_text").collect()
    assert len(got) == len(texts) + 1
    want = brute.shared_lines(list(enumerate(texts)))
    assert {r.doc_id: (r.n_lines, r.n_dropped, brute.sha(r.kept_text)) for r in got} == want


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; the last number fails its check digit.
    values = ["ann.lee7@mail.example.com", "10.20.30.255", "2021-02-28", "+1 (555) 010-9999", "4111 1111 1111 1111", "0123456789abcdef" * 2, "4111111111111112"]
    text = " then ".join(values)
    rows = [(1, f"{text}."), (2, f"again {text}"), (3, None), (4, "Version 2.0. no data 12")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit(1)), "key").collect()}
    new = got[1].text.removesuffix(".").split(" then ")
    assert got[2].text == "again " + " then ".join(new) and got[1].n_replaced == 6 and new[-1] == values[-1]
    assert all(a != b for a, b in zip(values[:-1], new)) and got[3].text is None and got[4].text == rows[3][1]
    digits = [int(d) for d in reversed(new[4].replace(" ", ""))]
    assert sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2]) in range(0, 200, 10)
    numbers = spark.range(3_000).select(F.format_string("+1 %04d", "id").alias("v"), F.date_add(F.lit("1990-01-01"), F.col("id").cast("int")).cast("string").alias("d"))
    distinct = numbers.select(pseudonyms.pseudonym(F.col("v"), "k").alias("v"), pseudonyms.pseudonym(F.col("d"), "k").alias("d"))
    assert distinct.agg(F.count_distinct("v"), F.count_distinct("d")).first()[:] == (3_000, 3_000)


def replaced(spark, values: list[str]) -> list[tuple[str, int]]:
    """Each text with pseudonyms, and how many it has."""
    df = spark.createDataFrame([(i, f"see {v} there") for i, v in enumerate(values)], "doc_id long, text string")
    return [(r.text[4:-6], r.n_replaced) for r in pseudonyms.pseudonymised(df, "key").orderBy("doc_id").collect()]


def test_capital_secrets_and_local_phone_numbers(spark):
    # Made-up secrets and phone numbers.
    values = ["9233A8EC" * 4, "0123456789abCDEF" * 4, "(555) 010-9999", "555-010-9999", "1 555 010 9999", "020 7946 0958", "(030) 123456", "0171 2345678", "01 23 45 67 89"]
    shape = lambda v: re.sub("[A-F]", "A", re.sub("[a-f]", "a", re.sub(r"\d", "0", v)))
    for old, (new, n) in zip(values, replaced(spark, values)):
        assert n == 1 and new != old and len(new) == len(old) and re.sub("[0-9a-fA-F]", "", new) == re.sub("[0-9a-fA-F]", "", old)
        assert shape(new) == shape(old)
    others = ["01.02.2021 14.30", "1 234 567 890", "555-0199", "123 4567890", "12.345.678"]
    assert replaced(spark, others) == [(v, 0) for v in others]


def test_one_pseudonym_for_all_writings(spark):
    # Made-up numbers, addresses and secrets, each written in several ways.
    same = [["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"], ["+1 (555) 010-9999", "+1 555 010 9999", "1 555-010-9999"],
            ["ann.lee7@mail.example.com", "Ann.Lee7@Mail.example.com"], ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2]]
    for values in same:
        new = [v for v, n in replaced(spark, values) if n == 1]
        assert len(new) == len(values) and len({re.sub("[ ()+-]", "", v).lower() for v in new}) == 1
        assert all(re.sub("[0-9A-Za-z]", "", v) == re.sub("[0-9A-Za-z]", "", old) for v, old in zip(new, values))


def test_first_and_last_dates_keep_their_format(spark):
    days = spark.range(9_000).select(F.date_sub(F.lit("9999-12-31").cast("date"), F.col("id").cast("int")).cast("string").alias("d"))
    days = days.unionByName(spark.createDataFrame([("0001-01-01",), ("0000-03-01",), ("1899-12-31",)], "d string"))
    got = [r.d for r in days.select(pseudonyms.pseudonym(F.col("d"), "k").alias("d")).collect()]
    assert len(set(got)) == len(got) == 9_003 and all(re.fullmatch(pseudonyms.DATE, d) for d in got)


def test_cards_next_to_other_numbers(spark):
    # Card numbers made up for tests, with what could stand beside them.
    plain, fours, other, long = "4111111111111111", "4111 1111 1111 1111", "3782 822463 10005", "6304 0000 0000 0000 000"
    alone = dict(zip((plain, fours, other, long), (new for new, _ in replaced(spark, [plain, fours, other, long]))))
    assert all(old != new for old, new in alone.items())
    cases = [(x, card, y) for card in (plain, fours, other) for x, y in (("", " 12/27"), ("", " 123"), ("7 ", ""), ("012 ", ""), ("123 ", " 9"), ("", " 2027"))]
    cases += [("2027 ", fours, ""), ("2027 ", fours, " 123")]
    assert replaced(spark, [x + card + y for x, card, y in cases]) == [(x + alone[card] + y, 1) for x, card, y in cases]
    pairs = [f"{fours} {fours}", f"{fours} 2021-02-28", f"+1 (555) 010-9999 {fours}"]
    assert all(n == 2 and (alone[fours] in new) for new, n in replaced(spark, pairs))


def test_archives_round_trip(spark, scratch):
    body = "<p>é\r\n\r\nWARC/1.1\r\n</p>" + "x" * 100
    pages = [(5, "http://b.org/x", body), (3, "http://www.a.org/", body), (9, "https://b.org/a?q=1", body), (4, None, "tiny"), (6, "http://[bad", "tiny"), (7, "a b\r\nc", None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), F.lit("2024-05-01").cast("timestamp"), f"{scratch}/a")
    rows = warc.capture_index(spark, f"{scratch}/a").collect()
    assert [tuple(r[:3]) for r in rows] == sorted(tuple(r[:3]) for r in rows)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    size = len(body.encode())
    assert got == {i: (len((h or "").encode()), brute.sha(h or ""), "revisit" if h == body and i != 3 else "response", 3 if h == body and i != 3 else None)
                   for i, _, h in pages} and got[5][0] == size


def test_runs_merge_in_order():
    r = random.Random(2)
    for k in (0, 1, 2, 3, 7):
        runs = [sorted((r.randrange(20), i) for _ in range(r.randrange(9))) for i in range(k)]
        assert list(warc.merged(runs)) == sorted(x for run in runs for x in run)


def test_quality_measures_and_limits(spark, documents, texts):
    assert all(quality.measure_text(t) == brute.measures(t) for t in texts if len(t or "") < 5_000)
    clean = [(i, " ".join(prose(i, 90)), "en", "a") for i in range(60)]
    junk = [(100 + i, " ".join(f"{w}***" for w in prose(i, 90)), "en", "a") for i in range(6)]
    df = spark.createDataFrame([*clean, *junk, (200, None, None, None)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.good_documents(df).collect()} == {r[0] for r in clean}
    assert quality.good_documents(documents).columns == documents.columns and quality.good_documents(df.limit(0)).isEmpty()


def test_texts_are_measured_from_arrow_arrays():
    (found,) = quality.measures.func(iter([pa.array(["a b c", None])]))
    assert [m["n_words"] for m in found.to_pylist()] == [3, 0]


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents(documents, texts, n, percent):
    got = {r.doc_id: (r["size"], r.component) for r in similarity_join.similar_documents(documents, n, percent).collect()}
    assert got == brute.components(list(enumerate(texts)), n, percent)


def test_last_document_of_each_group_stays(documents, texts):
    last = {}
    for i, (_, component) in brute.components(list(enumerate(texts)), 5, 80).items():
        last[component] = max(i, last.get(component, i))
    assert sorted(r.doc_id for r in similarity_join.one_of_each_group(documents).collect()) == sorted(last.values())


def test_shared_line_outlives_near_copies(spark):
    copied, other = " ".join(prose(1, 200)), " ".join(prose(2, 200))
    df = spark.createDataFrame([(i, f"{text}\n{SHARED}", 0) for i, text in ((1, copied), (2, other), (3, copied))], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.near_copies(spark, corpus_pipeline.shared_lines(spark, df, ""), "").collect()
    assert len(kept) == 2 and sum(SHARED in r.text for r in kept) == 1


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (50, 49), (49, 50)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)} | {49: 49, 50: 49}


def test_benchmark_passages(spark, documents, texts):
    items = [("x", " ".join(prose(1, 30))), ("y", "One TWO"), ("z", None), ("v", "..."), ("w", " ".join(prose(1, 14)))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = brute.passages(list(enumerate(texts)), items)
    found = lambda bits: {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(documents, benchmark, bits=bits).collect()}
    assert found(decontamination.BITS) == want
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shuffled = decontamination.find_passages(documents, benchmark, bits=15)  # so few bits that some windows match by chance
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in shuffled.collect()} == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r.doc_id for r in decontamination.decontaminate(documents, benchmark).collect()} == {i for i, w in want.items() if not w[1]}


def test_words_before_odd_line_ends(spark):
    texts = [f"One two.{end}" for end in ("\u2028", "\u2029", "\x85", "\n", "\r\n", "")] + ["\u2028.", "é\n", "\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(df, spark.createDataFrame([("x", "one TWO")], "item_id string, text string")).collect()}
    assert got == brute.passages(list(enumerate(texts)), [("x", "one TWO")])


def test_benchmark_passages_of_odd_tables(spark):
    text = " ".join(prose(4, 12))
    rows = [(1, text, "a"), (1, text, "b"), (None, text, "c"), (None, "x", "d"), (2, f"{text[:-1]}", "e"), (3, "é" * 200_000 + f" {text.replace("b", "B")} " + "y " * 100_000, "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, window string")
    benchmark = spark.createDataFrame([(7, text, 0), (7, text, 1), (None, text, 2)], "item_id long, text string, doc_id int")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(df, benchmark).collect())
    assert got == [(0, 1, 0, []), (0, 12, 12, ["7"]), (1, 12, 12, ["7"]), (2, 12, 11, ["7"]), (3, 100_013, 12, ["7"])]
    assert [r.window for r in decontamination.decontaminate(df, benchmark).collect()] == ["d"]
    assert decontamination.decontaminate(df, benchmark.limit(0)).count() == len(rows)
    assert decontamination.find_passages(df.limit(0), benchmark).isEmpty()


def test_bits_of_differences_are_made_once_per_member(spark):
    members = spark.createDataFrame([(1, i, 100, [i, 7], [9], 50, 1, -10, i, i > 2) for i in range(1, 6)], """pivot long, id long, size int, extra array<long>,
        lacking array<long>, excess int, nearest long, least int, component long, apart boolean""")
    plan = similarity_join._open_pairs_of_large_groups(members, 80)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    exploded = [i for i, line in enumerate(plan) if "Generate posexplode" in line]
    assert len(exploded) == 2
    assert all("shiftleft" in plan[i + 1] for i in exploded) and sum("shiftleft" in line for line in plan) == 2
