"""Personal data, infilling texts and transcript repair on small and odd rows. All numbers and names are made up."""

import heapq
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from riskframe.llm import conversations, infilling, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def right(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or (10 <= len(digits) <= 15 if kind == "phone" else all(int(p) < 256 for p in text.split(".")))


def test_spans_equal_plain_searches():
    rng = random.Random(1)
    parts = ["a@b.cc", "@", ".", "x", "1.2.3.4", "255", "256", "0001", "4111 1111-1111 1111", "4111111111111111", "+1 (212) 555-0100", "+", "-", " ", "é", "5", "%"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        got = [(s["kind"], s["start"], s["stop"]) for s in personal_data.find_spans(text) if personal_data.KINDS[s["rank"]].always]
        want = [(m.start(), k, m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if right(k, m.group())]
        assert got == [(k, a, b) for a, k, b in sorted(want, key=lambda x: (x[0], list(PATTERNS).index(x[1])))], text


@pytest.mark.parametrize("text,kinds", [
    ("Konto DE89 3704 0044 0532 0130 00, bitte", ["iban"]), ("DE88 3704 0044 0532 0130 00", []), ("GB82WEST12345698765432", ["iban"]),
    ("XGB82WEST12345698765432", []), ("DNI 12345678Z", ["dni"]), ("DNI 12345678A", []), ("order 12345678Z", []),
    ("social security 219-09-9999", ["ssn"]), ("part 219-09-9999", []), ("sécurité sociale 1 85 05 78 006 084 91", ["nir"])])
def test_checksums_and_context_decide(text, kinds):
    assert [s["kind"] for s in personal_data.find_spans(text)] == kinds


def test_context_raises_the_score():
    near, alone = (personal_data.find_spans(t)[0]["score"] for t in ("visa card 4111111111111111", "w 4111111111111111"))
    assert near > alone


def test_masking_keeps_other_columns_and_odd_rows(spark):
    rows = [(1, "mail a@b.cc or +12125550100.", "x"), (1, None, None), (2, "", "x"), (2, "clean", "x")]
    docs = spark.createDataFrame(rows, "start int, text string, kind string")
    out = docs.withColumn("text", personal_data.mask(F.col("text"), personal_data.personal_data(F.col("text")))).collect()
    assert [tuple(r) for r in out] == [(1, "mail [email] or [phone].", "x"), *rows[1:]]
    assert docs.limit(0).select(personal_data.personal_data(F.col("text"))).collect() == []


def test_very_long_tokens_take_seconds():
    began = time.time()
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "a@" * 500_000, "+1" * 500_000, "A1" * 500_000):
        personal_data.find_spans(text)
    assert time.time() - began < 20


def test_infilling_texts_come_back(spark, monkeypatch):
    monkeypatch.setattr(infilling, "TOGETHER", 60)
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab<>PSM é中😀\n", k=rng.randrange(40))) for _ in range(300)] + [None, "", "<P>", "x" * 300_000, "a" * 9, "a" * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n long, text string, output string").coalesce(1)
    out = docs.withColumn("new", infilling.rearranged(F.col("text"), F.col("n"))).withColumn(
        "back", infilling.restored(F.col("new.output"), F.col("new.form"))).orderBy("n").collect()
    assert [r.back for r in out] == [t or "" for t in texts] and {r.output for r in out} == {"x"}
    assert {r.new.form for r in out} == {"plain", "psm", "spm"}
    for text, new in ((r.text or "", r.new) for r in out):
        assert new.n == len(text)
        if new.form == "plain":
            assert new.output == text and new.prefix_chars is None
            continue
        assert not re.search("<[PSM]>", text)
        a, b = new.prefix_chars, new.prefix_chars + new.middle_chars
        prefix, suffix = f"<P>{text[:a]}", f"<S>{text[b:]}"
        assert new.output == (prefix + suffix if new.form == "psm" else suffix + prefix) + f"<M>{text[a:b]}"
    assert docs.limit(0).select(infilling.rearranged(F.col("text"), F.col("n"))).collect() == []


def least_edits(turns):
    """Cost, audit and repaired turns by a search in order of cost and audit."""
    step, after, names = {0: "u", 1: "u", 2: "a", 3: "u"}, {"s": 1, "u": 2, "a": 3}, {"u": "user", "a": "assistant"}
    queue, done = [(0, "", 0, 0, ())], set()
    while queue:
        cost, audit, i, state, out = heapq.heappop(queue)
        if i == len(turns) and state in (0, 3):
            return cost, audit, list(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        role = step[state]
        heapq.heappush(queue, (cost + 2, audit + "I", i, after[role], out + ((names[role], ""),)))
        if i < len(turns):
            name, text = turns[i][0] or "", turns[i][1] or ""
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, state, out))
            if text.strip() and turns[i] not in turns[:i]:
                extra = text.strip()[-1] not in ".!?"
                heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, after[role], out + ((names[role], text),)))
                if name[:1] == role or name[:1] == "s" and state == 0:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, after[name[:1]], out + ((name, text),)))


def test_transcripts_are_repaired_at_least_cost(spark):
    rng = random.Random(3)
    chats = {i: [(rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(["Hi.", "Why?", "and", " ", None, f"No {k}."]))
                 for k in range(rng.randrange(1, 9))] for i in [None, *range(250)]}
    rows = [(i, k, role, text, "x") for i, turns in chats.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, audit string")
    edits = conversations.find_edits(table)
    repaired = conversations.apply_edits(table, edits)
    found = {r.conv_id: (r.cost, r.audit) for r in edits.collect()}
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
        assert len(turns[r.conv_id]) == r.place + 1
    name = lambda i: None if i is None else str(i)
    for i, chat in chats.items():
        cost, audit, out = least_edits(chat)
        assert (*found[name(i)], turns.get(name(i), [])) == (cost, audit, out)
    assert conversations.find_edits(table.limit(0)).count() == 0


def test_faults_of_a_transcript(spark):
    rows = [(1, None, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "so"), (1, 5, "assistant", "so"), (1, 6, "user", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = conversations.find_edits(table).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (2, 1, 2, 1, 2)


def test_a_transcript_of_many_turns(spark):
    table = spark.range(60_000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"),
                                       F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"))
    edits = conversations.find_edits(table.where("turn % 1000 <> 1"))
    row = edits.first()
    assert row.gaps == 60 and row.cost == 60 * 2 and len(row.audit) == 60_000
    assert conversations.apply_edits(table.where("turn % 1000 <> 1"), edits).count() == 60_000
