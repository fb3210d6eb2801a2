"""All names, addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

from txaudit.llm.identifiers import (KINDS, document_identifiers, find_identifiers, mask_identifiers,
                                     seeds)

CARD = "4556737586899855"


def passes_luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_seeds(text):
    """The plain patterns, run as they are written."""
    out = [(m.start(), 0, m.end()) for m in
           re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in
            re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in ((2, r"[0-9]([\x20-]?[0-9])+", 14, 19),
                                     (3, r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == 3 or passes_luhn(digits)):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_seeds_equal_the_plain_patterns():
    rng = random.Random(2)
    pieces = ["a", "b.c", "@", "@", ".", " ", "-", "_", "1", "25", "255.", "300", "10.0.0.1", "+", "+1 ",
              "(555) ", "010-", CARD, "4556 7375 8689 9855", "é", "\n", "x@y.zz", "0" * 20]
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        assert seeds(text) == plain_seeds(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a." * 200_000, "a@" * 200_000, "+1(" * 100_000, "1." * 100_000):
        seeds(text)


def made_texts():
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = [f"Some text. Phone: +1 (555) {number(3)}-{number(4)} and more." for _ in range(9)]
    texts += [f"Hello, write to user{number(3)}@example.com today, or not." for _ in range(9)]
    # A common phrase stands beside all kinds and other numbers, so it tells nothing.
    for k in range(12):
        texts.append(f"It was in the {(f'+1 555 {number(7)}', f'{k}@example.org', number(4))[k % 3]} again.")
    return texts


def spans(text, row):
    return [(KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in row["found"]]


def test_patterns_discover_other_forms(spark):
    new = ["Call us. Phone: 555-0199 now.", "Please write to postmaster@localhost today.",
           "It was in the 5550188 again.", "The number 555-0199, once more.", "Phone: 12", None, ""]
    table = spark.createDataFrame(list(enumerate(new + made_texts())), "doc_id int, text string")
    got = {r["id"]: r for r in find_identifiers(table).collect()}
    assert len(got) == table.count()
    assert [spans(t, got[i]) for i, t in enumerate(new)] == [
        [("phone", "555-0199")], [("email", "postmaster@localhost")], [],
        [("phone", "555-0199")], [], [], []]
    assert all(spans(t, got[i + len(new)]) == [] for i, t in enumerate(made_texts()))
    masked = {r["doc_id"]: r["text"] for r in mask_identifiers(table).collect()}
    assert masked[0] == "Call us. Phone: [phone] now."
    assert masked[5] is None and masked[6] == ""


def test_a_later_round_learns_from_an_earlier_one(spark):
    # Only numbers that "Phone:" discovers stand after "Fax:".
    chain = [f"Phone: 555-02{k:02} here" for k in range(10, 20)]
    chain += [f"Our Fax: 555-02{k:02} there" for k in range(10, 20)] + ["Our Fax: 555-0301 there"]
    table = spark.createDataFrame(list(enumerate(chain + made_texts() + [
        f"Phone: +1 555 01{k:02} 0{k:02}1 here" for k in range(60)])), "doc_id int, text string")
    last = len(chain) - 1
    by_rounds = {n: {r["id"]: r for r in find_identifiers(table, rounds=n).collect()}[last]["found"]
                 for n in (1, 3)}
    assert not by_rounds[1] and len(by_rounds[3]) == 1


def test_odd_rows(documents, rows, no_documents):
    got = {r["id"]: r for r in find_identifiers(documents).collect()}
    assert sorted(got) == [r[0] for r in rows]
    assert find_identifiers(no_documents).count() == 0


def test_document_counts_are_by_kind(spark, scratch):
    texts = ["10.0.0.1 and 10.0.0.2, 10.0.0.3", f"Card {CARD}", "+1 555 123 4567 or a@example.org",
             "b@example.org c@example.org 10.0.0.9", None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in document_identifiers(spark, scratch).collect()}
    for i, text in enumerate(texts):
        own = plain_seeds(text or "")
        assert [got[i][f"n_{name}"] for name in KINDS] == [
            sum(kind == k for _, kind, _ in own) for k in range(len(KINDS))]
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in own)
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
