import random

import pytest
from brute import made_words
from txaudit.llm.decontamination import PassageIndex, find_leaks, find_passages, without_leaks


@pytest.fixture(scope="module")
def passages():
    rng = random.Random(8)
    return [(k, made_words(rng, n)) for k, n in enumerate([12, 20, 30, 50, 60])] + [(9, "short")]


def edited(text, edits, rng):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(1, len(chars) - 1)
        chars[at:at + 1] = rng.choice(["", "zz", "y"])
    return "".join(chars)


def test_exact_and_edited_passages(spark, passages):
    rng = random.Random(9)
    benchmark = spark.createDataFrame([*passages, (10, None)], "item_id long, text string")
    docs, want = [], set()
    for k, text in passages[:-1]:
        for edits in (0, 1, max(1, len(text) // 40)):
            own = edited(text, edits, rng) if edits else text.upper()
            docs.append((len(docs), f"{made_words(rng, 40)} {own}\n{made_words(rng, 25)}"))
            want.add((docs[-1][0], k))
        docs.append((len(docs), text))
        want.add((docs[-1][0], k))
    clean = len(docs)
    docs += [(clean + i, made_words(rng, 200)) for i in range(30)] + [(99, None), (98, ""), (97, "short")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = find_leaks(frame, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want
    texts = dict(docs)
    for r in got:
        if not r["edits"]:
            found = texts[r["doc_id"]][r["start"]:r["end"]]
            assert found.lower() == dict(passages)[r["item_id"]]
    left = {r["doc_id"] for r in without_leaks(frame, benchmark).collect()}
    assert left == {d for d, _ in docs} - {d for d, _ in want}


def test_no_rows(spark, documents, no_documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents, benchmark).count() == 0
    assert without_leaks(documents, benchmark).count() == documents.count()
    some = spark.createDataFrame([(1, "a passage of the benchmark")], "item_id long, text string")
    assert find_leaks(no_documents, some).count() == 0


def test_edits_at_the_ends_of_a_text():
    passage = "the old bridge has nine arches and each of them is named after a month of spring"
    index = PassageIndex.of([(7, passage)])
    for text in (passage.replace("nine", "nne"), passage.replace("spring", "sprng"), passage[1:],
                 passage[:-1], "so " + passage.replace("each", "eac"), passage.replace("old", "oold")):
        (item, start, end, edits), = find_passages(text, index)
        assert (item, edits) == (0, 1) and end >= len(text) - 1
        assert start <= 1 + 3 * text.startswith("so ")
