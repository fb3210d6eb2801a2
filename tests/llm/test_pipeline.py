"""The stages of the corpus pipeline on made-up documents, each against what it should
leave of its own input, and the whole of it on tables with odd rows."""

import random
import zlib

import corpus_pipeline as cp
import numpy as np
import pytest
from brute import components, made_words, recurring_lines

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "which of these seven rivers flows through the old capital before it meets the northern sea"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)],
                                 DOCS).repartition(3)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Toxic texts hold one of five made-up insults."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(7)
    insults = ["zorgle", "vrakst", "plimpf", "quuzzle", "xandrok"]
    texts = []
    for i in range(900):
        words = made_words(rng, 40).split()
        if i % 3 == 0:
            for at in rng.sample(range(40), 5):
                words[at] = rng.choice(insults)
        texts.append(" ".join(words))
    texts += [None, "", texts[1], PASSAGE + " " + made_words(rng, 30)]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(0, 900, 2)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, PASSAGE), (1, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def left(frame):
    return {r["doc_id"]: r["text"] for r in frame.collect()}


def test_toxic_documents_go(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage = cp.drop_toxic(spark, docs, data_dir)
    assert stage.columns == docs.columns
    kept = left(stage)
    toxic = [i for i in range(0, 900, 3)]
    assert sum(i in kept for i in toxic) < 0.1 * len(toxic)
    assert sum(i not in kept for i in range(900) if i % 3) < 0.02 * 600
    assert kept[900] is None and kept[901] == ""


def test_documents_from_the_models_limit_on_go(spark, data_dir, monkeypatch):
    """The scores are made up: each document's length in hundredths."""
    docs = table(spark, ["x" * n for n in (0, 5, 20, 45, 70)] + [None])
    monkeypatch.setattr(cp.toxicity, "score_column", lambda docs, model: docs["n_chars"] / 100)
    for limit, kept in ((0.1, [0, 1, 5]), (0.3, [0, 1, 2, 5]), (0.5, [0, 1, 2, 3, 5])):
        monkeypatch.setattr(cp.toxicity, "train_on_labels",
                            lambda docs, labels, limit=limit: cp.toxicity.ToxicityModel(limit=limit))
        assert sorted(left(cp.drop_toxic(spark, docs, data_dir))) == kept


def test_repeated_lines_stay_once(spark, data_dir):
    rng = random.Random(3)
    texts = [f"{made_words(rng, 9)}\nShared by all\n{made_words(rng, 5)}" for _ in range(12)]
    texts += ["shared BY all ", None, "", " \n ", "only here\nonly here"]
    kept = left(cp.drop_repeated_lines(spark, table(spark, texts), data_dir))
    dropped = sum(n for _, _, n, _ in recurring_lines(list(enumerate(texts)), 10))
    lines = lambda t: [x for x in (t or "").split("\n") if x.strip().lower() == "shared by all"]
    assert dropped == 13 and sum(len(lines(t)) for t in kept.values()) == 1
    assert set(range(12)) <= kept.keys() and {13, 14, 15, 16} <= kept.keys()
    assert kept[16] == texts[16] and kept[13] is None


def test_one_of_each_group_stays(spark, data_dir):
    rng = random.Random(4)
    base = made_words(rng, 80).split()
    texts = [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 80, 8)]
    texts += [made_words(rng, 30) for _ in range(9)] + [texts[0], None, "", "one two", "one two"]
    kept = left(cp.drop_near_duplicates(spark, table(spark, texts), data_dir))
    assert sorted(kept) == [doc for doc, _, root in components(list(enumerate(texts))) if doc == root]


def test_benchmark_passages_go(spark, data_dir):
    rng = random.Random(5)
    clean = [made_words(rng, 50) for _ in range(8)] + [None, ""]
    held = [f"{made_words(rng, 20)} {PASSAGE} {made_words(rng, 20)}", PASSAGE.replace("seven", "sevn")]
    kept = left(cp.drop_benchmark_leaks(spark, table(spark, clean + held), data_dir))
    assert sorted(kept) == list(range(len(clean)))


def test_packed_documents_hold_their_ids(spark, data_dir):
    texts = ["some words here", None, "", "x y " * 3000]
    rows = cp.pack_sequences(spark, table(spark, texts), data_dir).collect()
    assert {r["doc_id"] for r in rows} == set(range(4))
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)
    assert all(np.frombuffer(r["ids"], "<u4").tolist() == [0] for r in rows if r["doc_id"] in (1, 2))


def test_all_stages(spark, data_dir):
    rows = cp.run(spark, data_dir).collect()
    docs = {r["doc_id"] for r in rows}
    assert {900, 901} <= docs and not {902, 903} & docs  # a copy and the benchmark's passage
    assert len([i for i in docs if i < 900 and i % 3]) > 0.97 * 600


def test_odd_tables(spark, odd_dir):
    assert cp.run(spark, odd_dir).count() > 0
