import random

from brute import made_words
from txaudit.llm.licenses import NOTICES, TELLING, find_licenses


def test_notices_are_found_and_named(spark):
    rng = random.Random(6)
    notices = {"mit": "Released under the MIT License.",
               "gpl": "This work is licensed under the GNU General Public License, version 3.",
               "cc-by-nc": "licensed under CC BY-NC 4.0",
               "apache-2.0": "Licensed under the Apache License, Version 2.0"}
    docs = [(i, made_words(rng, 30) + "\n" + made_words(rng, 8)) for i in range(300)]
    docs += [(1000 + i, f"{made_words(rng, 20)}\n{n}") for i, n in enumerate(notices.values())]
    docs += [(2000, None), (2001, ""), (2002, "The license of the driver expired last year.")]
    got = find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["family"], r["line"]) for r in got} == {
        (1000 + i, family, 1) for i, family in enumerate(notices)}


def test_clashing_columns(documents):
    assert find_licenses(documents).count() == 0


def test_no_rows(no_documents):
    assert find_licenses(no_documents).count() == 0


def test_wrapped_headers(spark):
    rng = random.Random(7)
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    docs = [(i, made_words(rng, 30) + "\n" + made_words(rng, 8)) for i in range(300)]
    docs += [(1000, f"/*\n{gpl}\n */\n\n{made_words(rng, 20)}"),
             (1001, f"# Copyright 2020 A. Nobody\n# All rights reserved.\n#\n{bsd}\n\nx = 1")]
    got = find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["family"], r["line"], r["last_line"]) for r in got} == {
        (1000, "gpl", 1, 4), (1001, "all-rights-reserved", 1, 1), (1001, "bsd", 3, 5)}


def test_every_notice_holds_a_telling_word(spark):
    rows = spark.createDataFrame([(n,) for own in NOTICES.values() for n in own], "notice string")
    assert rows.where(~rows.notice.rlike(TELLING)).count() == 0


def test_notices_amid_long_lines(spark):
    rng = random.Random(8)
    mit = "Released under the MIT License."
    gpl = "This work is licensed under the GNU General Public License, version 3."
    lgpl = "Licensed under the GNU Lesser General Public License, version 2.1."
    amid = lambda text: f"{made_words(rng, 200)} {text} {made_words(rng, 200)}"
    docs = [(i, made_words(rng, 30) + "\n" + made_words(rng, 8)) for i in range(300)]
    docs += [(1000, amid(mit)), (1001, amid(gpl)), (1002, amid(lgpl)), (1003, f"{mit} {gpl}"),
             (1004, amid(f"{mit} {gpl}")), (1005, amid(gpl.replace(" ", "\n", 6))),
             (1006, amid("The license of the driver expired last year.")),
             (1007, amid(mit) + "\n\n" + amid(mit)), (1008, amid(""))]
    got = find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["family"], r["line"]) for r in got) == [
        (1000, "mit", 0), (1001, "gpl", 0), (1002, "lgpl", 0), (1003, "gpl", 0), (1003, "mit", 0),
        (1004, "gpl", 0), (1004, "mit", 0), (1005, "gpl", 0), (1007, "mit", 0), (1007, "mit", 2)]


def test_repeated_rows_and_very_long_lines(spark):
    rng = random.Random(9)
    text = f"{made_words(rng, 60_000)} Distributed under the BSD license. {made_words(rng, 60_000)}"
    docs = [(i, made_words(rng, 30)) for i in range(300)] + [(1000, text)] * 2
    got = find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["family"]) for r in got] == [(1000, "bsd")] * 2
