import os
import random
import zlib

import numpy as np
from txaudit.llm.packing import in_order, local_search, pack_texts, packed_sequences


def expected(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"],
                                                 "word_bpe_49k.json"))
    for doc, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            yield doc, piece, start, ids[start:start + 2048]


def test_pieces_and_places(documents, rows):
    got = sorted(map(tuple, pack_texts(documents).collect()))
    want = [(d, p, s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            for d, p, s, ids in expected(rows)]
    assert [g[:5] for g in got] == sorted(want)
    places = {}
    for _, _, _, length, _, sequence, offset in got:
        places.setdefault(sequence, []).append((offset, length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(places) <= -(-sum(g[3] for g in got) // 2048) + 1


def test_sequences_hold_the_pieces(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = b"".join(bytes(r["ids"]) for r in packed_sequences(documents, path).collect())
    ids = [i for *_, own in expected(rows) for i in own]
    assert sorted(np.frombuffer(got, "<u4")) == sorted(ids)


def test_search_saves_sequences():
    rng = random.Random(1)
    for most, spare in ((300, 1.0), (700, 1.01), (2048, 1.05)):
        lengths = [rng.randint(1, most) for _ in range(3000)] + [2048] * 5
        start = in_order(lengths, 2048)
        bins = local_search(start, lengths, 2048)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 2048 for b in bins)
        assert len(bins) < len(start) and len(bins) <= spare * -(-sum(lengths) // 2048) + 1


def test_search_exchanges_pieces():
    # A piece for a piece: 3 for 4, twice.
    lengths = [6, 3, 6, 3, 4, 4, 4]
    assert len(local_search([[0, 1], [2, 3], [4, 5], [6]], lengths, 10)) == 3
    # Two pieces for one: 3 and 3 for 7.
    lengths = [3, 3, 3, 7, 2, 2]
    assert len(local_search([[0, 1, 2], [3], [4, 5]], lengths, 10)) == 2


def test_words_of_every_script():
    from tokenizers import Tokenizer
    from txaudit.llm.packing import _Encoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode, plain = _Encoder(path), Tokenizer.from_file(path)
    for text in ("Stra\u00dfe \u00c9T\u00c9, \u0130stanbul. e\u0301t\u00e9 don't 12ab", "\u1112\u1161\u11ab \u65e5\u672c",
                 "\u03a3\u0391\u03a3 \ufb01n \u01c4 \u0149x \xaa", "a\x1cb ...,, x, y.. .", "\u017f \u0131 I"):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == ids, text


def test_no_rows(no_documents):
    assert pack_texts(no_documents).count() == 0
