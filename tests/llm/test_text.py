import tracemalloc

import pyarrow as pa
from txaudit.llm.text import slices


def test_slices_keep_few_texts_as_strings():
    texts = pa.array(["x" * 1000] * 10_000)
    tracemalloc.start()
    count = sum(len(part) for part in slices(texts, 200))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 10_000 and peak < 1_000_000


def test_slices_hold_every_text_in_order():
    texts = ["a", None, "", "é", "b"]
    assert list(slices(pa.array(texts), 2)) == [["a", None], ["", "é"], ["b"]]
    assert list(slices(pa.array([], pa.string()), 2)) == []
