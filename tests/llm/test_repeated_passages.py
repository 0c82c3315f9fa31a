"""Texts made up for these tests: passages that occur earlier go, everything else stays."""

import random

import numpy as np
import pyarrow as pa

from tickwise.llm import repeated_passages
from tickwise.llm.repeated_passages import without_repeats
from tickwise.llm.run_index import occurred_before, sorted_suffixes

DOCS = "doc_id long, text string, spans string"


def brute_force(texts):
    seen, kept = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept.append(bytes(byte for byte, out in zip(data, gone, strict=True) if not out))
    return kept


def check(spark, texts):
    rows = [(i if i else None, text, "clash") for i, text in enumerate(texts)]
    found = {row.doc_id or 0: row for row in without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == len(texts)
    for i, (text, kept) in enumerate(zip(texts, brute_force(texts), strict=True)):
        data = (text or "").encode()
        assert bytes(found[i].kept) == kept and found[i].n_bytes == len(data)
        ends = [0, *(place for span in found[i].spans for place in span), len(data)]
        assert b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)) == kept


def words(pick, n):
    return " ".join("".join(pick.choices("abcdeé", k=5)) for _ in range(n))


def test_index_matches_search_in_order():
    pick = np.random.default_rng(3)
    for _ in range(200):
        text = pick.integers(97, 97 + pick.integers(1, 4), pick.integers(0, 80)).astype(np.uint8)
        data, width = text.tobytes(), int(pick.integers(1, 6))
        assert sorted_suffixes(text).tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        starts = np.arange(max(len(data) - width + 1, 0))
        assert occurred_before(text, starts, width).tolist() == [data.find(data[i : i + width]) < i for i in starts]


def test_removes_earlier_passages(spark):
    pick = random.Random(5)
    passages = [words(pick, n) for n in (15, 16, 17, 18, 40, 200)]  # around the 100 bytes that count, and beyond
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 200]
    for _ in range(120):
        texts.append(" ".join([words(pick, pick.randrange(30)), *pick.choices(passages, k=pick.randrange(4)), words(pick, pick.randrange(9))]))
    check(spark, [*texts, texts[40], texts[40]])


def test_long_texts_are_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 500)
    monkeypatch.setattr(repeated_passages, "FREQUENT", 20)
    pick = random.Random(6)
    passage = words(pick, 60)
    texts = [f"{words(pick, 300)} {passage} {words(pick, 400)} {passage}", passage, *[words(pick, 10) + passage for _ in range(9)]]
    # Tasks run in other processes, so the parts are also cut here.
    parts = [block for _, _, block in repeated_passages._parts(repeated_passages.text_array(pa.array(texts)))]
    assert max(len(block.data) for block in parts) < 1100
    check(spark, texts)


def test_repeated_ids(spark):
    pick = random.Random(8)
    one, other = words(pick, 50), words(pick, 50)
    rows = [(1, one, ""), (1, one, ""), (1, other, ""), (2, other + one, ""), (None, one[:200], "")]
    found = [(row.doc_id, row.n_bytes - len(row.kept)) for row in without_repeats(spark.createDataFrame(rows, DOCS)).collect()]
    sizes = {text: len(text.encode()) for text in (one, other)}
    assert sorted(found, key=str) == sorted(
        [(1, len(one[:200].encode()))] * 2 + [(1, 0), (2, sizes[one] + sizes[other]), (None, 0)], key=str
    )


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], DOCS)).isEmpty()
