"""Token alignment against a plain version that compares sets of byte offsets."""

import bisect
import collections
import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitflow.llm import alignment
from hitflow.llm.workspace import Workspace


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(0, 80))
@settings(max_examples=300, deadline=None)
def test_common_ends(a, b, tail):
    # A long common tail makes the probes overshoot the end.
    a, b = (np.array(sorted(x | set(range(61, 62 + tail)))) for x in (a, b))
    runs = alignment.common_ends(a, b)
    found = [(i + k, j + k) for i, j, n in runs for k in range(n)]
    assert found == [(i, int(np.searchsorted(b, x))) for i, x in enumerate(a) if x in b]


def plain(rows, files):
    """Counts and digests by matching end offsets one token at a time, with the tokenizers library."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    total, linked, out = collections.Counter(), {}, {}
    for key, text in rows:
        whole, ends = b" " + (text or "").encode(), ({}, {})
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        at = 0
        for i in a:  # single tokens may hold parts of characters, so offsets come from the byte alphabet
            at += len(first.id_to_token(i))
            ends[0][at] = i
        b, at, joined = second.encode(text or ""), 0, b""
        for i in b:
            piece = second.id_to_piece(i)
            joined += bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()
            ends[1][len(joined)] = i
        if not text or joined != whole:
            linked[key], out[key] = [], (0, 0, 0, "")
            continue
        common = sorted(ends[0].keys() & ends[1].keys())
        parts = [collections.defaultdict(list) for _ in ends]
        for part, x in zip(parts, ends):
            for end, i in x.items():
                part[bisect.bisect_left(common, end)].append(str(i))
        groups = ["|".join(",".join(part[k]) for part in parts) for k in range(len(common))]
        linked[key] = [(ends[0][e], ends[1][e]) for e in common]
        total.update(linked[key])
        out[key] = len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()
    top = collections.defaultdict(int)
    for (_, b), n in total.items():
        top[b] = max(top[b], n)
    return {k: (*v[:3], len(linked[k]), sum(total[p] == top[p[1]] for p in linked[k]), sum(total[p] for p in linked[k]), v[3]) for k, v in out.items()}


@pytest.mark.parametrize("table", ["odd_docs", "small_docs", "no_docs"])
def test_alignment(spark, table, files, request, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 4000)  # blocks of one and of several texts
    docs = request.getfixturevalue(table)
    if "kept" in docs.columns:  # columns named like those of the result
        docs = docs.dropDuplicates(["doc_id"]).withColumnsRenamed({"n_words": "n_links", "kept": "row"})
    space = Workspace(spark, "test-alignment")
    blocks = space.keep(alignment.align_texts(docs, *files), "blocks")
    got = alignment.weigh_links(blocks, alignment.link_counts(blocks)).collect()
    assert {r["row"].doc_id: tuple(r)[1:] for r in got} == plain([(r.doc_id, r.text) for r in docs.collect()], files)
    assert len(got) == docs.count()


def test_repeated_rows_count_each_time(spark, files):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, None)], "doc_id long, text string")
    blocks = alignment.align_texts(docs.coalesce(1), *files)
    got = alignment.weigh_links(blocks, alignment.link_counts(blocks)).select("row.doc_id", "n_links", "count_sum").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 4), (1, 2, 4), (2, 0, 0)]


def test_long_text(spark, files):
    docs = spark.createDataFrame([(1, "word and more, " * 100_000 + "x" * 100_000)], "doc_id long, text string")
    blocks = alignment.align_texts(docs, *files)
    (row,) = alignment.weigh_links(blocks, alignment.link_counts(blocks)).collect()
    assert row.n_links == row.n_groups > 400_000 and row.n_best >= row.n_links - 1
