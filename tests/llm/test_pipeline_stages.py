"""Each stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

import os
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tallystream.llm.wordbatch import slices
from tests.conftest import data_root

# Beside the columns of documents, some that are named like those which operators add.
SCHEMA = "doc_id long, text string, lang string, score string, kept string, keep_id long, spans string, n_words string, node string"
FILTERS = corpus_pipeline.STAGES[:-1]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _table(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", f"k{i}", -1, "p", "w", "n") for i, t in texts], SCHEMA)


def _texts():
    pick = random.Random(5)
    story = " ".join(f"river{pick.randrange(900)}" for _ in range(300))
    return {
        1: None, 2: None, 3: "", 4: " \n", 5: "quiet", 6: story, 7: story, 8: story + " end",
        9: " ".join(f"hill{pick.randrange(5000)}" for _ in range(60_000)), None: "no id",
    }


@pytest.mark.parametrize(("name", "lost"), [("toxicity", set()), ("exact copies", {1, 2, 6}), ("near copies", {1, 2, 6, 7}), ("benchmark passages", set())])
def test_odd_rows(spark, folder, name, lost):
    texts = _texts()
    docs = _table(spark, texts.items())
    out = dict(FILTERS)[name](spark, docs, folder)
    assert out.columns == docs.columns
    want = {tuple(r) for r in docs.collect() if r.doc_id not in lost}
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize(("name", "stage"), FILTERS)
def test_repeated_rows_and_empty_tables(spark, folder, name, stage):
    twice = stage(spark, _table(spark, [(1, "quiet"), (1, "quiet")]), folder).collect()
    assert len(twice) == (1 if name == "exact copies" else 2) and {r.doc_id for r in twice} == {1}
    none = stage(spark, _table(spark, []), folder)
    assert none.count() == 0 and len(none.columns) == len(SCHEMA.split(","))


def test_packing_odd_rows(spark, folder):
    pack = corpus_pipeline.STAGES[-1][1]
    docs = _table(spark, [*_texts().items(), (1, None)])
    pieces = pack(spark, docs, folder).collect()
    assert sum(p.length for p in pieces if p.doc_id == 1) == 2  # the end mark of each row
    assert {p.doc_id for p in pieces} == set(_texts())
    assert pack(spark, docs.limit(0), folder).count() == 0


def test_slices_are_bounded_and_whole():
    texts = ["a" * n for n in (0, 3, 9, 1, 1, 1, 25, 2)] + [None, "b"]
    batch = pa.RecordBatch.from_pydict({"i": list(range(10)), "text": texts})
    parts = list(slices(iter([batch, batch.slice(0, 0)]), rows=4, most=10))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts
    assert all(p.num_rows == 1 or p.num_rows <= 4 and sum(len(t or "") for t in p.column("text").to_pylist()) <= 10 for p in parts)
