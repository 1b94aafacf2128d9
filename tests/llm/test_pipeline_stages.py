"""Each pipeline stage on odd documents: nulls, repeated rows, clashing column names, an empty table."""

from __future__ import annotations

import pytest

import corpus_pipeline

# Names that the operators use for their own columns.
CLASHING = ["kept", "perplexity", "trigram_bits", "secret_spans", "group_id", "text_hash", "tokens", "window"]
SCHEMA = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
PASSAGE = " ".join(f"p{i}x" for i in range(80))
QUESTION = "how many green bottles stand on that old wall today"


@pytest.fixture(scope="module")
def rows():
    texts = [
        (1, PASSAGE), (2, PASSAGE + " end"), (2, "another text with the id of a near copy"), (None, PASSAGE + " more"), (1, PASSAGE),
        (None, f"so {QUESTION} then"), (3, f"well {QUESTION}"), (3, "password = abcdefgh1234"), (4, None), (5, ""), (None, None), (None, None),
        (6, " ".join(f"long{i}" for i in range(40_000))), (None, "lone text without an id but with a few words"), (None, "lone text without an id but with a few words"),
    ]
    return [(i, t, "en" if n % 2 else None, len(t or ""), *(f"{c}{n}" for c in CLASHING)) for n, (i, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(None, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def expected(name, rows):
    if name == "near copies":
        return [r for n, r in enumerate(rows) if n not in (1, 3, 4, 14)]
    if name == "benchmark decontamination":
        return [r for r in rows if QUESTION not in (r[1] or "")]
    if name == "secret scan":
        return [r if "password" not in (r[1] or "") else (r[0], "[SECRET]", r[2], 8, *r[4:]) for r in rows]
    return rows


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_a_stage_judges_rows_and_keeps_their_columns(spark, rows, source, name, stage):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, source)
    assert found.columns == docs.columns
    # Of rows alike in id and text, any may stay.
    key = lambda r: str(r[:2] if name == "near copies" else tuple(r))
    assert sorted(map(key, found.collect())) == sorted(map(key, expected(name, rows)))
    assert stage(spark, docs.limit(0), source).count() == 0


def test_packing_takes_every_row(spark, rows, source):
    docs = spark.createDataFrame(rows, SCHEMA)
    pieces = corpus_pipeline.pack_sequences(spark, docs, source)
    assert pieces.filter("start = 0").count() == len(rows)
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), source).count() == 0
