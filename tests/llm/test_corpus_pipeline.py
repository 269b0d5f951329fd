"""The stages of the corpus pipeline, one after the other, on small made-up documents."""

import random

import pytest

import corpus_pipeline

#: Extra columns are named like columns that the operators use inside.
DOCS = ("doc_id long, text string, source string, key string, row string, copies long, text_length long, pattern string, "
        "place string, uses int, score double, node long, token_ids string")
EXTRA = ("k", "r", 1, 2, "p", "q", 3, 0.5, 4, "t")
COPY, EDITED, ORIGINAL = 1001, 1002, 1


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Every fourth document is full of signs and labelled bad; one text comes again, one comes again with an edit."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ab", "cde", "fg", "hij", "klm") for b in ("or", "en", "ist", "al", "um", "ar")]
    texts = {i: " ".join(rng.choice(words) for _ in range(60)) + (" ### $$$ %%%" * 8 if i % 4 == 0 else "") for i in range(400)}
    texts |= {COPY: texts[ORIGINAL].upper().lower(), EDITED: texts[ORIGINAL] + " addition"}
    odd = [(None, texts[2]), (2000, None), (2001, ""), (2002, "word"), (3, texts[3])]
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "large" if (i or 0) % 5 else None, *EXTRA) for i, t in [*texts.items(), *odd]]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_effect_and_keep_the_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, tables)
        assert result.columns == docs.columns
        docs = corpus_pipeline.stored(result, "test")
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    good = {i for i in range(400) if i % 4}
    kept = set(left["quality classifier"])
    assert good <= kept and len(kept & (set(range(400)) - good)) <= 2
    assert COPY in left["exact duplicates"] and ORIGINAL not in left["exact duplicates"]
    assert left["exact duplicates"].count(3) == 1 and None not in left["exact duplicates"]
    assert COPY in left["near duplicates"] and EDITED not in left["near duplicates"]
    assert good - {ORIGINAL} <= set(left["near duplicates"])
    assert set(left["source mixing"]) <= set(left["near duplicates"])
    last = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert last.count() == docs.count() and set(docs.columns) < set(last.columns)


def test_stages_of_an_empty_table(spark, tables):
    docs = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
