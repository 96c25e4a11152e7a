"""Stages of the corpus pipeline on small made-up tables."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)], SCHEMA)


def test_boilerplate_goes_even_where_it_is_most_of_a_page(spark):
    footer = "\n".join(f"Licence clause {i} applies to all of this page." for i in range(20))
    texts = [f"Page {i}\n{footer}" for i in range(12)] + ["All of this text\nis a copy."] * 12
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, table(spark, texts), "").collect()}
    assert [kept[i] for i in range(24)] == [f"Page {i}" for i in range(12)] + texts[12:]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_token_table_holds_the_order_of_the_mixture(spark):
    docs = table(spark, [f"text {i}" for i in range(300)])
    mixed = corpus_pipeline.interleave_sources(spark, docs, "").cache()
    tokens = corpus_pipeline.encode_texts(spark, mixed.repartition(5), "")
    order = lambda df: [r["doc_id"] for r in df.orderBy("mix_position").collect()]
    assert order(tokens) == order(mixed) and tokens.select("mix_position").distinct().count() == 300
