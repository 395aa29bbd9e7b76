"""The quality model's choice of texts.  All rows are made up."""

import pytest
from pyspark.sql import functions as F

from tidepool.llm import language_model


def test_model_is_fitted_on_every_trusted_document(spark, monkeypatch):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.format_string("note %d", "id").alias("text"),
                                      F.lit("en").alias("lang"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))

    def fitted(_, trusted):
        raise RuntimeError(f"fitted on {trusted.count()} texts")

    monkeypatch.setattr(language_model, "perplexities", fitted)
    with pytest.raises(RuntimeError, match="fitted on 27000 texts"):
        language_model.judged_documents(docs, labels)


@pytest.mark.parametrize("bounds", [{}, {"FILTER_WORDS": 2, "MAX_STRAYS": 3}])
def test_trusted_texts_are_found_exactly_where_they_lie(spark, monkeypatch, capsys, bounds):
    for name, value in bounds.items():  # a filter that lets nearly everything pass
        monkeypatch.setattr(language_model, name, value)
    ids = [*range(2_000), 7, 8, None]
    docs = spark.createDataFrame([(i, f"note {i}", "en") for i in ids], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in [*range(0, 3_000, 7), 7, None]], "doc_id long, quality int, toxic int")
    found = []

    def stop(_, trusted):
        found.extend(r["doc_id"] for r in trusted.collect())
        trusted.explain()
        raise RuntimeError("seen")

    monkeypatch.setattr(language_model, "perplexities", stop)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ids were many
    try:
        with pytest.raises(RuntimeError, match="seen"):
            language_model.judged_documents(docs, labels)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(found) == sorted([*range(0, 2_000, 7), 7])
    assert bounds or "hashpartitioning" not in capsys.readouterr().out
