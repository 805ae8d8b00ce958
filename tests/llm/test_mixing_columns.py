"""Mixing keeps the columns of the documents."""

from cinespark.llm import source_mixing


def test_documents_keep_columns_named_like_the_mixing_values(spark):
    names = ["doc_id", "text", "source", "size", "source_size", "target", "copies", "copy"]
    docs = spark.createDataFrame([(k, "a b c", "s", k, "x", "y", "z", "w") for k in range(50)], names)
    rows = source_mixing.repeat_rows(docs)
    assert rows.columns == names
    assert {tuple(row) for row in rows.collect()} <= {tuple(row) for row in docs.collect()}
    assert rows.count() == sum(row.copies for row in source_mixing.mix(docs).collect()) > 50
