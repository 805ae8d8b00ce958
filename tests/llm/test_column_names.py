"""Filtering stages on tables whose other columns have clashing names."""

from cinespark.llm import decontamination, jaccard_join, quality_cascade

TEXT = "the boats came home late in the evening and the harbour was full of people who sang"


def test_filters_keep_all_columns(spark):
    names = "doc_id long, text string, later_id long, hit_id long, body string, items int, set_id int, component_id int"
    rows = [(1, TEXT), (2, TEXT + " loudly"), (3, None), (4, "ten green bottles stood on the old wall by the sea until noon"), (None, "x")]
    docs = spark.createDataFrame([(*row, 7, 8, "b", 1, 2, 3) for row in rows], names)
    kept = {
        "one of each": (jaccard_join.keep_one_of_each(docs), {1, 3, 4, None}),
        "clean": (decontamination.drop_contaminated(docs, spark.createDataFrame([("i", rows[3][1])], "item_id string, text string")), {1, 2, 3, None}),
        "good": (quality_cascade.keep_good(docs), {1, 2, 4}),
    }
    for name, (left, ids) in kept.items():
        assert left.schema == docs.schema, name
        assert {row.doc_id for row in left.collect()} == ids, name
        assert {row[2:] for row in left.collect()} == {(7, 8, "b", 1, 2, 3)}, name
