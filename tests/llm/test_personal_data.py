"""Personal data in forms that the exact formats do not cover."""

from cinespark.llm import pii
from cinespark.session import checkpoint_root


def test_finds_other_ways_of_writing(spark):
    # Addresses and numbers are made up for the test.
    texts = {
        "Write to jo.doe(at)example.org. Thanks": "email:jo.doe(at)example.org",
        "Write to jo [at] mail [dot] example [dot] org today": "email:jo [at] mail [dot] example [dot] org",
        "You can call me at (702) 555-0199. 15 people did": "phone:(702) 555-0199",
        "Phone: 702.555.0199": "phone:702.555.0199",
        "Card no. 4111.1111.1111.1111": "card:4111.1111.1111.1111",
        "We met at noon. In 2019 there were 1 200 300 of them": "",
        "The hotel 702 555 01 99 12 77 31 is no number": "",
    }
    checkpoint_root(spark)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row[0]: row[1] for row in pii.find_personal_data(docs).select("doc_id", pii.listed("found")).collect()}
    for k, (text, want) in enumerate(texts.items()):
        spans = [span.split(":") for span in found[k].split(",") if span]
        assert ",".join(f"{kind}:{text[int(a) : int(b)]}" for kind, a, b in spans) == want


def test_learns_from_every_document(spark):
    # The numbers are made up for the test.  One document of very many tells what a phone number looks like.
    called = " ".join(f"call (702) 555-{n:04} then" for n in range(60))
    others = " ".join(f"in {n} 200 300 cases" for n in range(100, 130))
    text = f"{called} {others} and (702) 555-7777"
    checkpoint_root(spark)
    docs = spark.createDataFrame([(-4, ""), (-3, ""), (-2, ""), (-1, text)], "doc_id long, text string").coalesce(1)
    docs = docs.unionByName(spark.range(100_000).selectExpr("id AS doc_id", "'nothing' AS text"))
    found = pii.find_personal_data(docs).where("doc_id = -1").select(pii.listed("found")).first()[0]
    assert found.endswith(f"phone:{len(text) - 14}:{len(text)}")
