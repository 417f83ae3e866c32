import pytest

from marketfeed.llm.quotations import link_quotations, split_levels

#: Made-up mails for the test.
MAILS = [
    (10, "Who brings the tent?\n\nAnd the stove?"),
    (20, "On Monday Ann wrote:\n> Who brings the tent?\n>\n> And the stove?\n\nI do."),
    (30, "> > who brings\n> > the   TENT?\n> I do.\nThanks!"),
    (40, "Something else"),
    (50, "> Thanks!\n\nThanks!"),
    (60, ">> I do.\n> nobody said this\nLate answer"),
    (70, None), (80, ""), (90, "> Something else"), (100, "> Thanks!\nThanks!"), (110, ">"), (120, "> himself\nhimself"),
]
WANT = {
    10: (None, 10, 0), 20: (10, 10, 1), 30: (20, 10, 2), 40: (None, 40, 0), 50: (30, 10, 3), 60: (20, 10, 4), 70: (None, 70, 0),
    80: (None, 80, 0), 90: (40, 40, 1), 100: (50, 10, 5), 110: (None, 110, 0), 120: (None, 120, 0),
}


@pytest.mark.parametrize("parts", [1, 7])
def test_conversations(spark, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        mails = spark.createDataFrame([(i, t, "x", "y") for i, t in MAILS], "message_id long, text string, place string, id string")
        got = {r.message_id: r for r in link_quotations(mails).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {i: (r.parent_id, r.conversation_id, r.place) for i, r in got.items()} == WANT
    assert got[20].own_text == "I do." and got[10].own_text == MAILS[0][1] and got[90].own_text == "" and got[10].id == "y"


def test_many_equal_passages(spark):
    mails = spark.createDataFrame([(i, "> Same words\nSame words") for i in range(300)], "message_id long, text string")
    got = link_quotations(mails).collect()
    assert {r.message_id: (r.parent_id, r.place) for r in got} == {i: (i - 1 if i else None, i) for i in range(300)}


def test_levels():
    text = "a\nb\n\n> c\n> > d\n> e\nTom wrote:\n> f\n\n  x > y"
    assert split_levels(text) == [(0, "a\nb"), (1, "c"), (2, "d"), (1, "e"), (1, "f"), (0, "x > y")]


def test_empty_table(spark):
    assert link_quotations(spark.createDataFrame([], "message_id long, text string")).collect() == []
