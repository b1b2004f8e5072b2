"""Which characters count as symbols."""

from shiftlens.llm import quality_rules


def test_brackets_are_no_symbols(spark):
    df = spark.createDataFrame([(1, "[a] #*$ %&|<> ]["), (2, "[[]]"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.n_symbols for r in quality_rules.judge_documents(df).collect()}
    assert got == {1: 8, 2: 0, 3: 0}
