"""Quality rules with clashing columns and with sentence ends of several scripts."""

from fleetlearn.llm import rules


def test_columns_of_any_name_pass_through(spark):
    docs = spark.createDataFrame([(1, "A finished line of text stands here.", "kept", 7)], "doc_id long, text string, cleaned string, n_words int")
    out = rules.filter_documents(docs)
    (row,) = out.collect()
    assert out.columns[:3] == ["doc_id", "text", "cleaned"] and row["cleaned"] == "kept" and row["n_words"] == 7 and row["text"]


def test_finished_lines_in_other_scripts_stay():
    for line in ("यह एक वाक्य है।", "هل هذا سؤال؟", "یہ ایک جملہ ہے۔", "这是一个句子。"):
        assert not rules.line_fails(line) and rules.line_fails(line[:-1])
