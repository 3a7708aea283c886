from tempora.llm.pii_surrogates import replace_pii


def test_long_dotted_domain(spark):
    # Made-up address whose domain has very many labels.
    text = "write to a@b" + ".c" * 200_000 + " now"
    found = replace_pii(spark.createDataFrame([(text,)], "text string"), "test").first()
    assert found["n_entities"] == 1 and "@b.c" not in found["text"]
    assert found["text"].startswith("write to ") and found["text"].endswith(" now")
