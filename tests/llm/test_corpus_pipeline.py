import corpus_pipeline


def test_every_stage_keeps_columns_and_takes_effect(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] >= counts[1] == counts[2] > counts[3] > counts[4] > counts[0] / 2
    mix = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert mix.columns == [*columns, "copy", "finish"]
    assert mix.count() > counts[4]


def test_odd_rows_and_empty_tables(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    benchmark = spark.createDataFrame([(None, None)], "item_id string, text string")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    rows = [
        (None, None, None, None, None),
        (1, None, "en", "a", None),
        (2, "", None, None, 0),
        (3, "the cat sat on the mat", "en", None, 22),
        (3, "the cat sat on the mat", "en", None, 22),
        (None, "the dog ran over the hill", "en", "a", 25),
    ]
    for name, kept in (("some", rows), ("none", [])):
        spark.createDataFrame(kept, schema).write.parquet(f"{scratch}/{name}/documents.parquet")
        benchmark.write.parquet(f"{scratch}/{name}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{scratch}/some").collect()} == {3, None}
    assert corpus_pipeline.run(spark, f"{scratch}/none").collect() == []
