import corpus_pipeline


def test_stages_take_effect(spark, prose, tmp_path):
    # Made-up documents: every tenth is toxic, 201 copies 200, 202 holds a benchmark passage, 203 a mail address.
    rows = [(i, prose(60, i) + (" grumble" if i % 10 == 0 else ""), "en", "ab"[i % 2], 0) for i in range(200)]
    passage = prose(40, 5000)
    rows += [(200, prose(60, 999), "en", "a", 0), (201, prose(60, 999), "en", "a", 0), (202, f"so {passage}", "en", "b", 0),
             (203, f"{prose(60, 998)} to ann@example.com", "en", "b", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(150)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert len(left["toxicity"].keys() & {i for i in range(200) if i % 10 == 0}) <= 1 and len(left["toxicity"]) >= 180
    assert left["toxicity"].keys() - left["near copies"].keys() == {201}
    assert left["near copies"].keys() - left["decontamination"].keys() == {202}
    assert left["personal data"][203].text.endswith("to [EMAIL]")
    assert all(r.mix_taken > 0 for r in left["mixing"].values())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(left["mixing"])


def test_stages_keep_odd_rows_whole(spark, documents, prose, tmp_path):
    # Made-up documents: a repeated row, two texts under one doc_id, no doc_id, no text, a mail address in one of two.
    rows = [(1, prose(60, 1), "a"), (1, prose(60, 1), "a"), (2, prose(60, 2), "a"), (2, f"{prose(60, 3)} to ann@example.com", None),
            (None, prose(60, 4), "b"), (3, None, "b"), (4, "", None)]
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    docs = documents(rows)
    kept = stages["near copies"](spark, docs, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted({(i or 0, t or "") for i, t, _ in rows})
    clean = {(r.doc_id, r.text) for r in stages["personal data"](spark, kept, str(tmp_path)).collect()}
    assert {(2, prose(60, 2)), (2, f"{prose(60, 3)} to [EMAIL]"), (3, None), (4, "")} <= clean
    mixed = stages["mixing"](spark, kept, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in mixed) == [0, 1, 2, 2] and all(r.mix_size >= 60 for r in mixed)
    for stage in stages.values():
        empty = stage(spark, docs.limit(0), str(tmp_path))
        assert empty.count() == 0 and set(docs.columns) <= set(empty.columns)


def test_rows_without_a_doc_id_are_judged_too(spark, documents, prose, tmp_path):
    # Made-up documents without a doc_id: one toxic, one with a benchmark passage, one clean.
    passage, clean = prose(30, 77), prose(60, 78)
    rows = [(i, prose(60, i) + (" grumble" if i % 2 else ""), "a") for i in range(200)]
    rows += [(None, prose(50, 79) + " grumble", "a"), (None, f"{prose(9, 80)} {passage}", "a"), (None, clean, "a")]
    spark.createDataFrame([(i, 1, i % 2) for i in range(200)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages, docs = dict(corpus_pipeline.STAGES), documents(rows)
    for name in ("toxicity", "decontamination"):
        docs = stages[name](spark, docs, str(tmp_path))
    assert [r.text for r in docs.where("doc_id IS NULL").collect()] == [clean]
