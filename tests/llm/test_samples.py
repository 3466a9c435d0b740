from pyspark.sql import functions as F

from larder.llm.samples import fit_in_task, labelled_sample, smallest_hashes


def test_samples_are_bounded_and_repeatable(documents):
    docs = documents([(i, f"t{i}", "s" if i % 2 else None) for i in range(3000)])
    first = {r.doc_id for r in smallest_hashes(docs, 200).collect()}
    assert len(first) == 200 and first < {r.doc_id for r in smallest_hashes(docs.repartition(7), 900).collect()}
    assert smallest_hashes(docs, 5000).count() == 3000
    texts, labels = labelled_sample(docs, "source", 5000)
    assert len(texts) == 1500 and set(labels) == {"s"}


def test_a_model_fitted_in_a_task_sees_the_same_sample(documents):
    rows = documents([(i, f"text {i}", "a") for i in range(60)] + [(60, None, "a")]).withColumn("label", F.expr("IF(doc_id % 5 = 0, NULL, CAST(doc_id % 2 AS INT))"))
    fit = lambda texts, labels: (texts.to_pylist(), labels)
    for size in (20, 100):
        assert fit_in_task(rows, "label", size, fit) == fit(*labelled_sample(rows, "label", size))
    assert fit_in_task(rows.limit(0), "label", 20, fit) == ([], [])
