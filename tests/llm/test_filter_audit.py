import itertools
import random
import re

from larder.llm.filter_audit import count_failures, filter_interactions, filter_orders

SCHEMA = "doc_id bigint, text string, source string, part string, mask string"


def plain_audit(rows, labels):
    """The audit by applying every order of filters to every document."""
    fails = []
    for doc_id, text, source in rows:
        text, ids = text or "", [i for i, t, _ in rows if (t or "") == (text or "")]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any(i is not None and (doc_id is None or i < doc_id) for i in ids)
        failed = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  bool(re.search("[#$%&*|]", text)), earlier]
        fails.append((source or "", {f for f, x in zip("ABCDE", failed) if x}, *labels.get(doc_id, (0, 0))))
    expected = {}
    for part in {f[0] for f in fails}:
        docs = [f for f in fails if f[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                total[name] += len(removed)
                expected[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in d[1] for d in docs) - len(removed), sum(d[1] == {name} for d in docs),
                    sum(d[2] == 1 for d in removed), sum(d[3] == 1 for d in removed)]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return expected


def made_up_documents(prose):
    # Made-up texts that fail various filters, with copies across sources.
    texts = [prose(220, 1), prose(210, 2), prose(10, 3), "A B C", "x " * 300, "# " + prose(220, 4), prose(90, 5) + " %", "", None, "É " * 250]
    rows = [(i, random.Random(i).choice(texts), random.Random(-i).choice(["a", "b", None, ""])) for i in range(80)]
    return rows + [rows[5], rows[5], (None, texts[0], "a"), (None, texts[0], "b"), (None, "alone", "a"), (None, "alone", "a")]


def counted(result):
    return {(r.part, r.filter_order, r.step): list(r[3:]) for r in result.collect()}


def test_every_order_of_files_gives_the_plain_result(spark, prose, tmp_path):
    rows, labels = made_up_documents(prose), {i: (i % 2, int(i % 5 == 0)) for i in range(0, 80, 3)}
    known = spark.createDataFrame([(i, q, t, "x") for i, (q, t) in labels.items()], "doc_id bigint, quality int, toxic int, source string")
    files, state = f"{tmp_path}/documents", f"{tmp_path}/state"
    stream = lambda: spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(files)
    parts = [rows[60:], rows[25:60], rows[:25]]  # smaller ids come later and take the place of the first ones
    for part in parts[:2]:
        spark.createDataFrame([(*r, "p", "m") for r in part], SCHEMA).coalesce(1).write.mode("append").parquet(files)
    assert counted(filter_orders(count_failures(stream(), known, state))) == plain_audit(sum(parts[:2], []), labels)
    spark.createDataFrame([(*r, "p", "m") for r in parts[2]], SCHEMA).coalesce(1).write.mode("append").parquet(files)
    for _ in range(2):  # a second run finds no new file and changes nothing
        assert counted(filter_orders(count_failures(stream(), known, state))) == plain_audit(rows, labels)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_interactions(spark, str(tmp_path)).collect() == []
