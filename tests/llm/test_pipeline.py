"""The corpus pipeline on made-up rows: what each stage drops, and that columns come through."""

from collections import Counter

from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts():
    """Made up for the test: distinct texts in two invented languages, with copies and junk."""
    own = [" ".join(f"{w}{i}x{j % 7}" for j in range(60) for w in (["thing", "other"] if i % 2 else ["größe", "straße"])) for i in range(40)]
    return own + [own[3], own[4].replace(" ", "\n\t"), own[5] + " end", None, "", "12 34 !!"]


def test_stages(spark, tmp_path):
    rows = [(i, t, None if i % 9 == 8 else "yx"[i % 2], f"s{i % 3}" if i % 5 else None, 0) for i, t in enumerate(_texts())]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for i, (_, stage) in enumerate(STAGES[:-1]):
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == set(range(43))
    assert left[1] == set(range(40)) | {42}
    assert left[2] == left[3] and set(range(40)) >= left[2]
    packed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == left[3]


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0


def test_sequences_keep_the_mixed_order(spark, tmp_path):
    """Sources take turns in the table; made-up texts of few lengths leave the packing free to part them."""
    rows = [(i, "word " * (300 + 100 * (i % 5)), None, f"s{i % 2}", 0) for i in range(4000)]
    spark.createDataFrame(rows, COLUMNS).repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/docs")
    packed = dict(STAGES)["pack_sequences"](spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path)).collect()
    firsts = {}
    for r in packed:
        firsts[r.sequence_id] = min(r.doc_id, firsts.get(r.sequence_id, r.doc_id))
    assert sorted(firsts) == list(range(len(firsts)))
    assert [firsts[i] for i in range(len(firsts))] == sorted(firsts.values())
    for part in range(8):
        seen = Counter(r.doc_id % 2 for r in packed if r.sequence_id * 8 // len(firsts) == part)
        assert 0.4 < seen[0] / seen.total() < 0.6
