"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_unlabelled_documents_stay(spark):
    texts = ["A clean text.", "Другой текст", None, "", "12 !"]
    docs = spark.createDataFrame([(i, t, None, "web", 1) for i, t in enumerate(texts)], COLUMNS)
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1}


def test_missing_and_repeated_ids(spark):
    # Made-up contacts in texts that lack an id or share one.
    copied = "one text that landed twice under the same id"
    texts = [(None, "write to a@b.example soon"), (None, "nothing to hide in this one"), (1, copied), (1, copied)]
    texts += [(2, "my address is long.name@host.example"), (2, "call +1 555 010 2030 in the morning")]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in texts], COLUMNS)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.redact_personal_data):
        docs = stage(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == [
        (0, "nothing to hide in this one"), (0, "write to [EMAIL] soon"), (1, copied),
        (2, "call [PHONE] in the morning"), (2, "my address is [EMAIL]"),
    ]


def test_further_columns_stay_as_they_are(spark, tmp_path):
    names = ["score", "row_id", "own_id", "found_id", "text_key", "row", "spans", "id", "lang_pred", "kept"]
    texts = [f"The {w} writes to someone at {w}@host.example every single day." for w in ("miller", "baker", "smith")]
    rows = [(i, t, "en", "web", 1, *range(10 * i, 10 * i + 10)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS + "".join(f", {n} int" for n in names))
    spark.createDataFrame([(1, "nothing of this occurs anywhere")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(r[5:] for r in kept.collect()) == [r[5:] for r in rows]
    assert {r.text for r in kept.collect()} == {t.replace(t.split()[6], "[EMAIL]") for t in texts}


def test_whole_run(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir).collect()
    documents = {r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert packed and {r.doc_id for r in packed} < documents
    filled = {}
    for piece in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert max(filled.values()) <= 2048


def test_no_documents(spark, small_dir, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
