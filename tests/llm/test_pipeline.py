"""The corpus pipeline over a small data folder."""

from __future__ import annotations

import corpus_pipeline
from strata.sources.tables import read_table


def test_pipeline_keeps_columns_and_clean_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.7 * docs.count(), name
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == ["doc_id", "token_ids"] and 0 < result.count() < docs.count()


def test_stages_judge_rows_without_or_with_repeated_ids(spark, data_root):
    """Rows made up from the data: copies of toxic documents and benchmark items, with no id or one that a clean row has."""
    data_dir = f"{data_root}/sf0.01"
    docs, labels, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "labels", "benchmark"))
    stages = dict(corpus_pipeline.STAGES)
    clean = "A plain note about the weather, the garden and nothing else at all."

    def with_rows(*rows):
        made = spark.createDataFrame(rows, "doc_id bigint, text string")
        return docs.unionByName(made, allowMissingColumns=True)

    toxic = docs.join(labels.where("toxic = 1"), "doc_id").join(stages["toxicity"](spark, docs, data_dir), "doc_id", "left_anti").first()["text"]
    item = benchmark.where("text IS NOT NULL").orderBy("item_id").first()["text"]
    for stage, bad in (("toxicity", toxic), ("decontamination", item)):
        kept = stages[stage](spark, with_rows((None, bad), (-5, bad), (-5, clean), (None, clean)), data_dir)
        assert sorted([r["doc_id"] for r in kept.where(kept.text == clean).collect()], key=repr) == [-5, None]
        assert kept.where(kept.text == bad).count() == 0
    for ids, left in (((-5, -5, None), [-5]), ((None, None), [None])):
        kept = stages["near_dedup"](spark, with_rows(*[(i, clean) for i in ids]), data_dir)
        assert [r["doc_id"] for r in kept.where(kept.text == clean).collect()] == left


def test_pipeline_stages_take_an_empty_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0, name
