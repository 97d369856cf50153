import random

import corpus_pipeline
from tests.llm.test_copies import prose


def test_each_stage_takes_effect(spark, data_root, tmp_path):
    draw = random.Random(3)
    # Made-up documents: copies, near copies, a shared passage, and one without letters.
    a, b, c, passage = prose(draw, 200), prose(draw, 200), prose(draw, 200), prose(draw, 60)
    texts = [a, a, a + " More.", f"{b} {passage}", f"{passage} {c}", "12 34 ##", prose(draw, 3000)]
    rows = [(k, t, "en" if k != 5 else None, "made up", len(t)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert name == "packed" or docs.columns == columns
        if name == "without_repeats":
            cut = {r.doc_id: r for r in docs.collect()}
    assert left == [{0, 1, 2, 3, 4, 6}, {1, 2, 3, 4, 6}, {1, 3, 4, 6}, {1, 3, 4, 6}, {1, 3, 4, 6}]
    assert cut[4].text.strip() == c and cut[4].n_chars == len(cut[4].text)


def test_pipeline_runs_over_whole_tables(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert pieces.select("doc_id").distinct().count() > 100
