"""The pipeline's stages get their rows in small parts, so that memory doesn't follow the length of texts."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from vitrine.llm.words import small_batches


def test_stages_get_long_texts_in_small_batches(spark, tmp_path, monkeypatch):
    # made-up texts for the test: 20 MB in 2,000 rows
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat(sha2(string(id), 256), 160) AS text")
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))

    def sizes(batches):
        for batch in batches:
            parts = [part.num_rows for part in small_batches([batch])]
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes], "most": [max(parts)], "n": [sum(parts)]})

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, root: docs.mapInArrow(sizes, "size long, most long, n long"))])
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.n for r in found) == 2000
    assert max(r.size for r in found) < 6 << 20 and max(r.most for r in found) * 10_240 <= 1 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
