"""Raw lines count as statuses only if they are one whole JSON document."""

from __future__ import annotations

from postlens.plans.feed import ingest_status_json, read_ingested
from postlens.schemas import STATUS_JSON


def test_only_whole_documents_are_statuses(spark, scratch_dir):
    status = '{"id": 1, "user": {"id": 2}, "text": "hi"}'  # made-up lines
    lines = [status, status + status, status + " junk", status.replace('"', "'"), status + ",", f" {status} ", '{"id":']
    table = spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)], STATUS_JSON)
    table.write.parquet(f"{scratch_dir}/full/status_json.parquet")
    table.limit(0).write.parquet(f"{scratch_dir}/none/status_json.parquet")
    full = ingest_status_json(spark, f"{scratch_dir}/full", f"{scratch_dir}/a")
    assert sorted(r.line_id for r in full.collect()) == [0, 5]
    assert sorted(r.line_id for r in read_ingested(spark, f"{scratch_dir}/a", "junk").collect()) == [1, 2, 3, 4, 6]
    assert ingest_status_json(spark, f"{scratch_dir}/none", f"{scratch_dir}/b").count() == 0
