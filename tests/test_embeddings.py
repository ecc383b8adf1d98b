"""How the audit of cached vectors spreads its work (all vectors made up for the test)."""

import re

from itemflow.operators.embeddings import embedding_cache_audit


def test_audit_does_not_gather_the_vectors_of_a_model_in_one_task(spark):
    rows = [(f"item {k}", "m1", [1.0, 0.0] if k else [1.0], k) for k in range(40)] + [("item 1", "m1", None, 41)]
    cached = spark.createDataFrame(rows, "item_text string, model string, embedding array<float>, embedded_at int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        audit = embedding_cache_audit(cached)
        plan = spark._jvm.PythonSQLUtils.explainString(audit._jdf.queryExecution(), "simple")
        assert audit.first()[:7] == ("m1", 41, 40, 1, 2, 1, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    sent = re.findall(r"Exchange hashpartitioning\(model#\d+, \d+\).*\n\W*(\w+)", plan)
    assert sent and all("Aggregate" in step for step in sent)
