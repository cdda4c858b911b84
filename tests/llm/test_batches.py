import pyarrow as pa

from gaugeflow.llm.batches import ARROW_BATCH_BYTES_KEY, limit_arrow_batches


def test_limits_arrow_batch_size_without_dropping_rows(spark):
    session = spark.newSession()
    limit_arrow_batches(session)
    texts = session.range(0, 100, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    batch_stats = texts.mapInArrow(
        lambda batches: (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        ),
        "n_rows long, n_bytes long",
    )
    n_rows, max_batch_bytes = batch_stats.selectExpr(
        "sum(n_rows)", "max(n_bytes)"
    ).first()
    assert n_rows == 100
    assert max_batch_bytes < 2_500_000


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    limit_arrow_batches(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
