"""Test Arrow batch sizing and Python worker memory retention between tasks."""

import gc
import weakref

import pyarrow as pa
from pyspark.sql import functions as F

from crossfoot.llm import batches, queries, tokens
from crossfoot.llm.tokens import TokenizationConfig

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_map_batches_limits_batch_size_for_long_texts(spark):
    def measure_batches(batch_iter):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in batch_iter
        )

    texts_df = spark.range(0, 2_000, 1, 1).select(
        F.repeat(F.lit("x"), 10_000).alias("text")
    )
    batch_stats = batches.map_batches(
        texts_df, measure_batches, "rows long, size long"
    ).collect()

    assert sum(batch.rows for batch in batch_stats) == 2_000
    assert max(batch.size for batch in batch_stats) < 3 << 20


def test_preserves_user_configured_batch_size_limit(spark, settings):
    settings({MAX_BATCH_BYTES_KEY: "1000"})
    batches.limit_arrow_batch_size(spark)

    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1000"


def test_worker_caches_tokenizer_until_a_different_task_runs():
    tokenization = TokenizationConfig.named(queries.TOKENIZER, queries.END_ID)

    def run_task(task, **kwargs):
        list(batches._run_task(task, kwargs, []))

    run_task(tokens.cut_pieces, tokenization=tokenization)
    encoder_ref = weakref.ref(tokens._load_encoder(tokenization.tokenizer_file))
    run_task(tokens.cut_pieces, tokenization=tokenization)
    assert encoder_ref() is not None
    run_task(iter)
    assert encoder_ref() is None


def test_worker_excludes_imported_modules_from_gc(spark):
    def check_gc_tracking(batch_iter):
        list(batch_iter)
        is_tracked = any(obj is vars(pa) for obj in gc.get_objects())
        return [pa.record_batch({"searched": [is_tracked]})]

    results = batches.map_batches(
        spark.range(0, 2, 1, 2), check_gc_tracking, "searched boolean"
    ).collect()

    assert [row.searched for row in results] == [False, False]


def test_coalesces_small_batches_to_target_size():
    small_batches = [pa.record_batch({"n": [n]}) for n in range(5)]
    coalesced = batches.coalesce_batches(small_batches, 2 * small_batches[0].nbytes)

    assert [batch["n"].to_pylist() for batch in coalesced] == [[0, 1], [2, 3], [4]]
