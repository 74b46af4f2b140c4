"""Parse API call logs (one row per page attempt) and audit what each request returned.

A log can be written by ``sources.paging`` or any other client and must follow ``CALL_SCHEMA``.
Attempts for a page are ordered by ``response_id``, and each request belongs to one feed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.functions import envelopes, variants
from crossfoot.operators import responses
from crossfoot.operators.ordering import top_n_per_group
from crossfoot.sources.replies import BUSY, CANCELLED

CALL_SCHEMA = (
    "response_id bigint, request_id bigint, account_id bigint, feed string, arguments string, "
    "page_no int, page_size int, max_pages int, attempt int, received_at timestamp_ntz, "
    "elapsed_ms bigint, transport_error string, structured_body string, text_body string"
)
AUDIT_SCHEMA = (
    "request_id bigint, feed string, calls bigint, pages bigint, records bigint, "
    "declared_total bigint, elapsed_ms bigint, stop_reason string, complete boolean"
)
FAILED_OUTCOMES = ("deadline", "failed")
TRANSPORT_ERRORS = ("timeout", "disconnect", "unreachable")


@dataclass(frozen=True)
class FetchPolicy:
    """Retry and deadline policy for API requests.

    Attributes:
        attempts: The maximum number of attempts per page.
        retryable: The transport errors to retry. If ``busy`` is included, an error response that
            reports an overloaded server is logged as ``busy``.
        retry_wait_seconds: The backoff after the first failure; it grows linearly with each one.
        deadline_ms: The total time limit across all calls of a request; ``None`` for no limit.
        feed_deadlines_ms: Per-feed deadline overrides.
        counted_field: If set, only records with this field count towards the declared total. Use it
            where a grand-total record would otherwise stop pagination one page early.
    """

    attempts: int = 3
    retryable: Sequence[str] = (*TRANSPORT_ERRORS, CANCELLED, BUSY)
    retry_wait_seconds: float = 0.5
    deadline_ms: int | None = 300_000
    feed_deadlines_ms: Mapping[str, int | None] = field(default_factory=dict)
    counted_field: str | None = None

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A page needs at least one attempt")

    def deadline_for(self, feed: str) -> int | None:
        """Return the request deadline for a feed, in milliseconds."""
        return self.feed_deadlines_ms.get(feed, self.deadline_ms)


def parse_calls(calls_df: DataFrame) -> DataFrame:
    """Parse response envelopes and flag calls with no transport or API error as ``accepted``."""
    is_accepted = F.isnull("transport_error") & ~envelopes.is_error(F.col("payload"))
    parsed_df = responses.parse_envelopes(responses.decode(calls_df)).withColumn(
        "accepted", is_accepted
    )
    return parsed_df.drop("structured_body", "text_body")


def trace_pages(parsed_df: DataFrame, policy: FetchPolicy) -> DataFrame:
    """Return one row per page with whether pagination ``reached`` it and why its request stopped.

    Response bodies are reduced to counts before the shuffle, so only narrow rows are shuffled.
    Attempts beyond the limit are dropped, so window partitions are bounded by a request's pages.
    """
    request_window = Window.partitionBy("request_id")
    ordered_window = request_window.orderBy("page_no")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    page_no = F.col("page_no")
    record_count = F.zeroifnull("record_count")
    is_valid_page = page_no >= 0
    cumulative_count = F.sum(F.when(is_valid_page, F.col("counted"))).over(
        cumulative_window
    )
    page_stop_reason = (
        F.when(~F.col("accepted"), "failed")
        .when(F.isnull("page_size"), "unpaged")
        .when(record_count == 0, "empty_page")
        .when(cumulative_count >= F.col("declared_total"), "total_reached")
        .when(record_count < F.col("page_size"), "short_page")
        .when(page_no + 1 >= F.col("max_pages"), "page_cap")
    )
    is_reached = (
        F.count_if(is_valid_page & F.isnull("stop")).over(preceding_window) == page_no
    )
    elapsed_ms = F.zeroifnull(
        F.sum(F.when(F.col("reached"), F.col("page_ms"))).over(request_window)
    )
    last_stop_reason = F.max(F.when(F.col("reached"), F.col("stop"))).over(
        request_window
    )
    request_stop_reason = F.when(elapsed_ms > _deadline(policy), "deadline").otherwise(
        F.coalesce(last_stop_reason, F.lit("failed"))
    )
    return (
        _page_outcomes(parsed_df, policy)
        .withColumn("stop", page_stop_reason)
        .withColumn("reached", is_reached)
        .withColumns({"elapsed_ms": elapsed_ms, "stop_reason": request_stop_reason})
    )


def audit(pages_df: DataFrame) -> DataFrame:
    """Return pagination totals, the ``stop_reason`` and a ``complete`` flag for each request.

    A request is incomplete if it failed, exceeded its deadline, hit its page limit, got a page with
    no record array or with a record too large to parse, or returned fewer records than declared.
    """
    is_fetched = F.col("reached") & F.col("accepted")
    is_truncated = F.col("stop_reason").isin(*FAILED_OUTCOMES, "page_cap")
    is_unreadable = F.isnull("record_count") | (F.col("unreadable") > 0)
    has_all_records = F.zeroifnull("declared_total") <= F.col("records")
    return (
        pages_df.groupBy("request_id")
        .agg(
            F.min("feed").alias("feed"),
            F.sum(F.when(F.col("reached"), F.col("calls")).otherwise(0)).alias("calls"),
            F.count_if(is_fetched).alias("pages"),
            F.zeroifnull(F.sum(F.when(is_fetched, F.col("record_count")))).alias(
                "records"
            ),
            F.max_by("declared_total", F.when(is_fetched, F.col("page_no"))).alias(
                "declared_total"
            ),
            F.max("elapsed_ms").alias("elapsed_ms"),
            F.min("stop_reason").alias("stop_reason"),
            (F.count_if(is_fetched & is_unreadable) == 0).alias("complete"),
        )
        .withColumn("complete", F.col("complete") & ~is_truncated & has_all_records)
    )


def get_delivered_response_ids(pages_df: DataFrame) -> DataFrame:
    """Return each reached, accepted ``response_id``, excluding failed or timed-out requests."""
    delivered_df = pages_df.filter("reached AND accepted").filter(
        ~F.col("stop_reason").isin(*FAILED_OUTCOMES)
    )
    return delivered_df.select("response_id")


def replace_bodies_with_counts(parsed_df: DataFrame, policy: FetchPolicy) -> DataFrame:
    """Replace each body with the number of records ``counted`` towards the declared total."""
    if "records" not in parsed_df.columns:
        return parsed_df
    record_count = F.col("record_count")
    if policy.counted_field:
        records_with_field = F.filter(
            "records",
            lambda record: variants.get_text_field(record, policy.counted_field) != "",
        )
        record_count = F.array_size(records_with_field)
    payload_cols = (
        "arguments",
        "body",
        "payload",
        "records",
        "records_path",
        "record_texts",
    )
    return parsed_df.withColumn("counted", record_count).drop(*payload_cols)


def filter_valid_attempts(calls_df: DataFrame, policy: FetchPolicy) -> DataFrame:
    """Deduplicate calls by ``response_id`` and drop attempts beyond the per-page limit."""
    ids_df = calls_df.select("request_id", "page_no", "response_id").distinct()
    allowed_ids_df = top_n_per_group(
        ids_df, ["request_id", "page_no"], ["response_id"], policy.attempts
    )
    return calls_df.dropDuplicates(["response_id"]).join(
        allowed_ids_df, "response_id", "left_semi"
    )


def _page_outcomes(parsed_df: DataFrame, policy: FetchPolicy) -> DataFrame:
    """Return the call count, elapsed time and last response for each page.

    Attempts after the first success or non-retryable error are ignored.
    """
    page_keys = ["request_id", "page_no"]
    response_cols = [
        "response_id",
        "feed",
        "page_size",
        "max_pages",
        "record_count",
        "declared_total",
    ]
    response_cols.append("unreadable")
    attempts_df = replace_bodies_with_counts(parsed_df, policy).select(
        *page_keys,
        *response_cols,
        "elapsed_ms",
        "accepted",
        "counted",
        F.coalesce(
            ~F.col("transport_error").isin(*policy.retryable), F.lit(True)
        ).alias("final"),
    )
    preceding_window = Window.partitionBy(*page_keys).orderBy("response_id")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        top_n_per_group(
            attempts_df.distinct(), page_keys, ["response_id"], policy.attempts
        )
        .withColumn("needed", F.count_if("final").over(preceding_window) == 0)
        .filter("needed")
        .groupBy(*page_keys)
        .agg(
            F.count("*").alias("calls"),
            F.sum("elapsed_ms").alias("page_ms"),
            F.max(F.struct(*response_cols, "counted", "accepted")).alias("last"),
        )
        .select(*page_keys, "calls", "page_ms", "last.*")
    )


def _deadline(policy: FetchPolicy) -> Column:
    deadline = F.lit(policy.deadline_ms).cast("long")
    for feed, feed_deadline_ms in policy.feed_deadlines_ms.items():
        deadline = F.when(F.col("feed") == feed, F.lit(feed_deadline_ms)).otherwise(
            deadline
        )
    return deadline
