"""Analysis of the page request log. A *download* is identified by feed, endpoint, season and run date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.functions.documents import get_total_pages, parse_page_envelope
from hooplake.operators.joins import join_groups
from hooplake.operators.ordering import with_row_number
from hooplake.operators.ranking import first_per_key
from hooplake.sources.paged_api import DOWNLOAD_KEY, PAGE_KEY
from hooplake.workspace import materialize, materialize_as_parquet

REQUEST_COLUMNS = ("request_id", *DOWNLOAD_KEY, "run_no", "page", "http_status")


def get_latest_runs(
    pages: DataFrame, download_key: Sequence[str] = DOWNLOAD_KEY
) -> DataFrame:
    """Return the requests from each download's latest run, which supersedes earlier runs on the same day."""
    latest_runs = pages.groupBy(*download_key).agg(F.max("run_no").alias("run_no"))
    return join_groups(pages, latest_runs, [*download_key, "run_no"], "left_semi")


def classify_requests(pages: DataFrame) -> DataFrame:
    """Return the requests without response bodies, adding a failure `reason` that is null on success."""
    reason = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") >= 400, "http_error")
        .when(parse_page_envelope().isNull(), "bad_body")
    )
    return pages.select(*REQUEST_COLUMNS, reason.alias("reason"))


def failed_pages(pages: DataFrame) -> DataFrame:
    """Return failed requests and whether a later run on the same day `recovered` the page."""
    requests = materialize(classify_requests(pages))
    successes = (
        requests.filter("reason IS NULL")
        .groupBy(*PAGE_KEY)
        .agg(F.max("run_no").alias("last_good_run"))
    )
    return join_groups(
        requests.filter("reason IS NOT NULL"), successes, PAGE_KEY, "left"
    ).selectExpr(*requests.columns, "(last_good_run > run_no) IS TRUE AS recovered")


def summarize_completeness(pages: DataFrame) -> DataFrame:
    """Summarize each download's reported page total, missing page count and received record count."""
    ids = F.expr(
        "transform(envelope.data, record -> from_json(record, 'id string').id) AS ids"
    )
    responses, totals = _get_responses_and_totals(pages, ids)
    received_count = (
        "count(DISTINCT good_page) FILTER (WHERE good_page BETWEEN 1 AND total_pages)"
    )
    return (
        join_groups(responses, totals, DOWNLOAD_KEY)
        .select("*", F.posexplode_outer("ids").alias("position", "id"))
        .groupBy(*DOWNLOAD_KEY, "total_pages")
        .agg(
            F.expr(
                f"IF(total_pages < 0, 0, total_pages) - {received_count} AS missing_pages"
            ),
            F.count("position").alias("n_records"),
            F.count_distinct("id").alias("n_ids"),
        )
        .withColumn("is_complete", F.expr("missing_pages <=> 0"))
    )


def missing_pages(pages: DataFrame) -> DataFrame:
    """Return the ranges (`first_page` to `last_page`) with no successful response in each download's latest run."""
    responses, totals = _get_responses_and_totals(pages)
    received = join_groups(responses, totals, DOWNLOAD_KEY).filter(
        "good_page BETWEEN 1 AND total_pages"
    )
    # A gap ends just before a successful page or at the last page.
    gap_ends = (
        received.selectExpr(*DOWNLOAD_KEY, "good_page - 1L AS last_page")
        .distinct()
        .union(totals)
    )
    first_page = (
        F.lag(F.col("last_page"), 1, -1).over(
            Window.partitionBy(*DOWNLOAD_KEY).orderBy("last_page")
        )
        + 2
    )
    return gap_ends.select(
        *DOWNLOAD_KEY, first_page.alias("first_page"), "last_page"
    ).filter("first_page <= last_page")


def plan_rerun(
    pages: DataFrame,
    calls_per_minute: int = 60,
    max_probe_pages: int = 14,
    max_pages: int = 1_000_000,
) -> DataFrame:
    """Return the pages that `download` would request for each logged download, with their latest responses.

    A download is aborted if none of its first `max_probe_pages` pages reports a total of `max_pages` or less.
    The defaults match `download`, whose retry limit allows that many probe pages. `requested_at` is each
    request's scheduled time, evenly spaced after the last logged request, in ascending page order.
    """
    parsed = pages.withColumn("envelope", parse_page_envelope()).select(
        *REQUEST_COLUMNS,
        F.array_size("envelope.data").alias("n_records"),
        get_total_pages(F.col("envelope")).alias("announced"),
    )
    parsed = parsed.withColumn("page", F.expr("IF(page = 0, 1, page)"))
    dedup_order = [
        F.desc_nulls_last("run_no"),
        F.isnull("n_records").asc(),
        F.desc("request_id"),
    ]
    responses = materialize_as_parquet(
        first_per_key(parsed, PAGE_KEY, dedup_order), "last-answers"
    )

    requests = join_groups(
        _get_pages_to_request(responses, max_probe_pages, max_pages),
        responses,
        PAGE_KEY,
        "left",
    )
    # All downloads share the rate limit, so their requests go in a single queue.
    queued = materialize_as_parquet(
        requests.withColumn("queue", F.lit(0)), "asked-pages"
    )
    numbered = with_row_number(
        queued, ["queue"], [F.col(name) for name in ("page", *DOWNLOAD_KEY)], "place"
    )
    start = pages.selectExpr(
        "nvl(max(requested_at), TIMESTAMP_NTZ '1970-01-01') AS start"
    )
    return numbered.crossJoin(F.broadcast(start)).selectExpr(
        *PAGE_KEY,
        f"timestampadd(MILLISECOND, place * ceil(60000 / {calls_per_minute}), start) AS requested_at",
        "http_status",
        "zeroifnull(n_records) AS n_records",
        "n_records IS NULL AS skipped",
        "download_failure",
    )


def _get_pages_to_request(
    responses: DataFrame, max_probe_pages: int, max_pages: int
) -> DataFrame:
    """List each download's pages from 1 to its final total, or the probe pages and `download_failure` if none."""
    page_window = Window.partitionBy(*DOWNLOAD_KEY).orderBy("page")
    totals = responses.filter(f"page >= 1 AND announced <= {max_pages}").select(
        *DOWNLOAD_KEY,
        F.min("page").over(page_window).alias("first_page"),
        F.lead("page").over(page_window).alias("next_page"),
        F.max(F.greatest("page", "announced"))
        .over(page_window)
        .cast("int")
        .alias("reach"),
    )
    # The page total can grow, and is final once the next page that reports a total is beyond it.
    final_totals = totals.filter(
        f"first_page <= {max_probe_pages} AND (next_page IS NULL OR next_page > reach)"
    )
    last_pages = final_totals.groupBy(*DOWNLOAD_KEY).agg(
        F.min("reach").alias("last_page")
    )
    reason = f"IF(any(page BETWEEN 1 AND {max_probe_pages} AND announced IS NOT NULL), 'impossible_total', 'no_total') AS reason"
    return join_groups(
        responses.groupBy(*DOWNLOAD_KEY).agg(F.expr(reason)),
        last_pages,
        DOWNLOAD_KEY,
        "left",
    ).selectExpr(
        *DOWNLOAD_KEY,
        f"explode(sequence(1, nvl(last_page, {max_probe_pages}))) AS page",
        "IF(last_page IS NULL, reason, NULL) AS download_failure",
    )


def _get_responses_and_totals(
    pages: DataFrame, *extra_columns: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the latest runs' responses with their `good_page`, and each download's `total_pages`."""
    good_page = F.expr(
        "CASE WHEN envelope IS NOT NULL THEN IF(page = 0, 1, page) END AS good_page"
    )
    responses = materialize(
        get_latest_runs(pages)
        .withColumn("envelope", parse_page_envelope())
        .select(
            *DOWNLOAD_KEY,
            good_page,
            get_total_pages(F.col("envelope")).alias("announced"),
            *extra_columns,
        )
    )
    return responses, responses.groupBy(*DOWNLOAD_KEY).agg(
        F.max("announced").alias("total_pages")
    )
