"""Resolve a crawl's "not modified" revisit records to full responses.

A crawler stores no payload for a 304 response. The revisit record refers to the latest prior
full response for the same URL, provided the validators match, with some headers updated
(RFC 9111, section 4.3.4).

The as-of join sorts only URLs and timestamps, in range partitions, and computes a running count of responses.
That count is the join key between a revisit and its response. A skewed URL with a third of all captures is
therefore spread over many tasks, and the payloads are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    expr,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    when,
    xxhash64,
)

from tallystar.operators.ranking import running_totals
from tallystar.sources.storage import materialize

# Headers that a 304 response may update. Excludes cookies and headers that describe the stored payload.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Query parameters that track visitors and never affect the content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
_URL_PATTERN = r"(?i)^[\s<]*(?:https?://(?:www\.)?)?([^/?#>\s]*)([^?#>]*)\??([^#>]*)"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The host is lowercased. The HTTP(S) scheme, ``www.``, default port, fragment and tracking
    parameters are removed, and the remaining query parameters are sorted.
    """
    host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return concat(
        nullif(regexp_replace(lower(host), r"\.?(:80|:443)?$", ""), lit("")),
        regexp_replace(path, "^$", "/"),
        regexp_replace(array_join(sort_array(query_params), "&"), "^(?=.)", "?"),
    )


def find_latest_prior_response(captures_df: DataFrame) -> DataFrame:
    """Match each ``revisit`` to its ``original``, the latest strictly earlier response for the same URL.

    ``captures_df`` must have a unique ``capture``, plus ``url``, ``captured_at``, ``is_response`` and
    ``tie_breaker``. For equal timestamps, the highest ``tie_breaker`` counts as the latest.
    """
    # Sort by the hash first to spread one host's URLs across all range partitions.
    sort_cols = [
        xxhash64("url"),
        *map(col, ("url", "captured_at", "is_response", "tie_breaker", "capture")),
    ]
    timeline_df = running_totals(
        captures_df, sort_cols, {"responses": col("is_response").cast("long")}
    )
    revisits_df = timeline_df.filter("NOT is_response").selectExpr(
        "url", "responses", "capture AS revisit"
    )
    responses_df = timeline_df.filter("is_response").selectExpr(
        "url", "responses", "capture AS original"
    )
    return revisits_df.join(responses_df, ["url", "responses"]).select(
        "revisit", "original"
    )


def _get_header(headers_col: str, name: str) -> Column:
    """Return the last non-empty value of a header, or null if there is none."""
    return expr(
        f"try_element_at(filter({headers_col}, h -> lower(h.name) = '{name}' AND h.value <> ''), -1).value"
    )


def _classify_outcome() -> Column:
    etags = [
        regexp_replace(_get_header(headers_col, "etag"), "^W/", "")
        for headers_col in ("headers", "stored.headers")
    ]
    last_modified_matches = _get_header("headers", "last-modified") == _get_header(
        "stored.headers", "last-modified"
    )
    # Each comparison is null if either side lacks the validator, and ``least`` ignores nulls.
    validators_match = least(
        coalesce(etags[0] == etags[1], last_modified_matches),
        expr("lower(payload_digest) = lower(stored.payload_digest)"),
        expr("refers_to = stored.record_id"),
    )
    outcome = create_map(
        lit(True), lit("resolved"), lit(False), lit("validator_mismatch")
    )[validators_match]
    return when(isnull("stored"), "no_earlier_response").otherwise(
        coalesce(outcome, lit("no_validator"))
    )


def _merge_headers(permitted_headers: Sequence[str]) -> Column:
    permitted_names = lit([name.lower() for name in permitted_headers]).cast(
        "array<string>"
    )
    revisit_headers = expr("nvl(headers, array())")
    updated_headers = F.filter(
        revisit_headers, lambda new: array_contains(permitted_names, lower(new["name"]))
    )
    unchanged_headers = F.filter(
        expr("nvl(stored.headers, array())"),
        lambda old: ~exists(
            updated_headers, lambda new: lower(new["name"]) == lower(old["name"])
        ),
    )
    return concat(unchanged_headers, updated_headers)


def resolve_revisits(
    records_df: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in the records read by :mod:`tallystar.llm.warc`.

    A full response has status 200 and is not truncated. The ``outcome`` is one of:

    * ``resolved``: ``payload`` and ``headers`` come from the response, with the revisit's
      ``permitted_headers`` replacing those of the same name. Both are null for any other outcome.
    * ``validator_mismatch``: the ETags (weak comparison, falling back to Last-Modified) or the payload
      digests differ, or the revisit refers to another record. Older responses are not tried.
    * ``no_validator``: the revisit and the response have none of these validators in common.
    * ``no_earlier_response``: no prior response exists, or the revisit's URL or date cannot be parsed.

    A response with the same timestamp as the revisit does not count as earlier. Ties between responses are
    broken deterministically by a hash of record id and payload. Duplicate responses never cause join
    fan-out, while duplicate revisits each produce a row.
    """
    is_response = expr(
        "lower(record_type) = 'response' AND status = 200 AND truncated IS NOT TRUE"
    )
    is_revisit = expr(
        "lower(record_type) = 'revisit' AND (status = 304 OR profile LIKE '%/server-not-modified')"
    )
    captures_df = records_df.filter(is_response | is_revisit).select(
        monotonically_increasing_id().alias("capture"),
        canonicalize_url(col("target_uri")).alias("url"),
        col("warc_date").try_cast("timestamp").alias("captured_at"),
        is_response.alias("is_response"),
        xxhash64("record_id", "payload").alias("tie_breaker"),
        *(
            "record_id",
            "target_uri",
            "refers_to",
            "payload_digest",
            "headers",
            "payload",
        ),
    )
    captures_df = materialize(captures_df, "captures", compression="zstd")
    matches_df = find_latest_prior_response(
        captures_df.select(
            "capture", "url", "captured_at", "is_response", "tie_breaker"
        ).dropna()
    )
    responses_df = captures_df.filter("is_response").selectExpr(
        "capture AS original",
        "struct(record_id, captured_at, payload_digest, headers, payload) AS stored",
    )
    is_resolved = col("outcome") == "resolved"
    return (
        captures_df.filter("NOT is_response")
        .join(matches_df.withColumnRenamed("revisit", "capture"), "capture", "left")
        # Give unmatched revisits distinct join keys that match nothing, to avoid skew on null.
        .withColumn("original", expr("nvl(original, ~capture)"))
        .join(responses_df, "original", "left")
        .withColumn("outcome", _classify_outcome())
        .select(
            *("record_id", "target_uri", "url", "captured_at", "outcome"),
            col("stored.record_id").alias("original_id"),
            col("stored.captured_at").alias("original_at"),
            when(is_resolved, _merge_headers(permitted_headers)).alias("headers"),
            when(is_resolved, col("stored.payload")).alias("payload"),
        )
    )
