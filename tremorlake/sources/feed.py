"""The feed source: building requests per window, fetching them in
parallel, and decoding response bodies into FeatureCollection records.

A transport maps request rows to response rows.  Two are provided:
``http_transport`` fetches live URLs inside executor tasks, and
``recorded_transport`` replays responses already captured in a table of
fetch attempts (one row per attempt, newest wins), which is how
backfills rerun without touching the network.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.schemas import CORRUPT_COLUMN, FEED, FEED_AS_TEXT

WINDOW_KEY = ["feed_id", "window_start", "window_end"]

RESPONSE_SCHEMA = (
    "feed_id bigint, window_start date, window_end date, request_url string, "
    "fetched_at timestamp_ntz, http_status int, content_type string, body string"
)


def request_url(base_url: Column | str, start: Column | str, end: Column | str) -> Column:
    """``base?format=geojson&starttime=YYYY-MM-DD&endtime=YYYY-MM-DD``."""
    def col(c: Column | str) -> Column:
        return F.col(c) if isinstance(c, str) else c

    return F.concat(
        col(base_url),
        F.lit("?format=geojson&starttime="),
        F.date_format(col(start), "yyyy-MM-dd"),
        F.lit("&endtime="),
        F.date_format(col(end), "yyyy-MM-dd"),
    )


def http_transport(requests: DataFrame, parallelism: int, timeout_s: float = 60.0) -> DataFrame:
    """Fetch every ``request_url`` with one HTTP GET inside executor tasks.

    ``parallelism`` caps the number of concurrent connections to the
    endpoint.  A timeout or connection error gives a row with null
    status and body, which the loader reports as ``no_response``.
    Responses should be landed before use: task retries repeat requests.
    """
    import datetime
    import urllib.error
    import urllib.request

    import pandas as pd

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One response at a time, as a single body may be large.
        for pdf in batches:
            for n, url in enumerate(pdf["request_url"]):
                at = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
                status = ctype = body = None
                try:
                    with urllib.request.urlopen(url, timeout=timeout_s) as r:
                        body = r.read().decode("utf-8", errors="replace")
                        # A file:// read that succeeds has no status code; count it as 200.
                        status, ctype = r.status if r.status is not None else 200, r.headers.get_content_type()
                except urllib.error.HTTPError as e:
                    body = e.read().decode("utf-8", errors="replace")
                    status, ctype = e.code, e.headers.get_content_type() if e.headers else None
                except (urllib.error.URLError, TimeoutError, OSError):
                    pass
                yield pdf.iloc[[n]][["feed_id", "window_start", "window_end", "request_url"]].assign(
                    fetched_at=at, http_status=pd.array([status], dtype="Int32"), content_type=[ctype], body=[body]
                )

    return requests.repartition(parallelism).mapInPandas(fetch, RESPONSE_SCHEMA).withColumn(
        "fetch_id", F.lit(None).cast("long")
    )


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """The newest attempt (by ``fetched_at``, then ``fetch_id``) of every window."""
    newest = F.max(F.struct(F.col("fetched_at"), F.col("fetch_id"))).alias("_newest")
    picked = attempts.groupBy(*WINDOW_KEY).agg(newest).select(
        *WINDOW_KEY, F.col("_newest.fetch_id").alias("fetch_id")
    )
    return attempts.join(picked, WINDOW_KEY + ["fetch_id"], "left_semi")


def recorded_transport(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Answer each request with the newest recorded attempt of its window.

    ``attempts`` has one row per captured fetch attempt.  Windows without
    any recorded attempt get a row with null status (no response).
    """
    latest = latest_attempts(attempts).select(
        *WINDOW_KEY, "fetch_id", "fetched_at", "http_status", "content_type", "body"
    )
    return requests.join(latest, WINDOW_KEY, "left")


def _typed(value: Column, kind: T.DataType) -> Column:
    """A value read as text in its declared type; null where it has no exact
    value there, such as a word or a fraction for a count."""
    if isinstance(kind, T.StructType):
        fields = [_typed(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _typed(x, kind.elementType))
    if isinstance(kind, T.LongType):
        number = value.try_cast("decimal(38,9)")
        return F.when(number == F.floor(number), number.try_cast("long"))
    return value if isinstance(kind, T.StringType) else value.try_cast(kind)


def parse_documents(df: DataFrame, body: str = "body", out: str = "doc") -> DataFrame:
    """Decode ``body`` into struct ``out`` of the declared feed schema.

    Only structure decides whether a document can be read.  Its values are
    read as text and converted one by one, so a count written as ``3.0`` or
    as text keeps its value and a mistyped one becomes null alone.  Bodies
    that are not one JSON object, or have text after it, keep their text in
    ``out._corrupt_record``."""
    # As the only element of an array, a document can't be followed by anything.
    read = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), T.ArrayType(FEED_AS_TEXT))
    only = F.when(F.size("_read") == 1, F.col("_read")[0])
    stray = F.from_json(F.lit("{}"), FEED).withField(CORRUPT_COLUMN, F.col(body))
    doc = F.when(only.isNotNull(), _typed(only, FEED)).when(F.col(body).isNotNull(), stray)
    # Filters on the document stay above explode; below it, each would parse the body again.
    return df.withColumn("_read", read).withColumn(out, F.explode(F.array(doc))).drop("_read")


def attempt_reason(status: Column | str = "http_status", doc: str = "doc") -> Column:
    """Why an attempt cannot be loaded, or null when it can.

    ``no_response`` when there is no status, ``http_error`` for any status
    other than 200, ``corrupt`` for a 200 whose body is not a JSON object
    of type FeatureCollection with a features array (possibly empty).
    """
    status = F.col(status) if isinstance(status, str) else status
    d = F.col(doc)
    usable_doc = (
        d.isNotNull()
        & (d["type"] == F.lit("FeatureCollection"))
        & d["features"].isNotNull()
    )
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.lit("http_error"))
        .when(F.coalesce(usable_doc, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit("corrupt"))
    )


def newest_first(partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
