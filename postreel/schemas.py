"""Fixed schemas of the archive and media-store tables.

Reading with a fixed schema avoids an inference pass over the input and keeps
types stable when a column is missing from some files.
"""

from pyspark.sql import types as T

SECURE_MEDIA = T.StructType([
    T.StructField("reddit_video", T.StructType([
        T.StructField("fallback_url", T.StringType()),
    ])),
])

POSTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("retrieved_utc", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("link_flair_text", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("is_video", T.BooleanType()),
    T.StructField("secure_media", SECURE_MEDIA),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("selftext", T.StringType()),
])

COMMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("retrieved_utc", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

ENTITIES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("after_ms", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

URL_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

EXPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("take_posts", T.BooleanType()),
    T.StructField("take_comments", T.BooleanType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

SERVICE_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("lookup", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SLICE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("after_ms", T.LongType()),
    T.StructField("before_ms", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

MEDIA_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

HTTP_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("attempted_at", T.TimestampType()),
])

TABLES = {
    "posts": POSTS,
    "comments": COMMENTS,
    "entities": ENTITIES,
    "search_pages": SEARCH_PAGES,
    "url_lines": URL_LINES,
    "media_files": MEDIA_FILES,
    "http_responses": HTTP_RESPONSES,
    "export_requests": EXPORT_REQUESTS,
    "service_lookups": SERVICE_LOOKUPS,
    "slice_pages": SLICE_PAGES,
}

# The record fields the archive jobs read; everything else passes through raw.
ARCHIVE_RECORD = "id STRING, created_utc STRING"

FETCH_OUTCOME = T.StructType([
    T.StructField("target_path", T.StringType()),
    T.StructField("fetch_url", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])

URL_ENTRY = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("filepath", T.StringType()),
])
