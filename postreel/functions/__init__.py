"""Column expressions shared by the operators. All are built-in Spark SQL."""

from postreel.functions.text import created_seconds, safe_name, strip_space
from postreel.functions.links import (
    post_link, song_cdn_url, song_id_by_path, song_id_strict, unify_domain,
    url_basename, url_path, video_url,
)
from postreel.functions.labels import count_label

__all__ = [
    "created_seconds", "safe_name", "strip_space", "post_link", "song_cdn_url",
    "song_id_by_path", "song_id_strict", "unify_domain", "url_basename",
    "url_path", "video_url", "count_label",
]
