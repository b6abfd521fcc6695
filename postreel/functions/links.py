"""Link expressions: domains, URL paths, song ids, fetch URLs and post links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postreel.functions.text import _col, strip_space

# Domain aliases folded into one routing key, and the value for no domain.
YOUTUBE_ALIASES = ("youtu.be", "m.youtube.com", "music.youtube.com")
SOUNDCLOUD_ALIASES = ("m.soundcloud.com", "on.soundcloud.com")
TWITTER_ALIASES = ("x.com",)
NO_DOMAIN = "N/A"

# A lower-case UUID, the form song ids take.
UUID_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
# A UUID that forms a whole path segment directly after a `song` segment.
SONG_SEGMENT_PATTERN = rf"(?:^|/)song/({UUID_PATTERN})(?:/|$)"
# The path of a URL: after an optional scheme and `//host`, up to `?` or `#`.
PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"
# A trailing `;params` segment, which is not part of the path.
PARAMS_PATTERN = r";[^/]*$"
# The last segment of a path once trailing slashes are removed.
BASENAME_PATTERN = r"([^/]*)/*$"

SONG_CDN_PREFIX = "https://cdn1.suno.ai/"
SONG_CDN_SUFFIX = ".mp3"
POST_LINK_PREFIX = "https://reddit.com"
NO_POST_LINK = "No Reddit URL"


def unify_domain(c: Column | str) -> Column:
    """Lower-case, strip, and fold aliases; missing or blank gives `N/A`.

    A domain written `N/A` is a value like any other and gives `n/a`.
    """
    d = F.lower(strip_space(c))
    return (
        F.when(d.isNull() | (d == ""), F.lit(NO_DOMAIN))
        .when(d.isin(*YOUTUBE_ALIASES), F.lit("youtube.com"))
        .when(d.isin(*SOUNDCLOUD_ALIASES), F.lit("soundcloud.com"))
        .when(d.isin(*TWITTER_ALIASES), F.lit("twitter.com"))
        .otherwise(d)
    )


def url_path(c: Column | str) -> Column:
    """The path part of a URL, without query, fragment or `;params`."""
    return F.regexp_replace(F.regexp_extract(_col(c), PATH_PATTERN, 1),
                            PARAMS_PATTERN, "")


def url_basename(c: Column | str) -> Column:
    """The last path segment of a URL once trailing slashes are removed."""
    return F.regexp_extract(url_path(c), BASENAME_PATTERN, 1)


def _first_uuid(url: Column) -> Column:
    return F.regexp_substr(url, F.lit(UUID_PATTERN))


def song_id_by_path(c: Column | str) -> Column:
    """Lenient song id: the segment after a leading `song` segment, as is;
    else the first lower-case UUID anywhere in the URL; else null."""
    url = _col(c)
    segments = F.split(F.regexp_replace(url_path(url), r"^/+|/+$", ""), "/")
    return (
        F.when((F.get(segments, 0) == "song") & (F.size(segments) >= 2),
               F.get(segments, 1))
        .otherwise(_first_uuid(url))
    )


def song_id_strict(c: Column | str) -> Column:
    """Strict song id: a UUID segment right after a `song` segment; else the
    first lower-case UUID anywhere in the URL; else null."""
    url = _col(c)
    return F.coalesce(
        F.nullif(F.regexp_extract(url, SONG_SEGMENT_PATTERN, 1), F.lit("")),
        _first_uuid(url),
    )


def song_cdn_url(song_id: Column | str) -> Column:
    """The song file URL on the song CDN; null when there is no id."""
    return F.concat(F.lit(SONG_CDN_PREFIX), _col(song_id), F.lit(SONG_CDN_SUFFIX))


def video_url(is_video: Column | str = "is_video",
              secure_media: Column | str = "secure_media") -> Column:
    """The direct video URL of a video post, or null when it cannot be had."""
    fallback = _col(secure_media).getField("reddit_video").getField("fallback_url")
    return F.when(_col(is_video) & (fallback != ""), fallback)


def post_link(c: Column | str = "permalink") -> Column:
    """The web link of a post, or `No Reddit URL` without a permalink."""
    p = _col(c)
    return (F.when(p.isNotNull() & (p != ""), F.concat(F.lit(POST_LINK_PREFIX), p))
            .otherwise(F.lit(NO_POST_LINK)))
