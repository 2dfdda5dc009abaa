"""Column expressions for parsing URLs and extracting canonical links and meta refresh redirects from HTML."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamlake.llm.documents import text_or_empty

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts so that any tags inside them are skipped.
_LINK_OR_META = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|textarea)\b.*?(?:</\1|\z)|((?:link|meta)\s[^>]*+))"
_REFRESH_TARGET = r"""(?is)^\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return F.translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`. Empty if there is no `://`."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Return the URL from `://` onwards, with the fragment removed and the host lowercased."""
    return F.concat(
        F.lit("://"), extract_host(url), extract_path(url), _extract_url_part(url, 3)
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return the `url` and absolute `target` of each canonical link and meta refresh redirect in the pages' `html`."""
    tags = F.array_remove(
        F.regexp_extract_all(text_or_empty("html"), F.lit(_LINK_OR_META), 2), ""
    )
    is_canonical = F.col("tag").rlike("(?i)^link") & _extract_attribute("rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = F.col("tag").rlike("(?i)^meta") & (
        F.lower(_extract_attribute("http-equiv")) == "refresh"
    )
    raw_reference = F.when(is_canonical, _extract_attribute("href")).when(
        is_refresh, F.regexp_extract(_extract_attribute("content"), _REFRESH_TARGET, 1)
    )
    reference = F.replace(
        F.regexp_replace(raw_reference, r"^\s+|\s+$", ""), F.lit("&amp;"), F.lit("&")
    )
    references = pages.select("url", F.explode(tags).alias("tag")).select(
        "url", reference.alias("reference")
    )
    target = resolve_url(F.col("reference"), F.col("url"))
    return references.filter(F.col("reference") != "").select(
        "url", target.alias("target")
    )


def resolve_url(reference: Column, base_url: Column) -> Column:
    """Resolve `reference` against `base_url` to an absolute URL."""
    scheme = F.substring_index(base_url, "://", 1)
    path = F.regexp_extract(reference, r"^[^?#]*", 0)
    query = F.regexp_extract(reference, r"^[^?#]*([^#]*)", 1)
    base_dir = F.concat(
        F.lit("/"), F.regexp_extract(extract_path(base_url), r"(?s)^/(.*/)", 1)
    )
    full_path = _remove_dot_segments(
        F.when(path.startswith("/"), path).otherwise(F.concat(base_dir, path))
    )
    same_path = F.concat(
        extract_path(base_url),
        F.when(query == "", _extract_url_part(base_url, 3)).otherwise(query),
    )
    path_and_query = F.when(path == "", same_path).otherwise(F.concat(full_path, query))
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .otherwise(
            F.concat(scheme, F.lit("://"), extract_host(base_url), path_and_query)
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_QUERY, group), F.lit(""))


def _extract_attribute(name: str) -> Column:
    value = F.regexp_extract("tag", rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1)
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
