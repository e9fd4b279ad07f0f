"""URL helpers for OData services: relative links, query strings and well-known endpoints.

``parse_url`` rejects the spaces and quotes that filters and delta tokens contain, so URLs are split
with the permissive grammar of RFC 3986, appendix B.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmirror.functions.columns import ColumnOrName, bind_once
from feedmirror.functions.text import null_if_empty, trimmed

_PART_NAMES = ("scheme", "authority", "path", "query", "fragment")
_URL_PATTERN = (
    r"(?s)\A((?:[A-Za-z][A-Za-z0-9+.-]*:)?)((?://[^/?#]*)?)([^?#]*)((?:\?[^#]*)?)(.*)"
)


def _split_url(url: ColumnOrName) -> Column:
    """Split a URL into its five components, keeping delimiters. Missing components are empty strings."""
    return F.struct(
        *(
            F.regexp_extract(url, _URL_PATTERN, n).alias(name)
            for n, name in enumerate(_PART_NAMES, 1)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"(?:[^/]+|(?<=/))/\z", "")
        return (
            F.when(segment == "../", parent)
            .when(segment == "./", acc)
            .otherwise(F.concat(acc, segment))
        )

    normalised_path = F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/")
    return F.aggregate(F.split(normalised_path, "(?<=/)"), F.lit(""), apply_segment)


def resolved(base_url: ColumnOrName, link: ColumnOrName) -> Column:
    """Resolve a link against the URL of the page that contains it (RFC 3986, section 5.2)."""

    def build_target_url(urls: Column) -> Column:
        base = {name: urls["base"][name] for name in _PART_NAMES}
        ref = {name: urls["link"][name] for name in _PART_NAMES}
        has_scheme_or_authority = F.concat(ref["scheme"], ref["authority"]) != ""
        uses_base_path = ~has_scheme_or_authority & (ref["path"] == "")
        base_dir = F.when(
            (base["authority"] != "") & (base["path"] == ""), "/"
        ).otherwise(F.regexp_extract(base["path"], r"(?s)\A.*/", 0))
        is_absolute = has_scheme_or_authority | ref["path"].startswith("/")
        path = F.when(is_absolute, ref["path"]).otherwise(
            F.concat(base_dir, ref["path"])
        )
        return F.concat(
            F.when(ref["scheme"] != "", ref["scheme"]).otherwise(base["scheme"]),
            F.when(has_scheme_or_authority, ref["authority"]).otherwise(
                base["authority"]
            ),
            F.when(uses_base_path, base["path"]).otherwise(_remove_dot_segments(path)),
            F.when(uses_base_path & (ref["query"] == ""), base["query"]).otherwise(
                ref["query"]
            ),
            ref["fragment"],
        )

    return bind_once(
        F.struct(_split_url(base_url).alias("base"), _split_url(link).alias("link")),
        build_target_url,
    )


def _form_decode(text: Column) -> Column:
    return F.url_decode(F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25"))


def _form_encode(text: Column) -> Column:
    """Form-encode text, correcting for Java's pre-RFC 3986 encoder, which escapes ``~`` but not ``*``."""
    return F.replace(
        F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )


def _extract_query(url: ColumnOrName) -> Column:
    return F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)


def _parse_query(query: Column) -> Column:
    """Parse a query string into an array of decoded name/value structs, preserving order."""
    return F.transform(
        F.array_remove(F.split(query, "&"), ""),
        lambda pair: F.struct(
            _form_decode(F.substring_index(pair, "=", 1)).alias("name"),
            _form_decode(F.regexp_extract(pair, r"(?s)=(.*)", 1)).alias("value"),
        ),
    )


def _get_last_param_value(params: Column, name: Column) -> Column:
    return F.try_element_at(
        F.filter(params, lambda pair: pair["name"] == name), F.lit(-1)
    )["value"]


def query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return a query parameter's decoded value (the last one if repeated), or null if it is missing."""
    return _get_last_param_value(_parse_query(_extract_query(url)), F.lit(name))


def with_parameters(url: Column, query: Column) -> Column:
    """Merge a query string into a URL. Duplicate parameters keep their first position and last value."""

    def encode(params: Column) -> Column:
        return F.transform(
            F.array_distinct(params["name"]),
            lambda name: F.concat_ws(
                "=",
                _form_encode(name),
                _form_encode(_get_last_param_value(params, name)),
            ),
        )

    merged = F.array_join(
        bind_once(
            _parse_query(F.concat(_extract_query(url), F.lit("&"), query)), encode
        ),
        "&",
    )
    return F.concat(
        F.regexp_extract(url, r"\A[^?#]*", 0),
        F.regexp_replace(merged, "^.", "?$0"),
        F.regexp_extract(url, r"(?s)#.*", 0),
    )


def apply_selection_filter(
    url: Column, selection_filter: Column, start_date: Column
) -> Column:
    """Merge a hand-written filter, with ``{start_date}`` filled in, into a URL. An empty filter changes nothing."""
    placeholder = F.lit("{start_date}")
    query = F.replace(
        selection_filter,
        placeholder,
        F.coalesce(null_if_empty(start_date), placeholder),
    )
    filtered_url = with_parameters(url, trimmed(F.regexp_replace(query, r"^\?+", "")))
    return F.when(selection_filter != "", filtered_url).otherwise(url)


def metadata_url(data_url: Column) -> Column:
    """Return the ``$metadata`` URL for a ``/Data`` collection, or null for any other URL."""
    return F.when(
        data_url.endswith("/Data"), F.regexp_replace(data_url, r"Data\z", r"\$metadata")
    )


def first_segment(url: ColumnOrName) -> Column:
    """Return the first non-empty path segment, which identifies the service or storage container."""
    return null_if_empty(
        F.regexp_extract(url, r"\A(?>[^?#]*?://)[^/?#]*+/++([^/?#]*)", 1)
    )
