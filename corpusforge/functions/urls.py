"""URL handling as column expressions.

Two resolutions are needed. Stored documents are keyed by a *canonical* URL:
only the path of a link is kept and put on the site's fixed host. Links from
one page to another are followed by resolving the href against the linking
page, as a browser does, keeping the query and dropping the fragment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusforge.profile import BASE_URL

# scheme ":" ["//" netloc] path ["?" query] ["#" fragment]
_SPLIT = r"(?s)\A(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?\z"


# An optional "scheme://host" followed by an optional plain path.
# The path may not start with "//", which would read as a host.
_SIMPLE_LINK = r"\A(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#\x00-\x20]*)?(/(?:[^/?#;\x00-\x20][^?#;\x00-\x20]*)?)?\z"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Column expressions that use a sub-expression several times would copy it
    into the plan each time; binding it keeps the plan linear in size.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _prepare(c: Column) -> Column:
    """Remove tab, CR and LF anywhere and control characters or spaces at the
    start, as URL parsers do before splitting."""
    s = F.regexp_replace(c, "[\t\r\n]", "")
    return F.regexp_replace(s, r"\A[\x{00}-\x{20}]+", "")


def url_part(c: Column, idx: int) -> Column:
    """Part of a prepared URL: 1 scheme, 2 netloc, 3 path, 4 query, 5 fragment."""
    return F.regexp_extract(c, _SPLIT, idx)


def _parts(c: Column) -> Column:
    """Scheme, netloc, path and query of a prepared URL as a 4-element array."""
    return F.array(*[url_part(c, i) for i in (1, 2, 3, 4)])


def _resolve_dots(segments: Column) -> Column:
    """Resolve '.' and '..' segments of a '/'-split path; '..' above the root
    is dropped. Returns the path, always starting with '/'."""
    empty = F.array().cast("array<string>")

    def step(acc, seg):
        return (
            F.when(seg == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
            .when(seg == ".", acc)
            .otherwise(F.concat(acc, F.array(seg)))
        )

    def finish(resolved):
        # A path ending in '.' or '..' keeps its trailing slash.
        closed = F.when(
            F.try_element_at(segments, F.lit(-1)).isin(".", ".."), F.concat(resolved, F.array(F.lit("")))
        ).otherwise(resolved)
        return _let(
            F.array_join(closed, "/"),
            lambda joined: F.when(joined == "", F.lit("/"))
            .when(~joined.startswith("/"), F.concat(F.lit("/"), joined))
            .otherwise(joined),
        )

    return F.aggregate(segments, empty, step, finish)


def _merge_path(base_parts: Column, path: Column) -> Column:
    """Merge a non-empty path with the directory segments of the base path.
    ``path`` should be a bound (cheap) expression."""

    def relative(rel):
        n = F.size(rel)
        return F.concat(
            F.slice(rel, 1, 1),
            F.filter(F.slice(rel, 2, F.greatest(n - 2, F.lit(0))), lambda x: x != ""),
            F.slice(rel, n, 1),
        )

    absolute = path.startswith("/")
    segments = F.when(absolute, F.split(path, "/", -1)).otherwise(
        _let(F.concat(base_parts, F.split(path, "/", -1)), relative)
    )
    # Paths without dot segments need no stack walk.
    simple_abs = absolute & ~path.rlike(r"(\A|/)\.\.?(/|\z)")
    return F.when(simple_abs, path).otherwise(_resolve_dots(segments))


def url_path(c: Column) -> Column:
    """Path of a link with query, fragment and last-segment ``;params``
    dropped (scheme and host are discarded)."""
    path = url_part(_prepare(c), 3)
    return F.regexp_replace(path, r";[^/]*\z", "")


def canonical_url(c: Column, base: str = BASE_URL) -> Column:
    """Put a link on the canonical host, keeping only its resolved path.

    A path not starting with '/' resolves against the site root; '.' and '..'
    segments are resolved; case, spaces and a trailing slash are kept. An
    empty path gives the base alone. Applying it to its own output changes
    nothing.
    """
    # Most links are already a plain path, or a plain path on some host: no
    # dot segments, query, fragment, params, spaces or control characters.
    # Those take a single regex; only the rest walk their segments.
    simple = c.rlike(_SIMPLE_LINK) & ~c.rlike(r"(\A|/)\.\.?(/|\z)")
    root_parts = F.array(F.lit(""))
    on_base = _let(
        url_path(c),
        lambda path: F.when(path == "", F.lit(base)).otherwise(
            F.concat(F.lit(base), _merge_path(root_parts, path))
        ),
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(simple, F.concat(F.lit(base), F.regexp_extract(c, _SIMPLE_LINK, 1)))
        .otherwise(on_base)
    )


def url_host(c: Column) -> Column:
    """Lowercased host of an http(s) or ``//host`` URL without user or port, or
    null for any other link."""

    def host_of(u):
        netloc = F.regexp_extract(u, r"(?s)\A(?:(?i:https?):)?//([^/?#]*)", 1)
        host = F.regexp_replace(F.regexp_replace(netloc, r"\A[^@]*@", ""), r":[0-9]*\z", "")
        return F.when(u.rlike(r"(?s)\A(?:(?i:https?):)?//"), F.lower(host))

    return F.when(c.isNotNull(), _let(_prepare(c), host_of))


def _with_query(prefix: Column, q: Column) -> Column:
    return F.when(q != "", F.concat(prefix, F.lit("?"), q)).otherwise(prefix)


def _no_fragment(u: Column) -> Column:
    """``u`` without its fragment (and without a '?' left bare by it)."""
    return _let(
        F.regexp_replace(u, r"(?s)#.*\z", ""),
        lambda bare: F.when(
            u.contains("#") & (url_part(u, 4) == ""), F.regexp_replace(bare, r"\?\z", "")
        ).otherwise(bare),
    )


def _base_dir(b_path: Column) -> Column:
    """Directory segments of a base path (its last segment removed)."""

    def cut(parts):
        d = F.when(
            F.try_element_at(parts, F.lit(-1)) != "",
            F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))),
        ).otherwise(parts)
        return _let(d, lambda x: F.when(F.size(x) == 0, F.array(F.lit(""))).otherwise(x))

    return _let(F.split(b_path, "/", -1), cut)


# Characters that a browser writes as %XX in a path, and in a query.
_ENCODED = {"path": r"[\x00-\x20\"<>`{}^\x7F-\x{10FFFF}]", "query": r"[\x00-\x20\"<>'\x7F-\x{10FFFF}]"}


def _forward_slashes(u: Column) -> Column:
    """``u`` with the backslashes before its query turned into slashes."""
    return F.when(u.contains("\\"), F.regexp_replace(u, r"\G([^?#\\]*)\\", "$1/")).otherwise(u)


def _percent_encoded(u: Column) -> Column:
    """An http or https URL with unsafe characters of its path and query encoded."""

    def encode(text: Column, unsafe: str) -> Column:
        def one(c: Column) -> Column:
            return F.when(c.rlike(unsafe), F.regexp_replace(F.hex(F.encode(c, "UTF-8")), "(..)", "%$1")).otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), one), "")

    host = F.regexp_extract(u, r"(?s)\A(https?://[^/?]*)", 1)
    path = F.regexp_extract(u, r"(?s)\Ahttps?://[^/?]*([^?]*)", 1)
    query = F.regexp_extract(u, r"(?s)(\?.*)\z", 1)
    encoded = F.concat(host, encode(path, _ENCODED["path"]), encode(query, _ENCODED["query"]))
    return F.when(u.rlike(r"(?s)\Ahttps?://.*[^!$-;=?-\]_a-z|~]"), encoded).otherwise(u)


def join_url(page_url: Column, href: Column) -> Column:
    """Resolve an href against the page it appears on, as a browser does, and
    drop the fragment; the query is kept. Backslashes count as slashes, and
    spaces and other unsafe characters are percent-encoded."""

    def resolve(h, b, hp, bp):
        b_scheme = F.lower(bp[0])
        b_netloc, b_path, b_query = bp[1], bp[2], bp[3]
        h_scheme = F.when(hp[0] == "", b_scheme).otherwise(F.lower(hp[0]))
        h_has_netloc = F.regexp_replace(h, r"\A[A-Za-z][A-Za-z0-9+.\-]*:", "").startswith("//")
        h_netloc, h_path, h_query = hp[1], hp[2], hp[3]
        origin = F.concat(h_scheme, F.lit("://"), b_netloc)
        # A browser resolves dot segments and lowers the host of absolute links too.
        absolute = F.when(h_path == "", h_path).otherwise(_merge_path(F.array(F.lit("")), h_path))
        merged = _let(h_path, lambda p: _merge_path(_base_dir(b_path), p))
        return (
            F.when(h == "", _no_fragment(b))
            .when(h_has_netloc & h_scheme.isin("http", "https"), _with_query(F.concat(h_scheme, F.lit("://"), F.lower(h_netloc), absolute), h_query))
            .when(h_scheme != b_scheme, _no_fragment(h))
            .when(
                h_path == "",
                _with_query(F.concat(origin, b_path), F.when(h_query != "", h_query).otherwise(b_query)),
            )
            .otherwise(_with_query(F.concat(origin, merged), h_query))
        )

    resolved = _let(
        _forward_slashes(F.regexp_replace(_prepare(href), r"[\x00-\x20]+\z", "")),
        lambda h: _let(
            _forward_slashes(_prepare(page_url)),
            lambda b: _let(_parts(h), lambda hp: _let(_parts(b), lambda bp: resolve(h, b, hp, bp))),
        ),
    )
    return F.when(href.isNull() | page_url.isNull(), F.lit(None).cast("string")).otherwise(_let(resolved, _percent_encoded))
