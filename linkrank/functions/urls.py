"""URL rules as Spark SQL expressions.

Every rule is a composition of built-in functions, so URL work stays in the
JVM.  Parsing uses ``try_parse_url``, which is backed by ``java.net.URI``
(RFC 2396): a syntax error gives NULL, and ``HOST`` is NULL for
registry-based authorities such as hosts with an underscore.

Canonical form of a URL, in order:

1. delete every space, tab and newline; empty or NULL gives NULL
2. if the text starts with ``www.``, delete every ``www.`` in it
3. replace every ``https://`` with ``http://``
4. (links only) make the href absolute against its page, see :func:`absolute_href_sql`
5. remove one trailing ``/``
6. parse as a URI; a syntax error gives NULL
7. normalise the path (collapse ``//``, drop ``.``, cancel ``seg/..``)
8. NULL unless the URI has a host
9. lower-case the whole URL

The rules are written as SQL text and parsed once per use with ``F.expr``,
which is much cheaper than building the same tree call by call from
Python.  Functions ending in ``_sql`` take and return SQL expression text
(column names, literals or other expressions); the others return Columns.
Intermediate values that a rule reads several times are bound once with
:func:`let_sql`, because Catalyst copies a column's expression into every
filter it pushes below the column (including the ``IS NOT NULL`` it infers
from join keys), so expressions must stay small when copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Generic URI layout (RFC 3986, appendix B) restricted to the parts we rebuild:
# 1 = "scheme:", 2 = "//authority", 3 = path, 4 = "?query#fragment".
URI_LAYOUT = r"^([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(.*)$"

# A path needs normalising when it has a repeated slash or a "." / ".." segment.
NEEDS_NORMALISING = r"//|(^|/)\.\.?(/|$)"


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let_sql(value: str, name: str, body: str) -> str:
    """``body`` with the lambda variable ``name`` bound to ``value``, evaluated once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def strip_blanks_sql(x: str) -> str:
    """Rule 1: delete spaces, tabs and newlines (carriage returns stay)."""
    return f"translate({x}, ' \\t\\n', '')"


def drop_www_sql(x: str) -> str:
    """Rule 2: a text starting with ``www.`` loses every ``www.`` in it (``x`` is read three times)."""
    return f"CASE WHEN startswith({x}, 'www.') THEN replace({x}, 'www.', '') ELSE {x} END"


def force_http_sql(x: str) -> str:
    """Rule 3: every ``https://`` becomes ``http://``, even inside a query."""
    return f"replace({x}, 'https://', 'http://')"


def drop_trailing_slash_sql(x: str) -> str:
    """Rule 5: remove exactly one trailing slash."""
    return let_sql(x, "u_ts", "CASE WHEN endswith(u_ts, '/') THEN substring(u_ts, 1, length(u_ts) - 1) ELSE u_ts END")


def clean_url_text_sql(x: str) -> str:
    """Rules 1 to 3; NULL when the text is NULL or empty after rule 1."""
    return let_sql(strip_blanks_sql(x), "u_s", f"CASE WHEN u_s != '' THEN {force_http_sql(drop_www_sql('u_s'))} END")


def _rebuild_path_sql(body: str) -> str:
    """Normalised absolute path from a path without its leading slashes.

    A stack fold drops ``.`` and cancels ``seg/..`` (a leading ``..`` stays);
    ``popped`` tells whether the last segment cancelled the one before it.
    A kept segment keeps the slash that followed it, so ``/a/b/..`` gives
    ``/a/`` and ``/x/..`` gives ``/``.
    """
    fold = (
        "aggregate(u_segs, named_struct('kept', cast(array() AS array<string>), 'popped', false), (acc, seg) -> "
        "CASE WHEN seg = '.' THEN named_struct('kept', acc.kept, 'popped', false) "
        "WHEN seg = '..' AND size(acc.kept) > 0 AND element_at(acc.kept, -1) != '..' "
        "THEN named_struct('kept', slice(acc.kept, 1, size(acc.kept) - 1), 'popped', true) "
        "ELSE named_struct('kept', concat(acc.kept, array(seg)), 'popped', false) END)"
    )
    trailing = "endswith(u_b, '/') OR element_at(u_segs, -1) = '.' OR (element_at(u_segs, -1) = '..' AND u_f.popped)"
    joined = (
        "CASE WHEN size(u_f.kept) = 0 THEN '/' "
        f"ELSE concat('/', array_join(u_f.kept, '/'), CASE WHEN {trailing} THEN '/' ELSE '' END) END"
    )
    segments = f"split(regexp_replace(u_b, {sql_string('/+$')}, ''), {sql_string('/+')})"
    return let_sql(body, "u_b", let_sql(segments, "u_segs", let_sql(fold, "u_f", joined)))


def normalize_path_sql(path: str) -> str:
    """Rule 7 on an absolute path, with ``java.net.URI.normalize`` semantics.

    Paths that need no change are returned untouched, so the fold only runs
    on the rare paths with dots or repeated slashes.
    """
    rebuilt = _rebuild_path_sql(f"regexp_replace(u_q, {sql_string('^/+')}, '')")
    return let_sql(path, "u_q", f"CASE WHEN u_q RLIKE {sql_string(NEEDS_NORMALISING)} THEN {rebuilt} ELSE u_q END")


def _rebuilt_authority_sql(authority: str) -> str:
    """Authority as ``java.net.URI`` prints it after normalising: the port is
    printed as a number, so an empty port disappears and leading zeros go."""
    with_port = f"regexp_replace({authority}, {sql_string(':0*([0-9]+)$')}, ':$1')"
    return f"regexp_replace({with_port}, ':$', '')"


def has_host_sql(x: str) -> str:
    """Rule 8: a host of ASCII letters, digits, ``-`` and ``.``.  The parser
    admits no others but bracketed IPv6 addresses, which are rejected here."""
    return f"(NOT startswith(try_parse_url({x}, 'HOST'), '['))"


def finish_url_sql(x: str) -> str:
    """Rules 6 to 9 on a text that has been through rules 1 to 5."""
    layout = sql_string(URI_LAYOUT)
    rebuilt = (
        f"concat(regexp_extract(u_t, {layout}, 1), {_rebuilt_authority_sql(f'regexp_extract(u_t, {layout}, 2)')}, "
        f"u_np, regexp_extract(u_t, {layout}, 4))"
    )
    on_path = let_sql(normalize_path_sql("u_p"), "u_np", f"lower(CASE WHEN u_np = u_p THEN u_t ELSE {rebuilt} END)")
    on_text = (
        f"CASE WHEN {has_host_sql('u_t')} "
        f"THEN {let_sql(f'regexp_extract(u_t, {layout}, 3)', 'u_p', on_path)} END"
    )
    return let_sql(x, "u_t", on_text)


def canonical_url_sql(x: str) -> str:
    """Canonical form of a page URL, or NULL when the rules reject it."""
    return finish_url_sql(drop_trailing_slash_sql(clean_url_text_sql(x)))


def absolute_href_sql(href: str, page_url: str, page_host: str) -> str:
    """Rules 1 to 5 on an href: the absolute text that rules 6 to 9 parse.

    ``//x`` gains ``http:``; ``/x`` gains ``http://`` and the page host (no
    port); any other text not starting with ``http:`` is appended to the page
    URL after a ``/``, as if the page were a folder.  An empty href resolves to
    the page itself.
    """
    cleaned = force_http_sql(let_sql(strip_blanks_sql(href), "u_h0", drop_www_sql("u_h0")))
    absolute = (
        "CASE WHEN startswith(u_h, '//') THEN concat('http:', u_h) "
        f"WHEN startswith(u_h, '/') THEN concat('http://', {page_host}, u_h) "
        f"WHEN NOT startswith(u_h, 'http:') THEN concat({page_url}, '/', u_h) "
        "ELSE u_h END"
    )
    return drop_trailing_slash_sql(let_sql(cleaned, "u_h", absolute))


def resolve_href_sql(href: str, page_url: str) -> str:
    """An href made absolute against its canonical page URL, then canonical."""
    return let_sql(page_url, "u_pg", finish_url_sql(absolute_href_sql(href, "u_pg", "try_parse_url(u_pg, 'HOST')")))


def _rejection_reason_sql(text: str) -> str:
    """``syntax`` when a text (after rules 1 to 5) does not parse as a URI,
    ``no_host`` when it parses without a host, else NULL."""
    body = (
        "CASE WHEN try_parse_url(u_r, 'PATH') IS NULL AND try_parse_url(u_r, 'PROTOCOL') IS NULL THEN 'syntax' "
        f"WHEN {has_host_sql('u_r')} IS NOT TRUE THEN 'no_host' END"
    )
    return let_sql(text, "u_r", body)


def canonical_url(x: str) -> Column:
    """Canonical form of the page URL in SQL expression ``x`` (a column name or literal)."""
    return F.expr(canonical_url_sql(x))


def resolve_href(href: str, page_url: str) -> Column:
    """The href in ``href`` resolved against the canonical page URL in ``page_url``."""
    return F.expr(resolve_href_sql(href, page_url))


def with_canonical_url(df: DataFrame, url_col: str, out_col: str = "canonical_url") -> DataFrame:
    """Add ``out_col``: the canonical form of the page URL in ``url_col``."""
    return df.withColumn(out_col, canonical_url(f"`{url_col}`"))


def with_resolved_href(df: DataFrame, href_col: str, page_col: str, out_col: str = "dst_url") -> DataFrame:
    """Add ``out_col``: ``href_col`` resolved against the canonical page URL in ``page_col``."""
    return df.withColumn(out_col, resolve_href(f"`{href_col}`", f"`{page_col}`"))


def url_host(c: Column) -> Column:
    """Host of a canonical URL as ``java.net.URI`` reports it (no port)."""
    return F.try_parse_url(c, F.lit("HOST"))


def url_host_text(c: Column) -> Column:
    """Host of a stored URL by text: after ``://`` up to ``/ ? #`` or ``:``.

    NULL when the URL has no ``://``.
    """
    return F.when(c.contains("://"), F.regexp_extract(c, r"://([^/?#:]*)", 1))


def page_url_reason(url: str) -> Column:
    """Rejection reason of a raw page URL: ``empty``, ``syntax`` or ``no_host``."""
    body = f"CASE WHEN u_c IS NULL THEN 'empty' ELSE {_rejection_reason_sql(drop_trailing_slash_sql('u_c'))} END"
    return F.expr(let_sql(clean_url_text_sql(url), "u_c", body))


def href_reason(href: str, page_url: str) -> Column:
    """Rejection reason of an href on a page: ``empty``, ``syntax`` or ``no_host``.

    An href that is empty after deleting blanks resolves to its page and is
    never rejected, so ``empty`` only appears for NULL hrefs.
    """
    absolute = absolute_href_sql(href, "u_pg", "try_parse_url(u_pg, 'HOST')")
    return F.expr(
        f"CASE WHEN {href} IS NULL THEN 'empty' ELSE {let_sql(page_url, 'u_pg', _rejection_reason_sql(absolute))} END"
    )
