"""Link matching in raw HTML, as Java regular expressions run by Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The link pattern of the extractor: a match starts at "<a", runs lazily to the
# next 'href="' and captures lazily up to the next '"'.  It is case-sensitive,
# needs double quotes, is not tag-aware, and "." stops at line terminators.
LINK_PATTERN = '<a.*?href="(.*?)"'

# The same matches, each followed by a look at the link's text: from the first ">"
# behind the match to the next "</a>", or nothing where one of them is missing.
LINK_WITH_TEXT = LINK_PATTERN + "(?=(?:[^>]*>((?s:.*?))</[aA]>)?)"

# Text that marks a mail link anywhere in the whole match.
MAIL_MARKER = "mailto:"


def link_matches(html: Column) -> Column:
    """Array of whole link matches (from ``<a`` to the closing quote), in page order."""
    return F.regexp_extract_all(html, F.lit(LINK_PATTERN), 0)


def captured_href(anchor: Column) -> Column:
    """The href captured by a whole match.

    The lazy match ends at the first ``href="`` after ``<a`` and the first
    quote after it, which is the last character of the match, so the capture
    is the text between them.
    """
    start = F.instr(anchor, 'href="') + 6
    return anchor.substr(start, F.length(anchor) - start)


def is_mail_link(anchor: Column) -> Column:
    """True when the whole match contains ``mailto:`` (case-sensitive)."""
    return anchor.contains(MAIL_MARKER)


def link_matches_sql(html: str) -> str:
    """SQL form of :func:`link_matches` for an HTML expression."""
    return f"regexp_extract_all({html}, {_sql_string(LINK_PATTERN)}, 0)"


def captured_href_sql(anchor: str) -> str:
    """SQL form of :func:`captured_href` (``anchor`` should be a plain name)."""
    start = f"instr({anchor}, 'href=\"') + 6"
    return f"substring({anchor}, {start}, length({anchor}) - ({start}))"


def is_mail_link_sql(anchor: str) -> str:
    """SQL form of :func:`is_mail_link`."""
    return f"contains({anchor}, {_sql_string(MAIL_MARKER)})"


def link_texts_sql(html: str) -> str:
    """Text between the tags of each link match, in the order of the matches."""
    return f"regexp_extract_all({html}, {_sql_string(LINK_WITH_TEXT)}, 2)"


def plain_text_sql(html: str) -> str:
    """Lower-case text without tags, with single spaces and none at its ends."""
    untagged = f"regexp_replace({html}, '<[^>]*>', '')"
    return f"lower(trim(regexp_replace({untagged}, {_sql_string('[ \t\r\n]+')}, ' ')))"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
