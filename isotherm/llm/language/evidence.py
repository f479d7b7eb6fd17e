"""Extract language identification inputs: ``id``, ``text``, ``declared`` language and ``host``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HTML language declarations, in order of precedence.
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)

# Matches comments, non-content elements, tags and entities. Unclosed comments and elements match
# to the end of the input.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
    r"|<[/!a-z][^<>]*>?|&#?\w{1,32};"
)

_HOST_PATTERN = r"://(?:[^/?#@]*@)?([^/?#:]*)"


def page_evidence(pages: DataFrame) -> DataFrame:
    """Extract evidence from ``page_id``, ``url`` and ``html``. Missing values are null."""
    html = F.col("html")
    return pages.select(
        F.col("page_id").alias("id"),
        F.regexp_replace(html, _BOILERPLATE_PATTERN, " ").alias("text"),
        F.coalesce(
            *(
                _extract_lowercase(html, pattern)
                for pattern in _LANGUAGE_DECLARATION_PATTERNS
            )
        ).alias("declared"),
        _extract_lowercase(F.col("url"), _HOST_PATTERN).alias("host"),
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Extract evidence from ``doc_id``, ``text`` and ``source``, using ``source`` as the host.

    ``lang`` is not used as the declared language, because it is the text model's training label.
    """
    return docs.select(
        F.col("doc_id").alias("id"),
        F.col("text").cast("string"),
        F.lit(None).cast("string").alias("declared"),
        F.col("source").cast("string").alias("host"),
    )


def _extract_lowercase(text: Column, pattern: str) -> Column:
    return F.nullif(F.lower(F.regexp_extract(text, pattern, 1)), F.lit(""))
