"""Identify the language of documents and web pages from their text and source metadata."""

from isotherm.llm.language.evidence import document_evidence, page_evidence
from isotherm.llm.language.fusion import Trust, identify_languages, keep_languages
from isotherm.llm.language.text_model import UNKNOWN, TextModel

__all__ = [
    "UNKNOWN",
    "TextModel",
    "Trust",
    "document_evidence",
    "identify_languages",
    "keep_languages",
    "page_evidence",
]
