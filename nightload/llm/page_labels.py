"""Label web pages for the URL filter based on the quality of their visible text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.llm.additive import AdditiveModel
from nightload.llm.corpus import quote_identifier, text_or_empty
from nightload.llm.quality import quality_score

# Elements that are not rendered, or that a site repeats on every page.
BOILERPLATE_TAGS = "script|style|title|nav|header|footer|aside"
# Elements that start a new line.
BLOCK_TAGS = "p|br|div|li|tr|h[1-6]|article|section|blockquote|pre"
# Common HTML entities. The ampersand comes last to avoid double decoding.
HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&amp;": "&",
}


def label_pages(
    pages: DataFrame,
    model: AdditiveModel,
    min_quality: float,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Score each page's full extracted text and return ``page_id``, ``url`` and ``is_bad``.

    A page is bad if it scores strictly below ``min_quality``. Pages with no HTML or no main text get
    a null label. Rows are labelled independently, regardless of id, and other columns are ignored.
    """
    texts = pages.select(
        F.col(quote_identifier(id_column)).alias("page_id"),
        F.col(quote_identifier(url_column)).alias("url"),
        extract_main_text(text_or_empty(html_column)).alias("text"),
    )
    is_bad = F.when(F.col("text") != "", quality_score(model) < min_quality)
    return texts.select("page_id", "url", is_bad.alias("is_bad"))


def extract_main_text(html: Column) -> Column:
    """Extract text from HTML, one line per block element, excluding boilerplate.

    An unclosed comment or boilerplate element extends to the end of the document.
    """
    boilerplate_pattern = (
        rf"(?is)<!--.*?(?:-->|\z)|<({BOILERPLATE_TAGS})(?=[\s>]).*?(?:</\1\s*>|\z)"
    )
    text = F.regexp_replace(html, boilerplate_pattern, "")
    text = F.regexp_replace(text, rf"(?i)(?:</?(?:{BLOCK_TAGS})\b[^<>]*+>\s*+)++", "\n")
    text = F.regexp_replace(text, "<[A-Za-z/!?][^<>]*+>", "")
    for entity, character in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.btrim(text, F.lit(" \t\r\n"))
