"""Text rules of the review and question pipelines, as JVM column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (str.isspace): ASCII controls 9-13 and 28-31,
# space, NEL, no-break space, Ogham space, U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Ordered topic rules on cleaned text: the first substring that matches wins.
TOPIC_RULES = (("price", "Pricing"), ("delivery", "Logistics"))
DEFAULT_TOPIC = "Quality"

# Keyword polarity terms, counted as substrings of the lower-cased example.
POSITIVE_TERMS = ("strength", "opportunit", "positive", "excellent", "5-star")
NEGATIVE_TERMS = ("threat", "weakness", "negative", "poor", "1-star", "2-star")

# Shop category names recognised in examples (whole word, case-sensitive).
CATEGORY_NAMES = (
    "Books", "Electronics", "Home_and_Kitchen", "Pet_Supplies", "Grocery_and_Gourmet_Food",
    "Sports_and_Outdoors", "Toys_and_Games", "Beauty_and_Personal_Care",
    "Clothing_Shoes_and_Jewelry",
)

# Business keywords that make a question worth a retrieval step (substring of lower-cased text).
RETRIEVAL_KEYWORDS = (
    "swot", "competitor", "compare", "comparison", "amazon", "alibaba", "walmart", "trends",
    "market trend", "pricing", "delivery", "logistics", "strength", "weakness", "opportunity",
    "threat", "e-commerce", "ecommerce", "prime", "marketplace", "fulfillment",
)

RESPONSE_MARKER = "### Response:"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_whitespace(col) -> Column:
    """Remove Unicode whitespace at both ends, as Python's ``str.strip()`` does."""
    return F.btrim(_c(col), F.lit(UNICODE_WHITESPACE))


def normalize_text(col) -> Column:
    """Trim U+0020 spaces at both ends only, then lower-case (tabs and newlines stay)."""
    return F.lower(F.btrim(_c(col), F.lit(" ")))


def detect_topic(col, rules: Sequence[tuple[str, str]] = TOPIC_RULES,
                 default: str = DEFAULT_TOPIC) -> Column:
    """First rule whose keyword is a substring of the (already lower-cased) text wins."""
    text = _c(col)
    expr = None
    for keyword, label in rules:
        cond = text.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def effective_rating(rating="rating", overall="overall") -> Column:
    """The rating of a review: ``rating`` when present, else ``overall``."""
    return F.coalesce(_c(rating), _c(overall))


def rating_sentiment(rating) -> Column:
    """>= 4 positive, <= 2 negative, anything else (null included) neutral."""
    r = _c(rating)
    return (F.when(r >= 4, F.lit("positive"))
            .when(r <= 2, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def whole_stars(rating="rating", overall="overall", default: int = 3) -> Column:
    """Stars for rendering: rating unless null or 0, else overall; truncated; default when null."""
    taken = F.coalesce(F.nullif(_c(rating), F.lit(0.0)), _c(overall))
    return F.coalesce(taken.try_cast("int"), F.lit(default))


def context_snippet(col, n: int = 400) -> Column:
    """The first ``n`` code points; newlines stay and no ellipsis is added."""
    return F.substring(_c(col), 1, n)


def quote_snippet(col, n: int = 40) -> Column:
    """One-line quote: LF to space, strip, first ``n`` code points plus '...' when longer."""
    q = strip_whitespace(F.translate(_c(col), "\n", " "))
    return F.when(F.length(q) > n, F.concat(F.substring(q, 1, n), F.lit("..."))).otherwise(q)


def count_occurrences(text: Column, term: str) -> Column:
    """Non-overlapping occurrences of a literal ``term`` in ``text``."""
    removed = F.length(text) - F.length(F.replace(text, F.lit(term), F.lit("")))
    return (removed / F.lit(len(term))).cast("bigint")


def keyword_hits(col, terms: Sequence[str]) -> Column:
    """Sum of non-overlapping occurrences of each term in the lower-cased text."""
    text = F.lower(_c(col))
    total = None
    for term in terms:
        hit = count_occurrences(text, term)
        total = hit if total is None else total + hit
    return F.coalesce(total, F.lit(0).cast("bigint")) if total is not None else F.lit(0).cast("bigint")


def polarity_label(positive: Column, negative: Column) -> Column:
    return (F.when(positive > negative, F.lit("Positive"))
            .when(negative > positive, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))


def keyword_polarity(col, positive: Sequence[str] = POSITIVE_TERMS,
                     negative: Sequence[str] = NEGATIVE_TERMS) -> Column:
    """'Positive', 'Negative' or 'Neutral' by comparing keyword occurrence sums."""
    return polarity_label(keyword_hits(col, positive), keyword_hits(col, negative))


def _regex_quote(term: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in term)


def extract_category(col, names: Sequence[str] = CATEGORY_NAMES, other: str = "Other") -> Column:
    """The leftmost name that occurs as a whole word (no letter, digit or '_' beside it)."""
    alternation = "|".join(_regex_quote(n) for n in names)
    pattern = rf"(?<![\p{{L}}\p{{N}}_])({alternation})(?![\p{{L}}\p{{N}}_])"
    found = F.regexp_extract(_c(col), pattern, 1)
    return F.coalesce(F.nullif(found, F.lit("")), F.lit(other))


def needs_retrieval(col, keywords: Sequence[str] = RETRIEVAL_KEYWORDS) -> Column:
    """True when any keyword is a substring of the lower-cased question."""
    text = F.lower(_c(col))
    expr = None
    for k in dict.fromkeys(kw.lower() for kw in keywords):
        cond = text.contains(k)
        expr = cond if expr is None else (expr | cond)
    return F.coalesce(expr, F.lit(False)) if expr is not None else F.lit(False)


def extract_response(col, marker: str = RESPONSE_MARKER) -> Column:
    """Text after the last ``marker`` (the whole text without one), stripped of whitespace."""
    return strip_whitespace(F.substring_index(_c(col), marker, -1))


def normalize_newlines(col) -> Column:
    """CR LF pairs, then lone CRs, become LF."""
    return F.replace(F.replace(_c(col), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
