"""Default data mixture and URL filtering rules for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from holdfast.llm.mixing import MixtureConfig
from holdfast.llm.url_filter import ALLOW, BLOCK, Rule, site_rule

# Documents only record their source, so the domain is looked up in this mapping.
DOMAIN_SOURCES = {
    "web": [f"src{number}" for number in range(10)],
    "books": [f"src{number}" for number in range(10, 16)],
    "papers": [f"src{number}" for number in range(16, 20)],
}
OTHER_DOMAIN = "other"

DEFAULT_MIXTURE_CONFIG = MixtureConfig(
    weights={
        "domain": {"web": 50, "books": 30, "papers": 20, OTHER_DOMAIN: 10},
        "lang": {"en": 45, "de": 20, "fr": 20, "es": 15},
        "source": {},
    },
    other_weight=5,
    corpus_share=0.8,
    max_epochs=2,
)

SITE_PRIORITY = 1
SITE_RULES = (
    site_rule(BLOCK, "net", "/", SITE_PRIORITY),
    site_rule(ALLOW, "example.net", "/en/", SITE_PRIORITY),
    site_rule(BLOCK, "example.com", "/de/", SITE_PRIORITY),
    site_rule(ALLOW, "org", "/fr/", SITE_PRIORITY),
)

# If no site rule matches, block hosts with a label that starts with one of these keywords.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adserver",
    "adult",
    "betting",
    "casino",
    "porn",
    "spam",
    "xxx",
)
KEYWORD_RULES = tuple(Rule(word, f"||{word}^", BLOCK) for word in BLOCKED_HOST_KEYWORDS)


def domain_of(source: str) -> Column:
    """Map a source to its domain, or to ``other`` if the source is null or unknown."""
    cases = (
        when(col(source).isin(names), domain)
        for domain, names in DOMAIN_SOURCES.items()
    )
    return coalesce(*cases, lit(OTHER_DOMAIN))
