"""Synthetic training URLs for unlabelled crawls, generated from common domain name keywords."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from offermill.session import create_local_table

# Site categories usually excluded from a training corpus, with their typical domain name keywords.
BLOCKED_TOPICS = {
    "adult": "adult camgirls erotic escort escorts fetish hentai milf nsfw nude nudes porn porno sex sexy xxx",
    "advertising": "adclick ads adserver adverts affiliate banners clicks popunder popups retargeting tracker",
    "gambling": "baccarat bet bets betting bingo blackjack casino gambling jackpot lotto poker roulette slots",
    "medicines": "cialis diazepam meds painkillers pill pills steroids tramadol viagra",
    "piracy": "cracked keygen nulled pirated serials torrent torrents warez",
    "scams": "backlinks doubler getrich giveaway malware payday phishing replica scam spam sweepstakes",
}

# Typical domain name keywords of allowed sites.
ALLOWED_WORDS = (
    "academy archive art astronomy bakery biology books chemistry city clinic code college community council courses "
    "culture daily data design developer dictionary docs economics education encyclopedia energy engineering family "
    "film finance food forum foundation gallery garden gazette geography government guide health herald history "
    "hospital institute journal kitchen language law learning library literature magazine manual maps math medicine "
    "ministry museum music nature news opera outdoor papers philosophy photography physics poetry press programming "
    "project radio railway recipes reference research review school science society software sport statistics "
    "students teaching theatre times transport travel tribune tutorial university weather wiki wildlife workshop"
).split()

# Domain name affixes: neutral words occur in both classes, while spam words are more common in blocked sites.
NEUTRAL_WORDS = "blog club home hub my online site the web world zone".split()
SPAM_WORDS = "best bonus cheap free hot win".split()

BLOCKED_WORDS = " ".join(BLOCKED_TOPICS.values()).split()
KNOWN_WORDS = (*BLOCKED_WORDS, *ALLOWED_WORDS, *NEUTRAL_WORDS, *SPAM_WORDS)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Return a few thousand synthetic examples, each with a ``url`` and a ``blocked`` label."""
    return create_local_table(
        spark, list(_generate_examples()), "url string, blocked boolean"
    )


def _generate_examples() -> Iterator[tuple[str, bool]]:
    for words, affixes, blocked in (
        (BLOCKED_WORDS, NEUTRAL_WORDS + 2 * SPAM_WORDS, True),
        (ALLOWED_WORDS, 2 * NEUTRAL_WORDS + SPAM_WORDS, False),
    ):
        for word_index, word in enumerate(words):
            for affix_index, affix in enumerate(affixes):
                domain = word + affix if affix_index % 2 else affix + word
                yield f"https://{domain}.test/{words[(word_index + affix_index) % len(words)]}", blocked
    # Allowed sites also cover blocked topics, so a keyword is a weaker signal in the path than in the host.
    for word_index, word in enumerate(4 * BLOCKED_WORDS):
        yield f"https://{ALLOWED_WORDS[word_index % len(ALLOWED_WORDS)]}.test/{word}", False
