"""URL filtering by hand-written rules and mined association rules.

Hand-written rules decide first, then the words that label a host as unwanted.
A page whose own text is spam labels its URL too.  For the other URLs, tokens
that go with those labels are mined, and FP-growth
finds the combinations that do; those with enough support and confidence block
a URL that holds all their tokens.

Only the fixed number of token slots of a URL (see ``url_tokens``) is combined,
and the words of its host count singly, so one very common URL cannot make the
number of combinations explode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.texts import WORD as WORD_PATTERN
from weatherloom.llm.texts import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)\A.*?://([^/?#]*)([^?#]*)"

# (verdict, host and path prefix); a rule also holds for subdomains and the longest one wins.
HAND_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
# Words between the dots and dashes of a host name that label a site as unwanted.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "warez")

WORD = "word="


def with_host_and_path(urls: DataFrame, column: str = "url") -> DataFrame:
    """Add ``host`` (ASCII letters lower-cased) and ``path``; both empty without ``://``."""
    url = F.coalesce(F.col(column), F.lit(""))
    host = F.translate(F.regexp_extract(url, AFTER_SCHEME, 1), UPPER, LOWER)
    return urls.withColumns({"host": host, "path": F.regexp_extract(url, AFTER_SCHEME, 2)})


def hand_rule(rules: Sequence[tuple[str, str]] = HAND_RULES) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""

    def fits(rule: str) -> Column:
        host, _, path = rule.partition("/")
        of_host = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
        return of_host & F.startswith(F.col("path"), F.lit(f"/{path}"))

    longest_first = sorted(rules, key=lambda rule: -len(rule[1]))
    rule = F.coalesce(*(F.when(fits(text), text) for _, text in longest_first))
    verdict = F.coalesce(*(F.when(fits(text), verdict) for verdict, text in longest_first))
    return rule, verdict


def host_words() -> Column:
    return F.split("host", r"[.\-_]+")


def is_spam(html: str, least_share: float = 0.1) -> Column:
    """Whether a page's text has many bare symbols for its words; null has none."""
    unseen = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[A-Za-z0-9#]+;"
    text = F.regexp_replace(F.coalesce(F.col(html), F.lit("")), unseen, " ")
    n_words = F.regexp_count(text, F.lit(WORD_PATTERN))
    return (n_words > 0) & (F.regexp_count(text, F.lit(r"[#*$%|]")) >= least_share * n_words)


def url_tokens(url: str = "url") -> Column:
    """The tokens of ``url``, ``host`` and ``path``: one for each slot that the URL fills, and the words of the host.

    Slots are the top-level domain, the domain, the name before it, all deeper
    names together, the first folder and the file ending.  Words stand between
    dots and dashes; small sites share them.
    """
    names = F.reverse(F.split(F.col("host"), r"\."))
    slots = {
        "top": F.get(names, F.lit(0)),
        "domain": F.get(names, F.lit(1)),
        "site": F.get(names, F.lit(2)),
        "deeper": F.array_join(F.slice(names, 4, F.greatest(F.size(names), F.lit(1))), "."),
        "folder": F.regexp_extract("path", r"\A/([^/]+)/", 1),
        "folders": F.regexp_extract("path", r"\A/[^/]+/(.+)/", 1),
        "page": F.regexp_extract("path", r"([^/.]+)[^/]*\z", 1),
        "query": F.regexp_replace(F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1), "=[^&]*", ""),
        "ending": F.regexp_extract("path", r"\.([A-Za-z0-9]+)\z", 1),
    }
    tokens = F.array(*(F.when(value != "", F.concat(F.lit(f"{slot}="), value)) for slot, value in slots.items()))
    words = F.filter(F.array_distinct(host_words()), lambda word: word != "")
    return F.concat(
        F.filter(tokens, lambda token: token.isNotNull()), F.transform(words, lambda word: F.concat(F.lit(WORD), word))
    )


def mine_rules(labelled: DataFrame, min_count: int = 5, min_confidence: float = 0.9) -> DataFrame:
    """Token combinations that go with a blocked label.

    ``labelled`` has ``tokens`` and a boolean ``blocked``.  A combination needs
    ``min_count`` blocked rows, however large the table is.  Returns
    ``antecedent``, ``confidence`` and ``key``, the rarest token, under which
    the rule is found.  A combination that only adds a token to another rule is
    left out, so tokens that are rules by themselves are not combined.
    """
    sets = stored(
        labelled.groupBy("tokens").agg(F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked")), "url-token-sets"
    )
    entries = sets.select("tokens", "n", "n_blocked", F.explode("tokens").alias("token"))
    seen = entries.groupBy("token").agg(F.sum("n").alias("n"), F.sum("n_blocked").alias("n_blocked"))
    seen = stored(seen.where(F.col("n_blocked") >= min_count), "url-tokens")
    confidence = F.col("n_blocked") / F.col("n")
    alone = seen.where(confidence >= min_confidence).select(
        F.array("token").alias("antecedent"), confidence.alias("confidence"), F.col("token").alias("key")
    )
    unsure = seen.where((confidence < min_confidence) & ~F.startswith("token", F.lit(WORD))).select("token", F.col("n").alias("freq"))
    baskets = stored(
        entries.where("n_blocked > 0")
        .join(unsure, "token")
        .groupBy("tokens", "n_blocked")
        .agg(F.collect_set("token").alias("items"))
        .select("items", F.explode(F.sequence(F.lit(1).cast("long"), "n_blocked")).alias("row")),
        "url-baskets",
    )
    support = min(1.0, (min_count - 0.5) / max(1, baskets.count()))  # half a row less, so that rounding loses none
    frequent = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.where(F.size("items") > 1)
    frequent = frequent.select(F.array_sort("items").alias("antecedent"), F.col("freq").alias("n_blocked"))
    keys = (
        frequent.select("antecedent", "n_blocked", F.explode("antecedent").alias("token"))
        .join(unsure, "token")
        .groupBy("antecedent", "n_blocked")
        .agg(F.min(F.struct("freq", "token"))["token"].alias("key"))
    )
    keys = stored(keys, "url-combinations")
    holding = entries.drop("n_blocked").join(keys, F.col("token") == F.col("key"))
    holding = holding.where(F.size(F.array_except("antecedent", "tokens")) == 0)
    combined = holding.groupBy("antecedent", "key", "n_blocked").agg(F.sum("n").alias("n"))
    rules = stored(
        combined.where(confidence >= min_confidence).select("antecedent", confidence.alias("confidence"), "key"), "url-rules"
    )
    one_less = F.transform("antecedent", lambda token: F.array_except("antecedent", F.array(token)))
    longer = rules.select("antecedent", F.explode(one_less).alias("shorter"))
    redundant = longer.join(rules.select(F.col("antecedent").alias("shorter")), "shorter", "left_semi")
    return alone.union(rules.join(redundant.select("antecedent").distinct(), "antecedent", "left_anti"))


def blocked_token_sets(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``tokens`` that hold every token of some rule."""
    indexed = rules.select(F.col("key").alias("token"), "antecedent")
    entries = token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    matches = entries.join(indexed, "token").where(F.size(F.array_except("antecedent", "tokens")) == 0)
    return matches.select("tokens").distinct()


def judge_urls(
    urls: DataFrame,
    column: str = "url",
    rules: Sequence[tuple[str, str]] = HAND_RULES,
    unwanted: Sequence[str] = UNWANTED_HOST_WORDS,
    html: str | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    Labels come from the words of the host name; a labelled URL is blocked
    however rare its site is, unless a rule allows it.  With a column ``html``,
    pages of spam are labelled as well; they only teach the mined rules, so a
    single such page does not block its own URL.  A null URL, or one without a
    scheme, has no tokens, and is allowed unless a rule fits.
    """
    rule, verdict = hand_rule(rules)
    read = with_host_and_path(urls, column).withColumn("_tokens", url_tokens(column))
    is_unwanted = F.arrays_overlap(host_words(), F.array(*map(F.lit, unwanted)))
    labelled = is_unwanted | is_spam(html) if html else is_unwanted
    token_sets = read.select(F.col("_tokens").alias("tokens"), labelled.alias("blocked"))
    mined = mine_rules(token_sets)
    blocked = stored(blocked_token_sets(token_sets, mined), "blocked-urls").withColumn("_mined", F.lit("block"))
    judged = read.join(blocked, F.col("_tokens") == F.col("tokens"), "left")
    return judged.withColumns(
        {"rule": rule, "verdict": F.coalesce(verdict, F.when(is_unwanted, "block"), F.col("_mined"), F.lit("allow"))}
    ).drop("_tokens", "tokens", "_mined")
